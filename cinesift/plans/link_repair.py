"""One catalog film for each wiki film, where a shared imdb id joins wrong or several films."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.titles import title_key
from cinesift.plans import catalog, links, wiki
from cinesift.sources.readers import read_table

COLUMNS = ["imdb_id", "record_no", "kaggle_id", "score"]


def best_pairs(pairs: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The ``(record_no, kaggle_id, score)`` pairs with the greatest total score that use each film at most once.

    Of equally good choices, the one that holds the smallest pair in which they
    differ.  That order is part of each pair's weight: below the score, every
    pair has a bit of its own, higher for smaller pairs.  The choice grows by one pair at a
    time, along the exchange of pairs that adds the most weight.
    """
    pairs = sorted(set(pairs))
    weight = {(r, k): (score << len(pairs)) + (1 << (len(pairs) - 1 - i)) for i, (r, k, score) in enumerate(pairs)}
    score_of = {(r, k): score for r, k, score in pairs}
    chosen: dict[int, int] = {}  # kaggle_id -> record_no
    while True:
        taken = set(chosen.values())
        gain = {r: 0 for r, _ in weight if r not in taken}  # the best that freeing or first using a record brings
        came: dict[int, int] = {}  # kaggle_id -> the record that would take it
        reached: dict[int, int] = {}
        changed = True
        while changed:
            changed = False
            for (r, k), w in weight.items():
                if r in gain and chosen.get(k) != r and gain[r] + w > reached.get(k, -1 << (len(pairs) + 2)):
                    reached[k], came[k] = gain[r] + w, r
                    changed = True
                    if k in chosen:
                        gain[chosen[k]] = reached[k] - weight[chosen[k], k]
        free = [k for k in reached if k not in chosen]
        end = max(free, key=reached.get, default=None)
        if end is None or reached[end] <= 0:
            return [(r, k, score_of[r, k]) for k, r in sorted(chosen.items(), key=lambda item: item[1])]
        held = {r: k for k, r in chosen.items()}
        while end is not None:
            record = came[end]
            chosen[end], end = record, held.get(record)


def scored_pairs(films: DataFrame, clean: DataFrame) -> DataFrame:
    """``imdb_id, record_no, kaggle_id, score`` of wiki and catalog films with equal imdb id and title or year.

    The score is one for an equal title and one for an equal year.  Records with
    the same imdb id, title and year are one film, known by its smallest number.
    """
    known = F.col("title_key").isNotNull() & F.col("year").isNotNull()
    alone = F.when(~known, F.col("record_no"))
    wiki_films = films.where("imdb_id IS NOT NULL").groupBy("imdb_id", "title_key", "year", alone.alias("alone")).agg(F.min("record_no").alias("record_no"))
    lines = clean.where("imdb_id IS NOT NULL").select(
        "imdb_id", F.col("id").alias("kaggle_id"), title_key(F.col("title")).alias("title"), F.year("release_date").cast("double").alias("released")
    )
    same = [F.coalesce(equal, F.lit(False)).cast("int") for equal in (F.col("title_key") == F.col("title"), F.col("year") == F.col("released"))]
    scored = wiki_films.join(lines.distinct(), "imdb_id").groupBy("imdb_id", "record_no", "kaggle_id").agg((F.max(same[0]) + F.max(same[1])).alias("score"))
    return scored.where("score > 0")


def repaired(scored: DataFrame) -> DataFrame:
    """The best one-to-one choice of pairs within each imdb id.

    Nearly all pairs are the only one of both their films and stay as they are.
    The others are chosen in one task per imdb id, which holds the different
    films that the sources give that id, not their rows.
    """
    counted = scored.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("pairs"), F.first("record_no").alias("record_no"),
                                            F.first("kaggle_id").alias("kaggle_id"), F.first("score").alias("score"))
    contested = scored.join(counted.where("pairs > 1").select("imdb_id"), "imdb_id", "left_semi")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        found = best_pairs(group[COLUMNS[1:]].itertuples(index=False, name=None))
        return pd.DataFrame([(group["imdb_id"].iloc[0], *pair) for pair in found], columns=COLUMNS)

    schema = "imdb_id string, record_no long, kaggle_id long, score int"
    return counted.where("pairs = 1").select(*COLUMNS).union(contested.select(*COLUMNS).groupBy("imdb_id").applyInPandas(choose, schema))


def film_links_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog film that each wiki film really is, with how well they agree."""
    clean, _ = catalog.clean_catalog(read_table(spark, data_dir, catalog.TABLE))
    return repaired(scored_pairs(links.identified_films(read_table(spark, data_dir, wiki.TABLE)), clean))
