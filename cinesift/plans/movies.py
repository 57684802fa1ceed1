"""Reconciling clean wiki films with the clean catalog into the ``movies`` table.

Both sources are joined on imdb id (NULL matching NULL; repeated catalog ids
fan out).  The catalog wins outright on title, release date, language and
production companies; it wins on runtime, budget and revenue unless its value
is 0, where the wiki value fills in.  Pairs with a wiki release after 1996 and a
catalog release before 1965 are false matches and are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import cleaning, profiling, reconcile, reshape
from cinesift.plans import catalog as catalog_plan
from cinesift.plans import ratings as ratings_plan
from cinesift.plans import wiki as wiki_plan
from cinesift.settings import store_path
from cinesift.sources.readers import read_table
from cinesift.sources.sinks import Target, write_replace

# A pair is a false match when the wiki date is after the first and the
# catalog date before the second.
FALSE_MATCH_WIKI_AFTER = dt.date(1996, 1, 1)
FALSE_MATCH_CATALOG_BEFORE = dt.date(1965, 1, 1)

JOIN_COLUMNS = [
    "imdb_id", "record_no", "kaggle_id", "title_wiki", "title_kaggle", "running_time", "runtime",
    "budget_wiki", "budget_kaggle", "box_office", "revenue", "release_date_wiki", "release_date_kaggle",
]

MOVIE_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]


def joined_sources(wiki_clean: DataFrame, catalog_clean: DataFrame) -> DataFrame:
    """All pairs of clean wiki film and clean catalog line sharing an imdb id."""
    c = catalog_clean.withColumnRenamed("id", "kaggle_id")
    return reconcile.join_sources(wiki_clean.drop("rec"), c, "imdb_id", ("_wiki", "_kaggle"))


def false_match(pairs: DataFrame):
    return (F.col("release_date_wiki") > F.lit(FALSE_MATCH_WIKI_AFTER)) & (
        F.col("release_date_kaggle") < F.lit(FALSE_MATCH_CATALOG_BEFORE)
    )


def build_movies(pairs: DataFrame) -> DataFrame:
    """The 31-column movies table from joined pairs."""
    kept = cleaning.drop_where(pairs, false_match(pairs))
    resolved = reconcile.fill_zeros(
        kept, [("runtime", "running_time"), ("budget_kaggle", "budget_wiki"), ("revenue", "box_office")]
    )
    renamed = resolved.withColumnsRenamed(
        {"title_kaggle": "title", "url": "wikipedia_url", "budget_kaggle": "budget",
         "release_date_kaggle": "release_date"}
    )
    return renamed.select(*MOVIE_COLUMNS)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    wiki = wiki_plan.typed_films(read_table(spark, data_dir, wiki_plan.TABLE))
    clean, _ = catalog_plan.clean_catalog(read_table(spark, data_dir, catalog_plan.TABLE))
    return joined_sources(wiki, clean)


def sources_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs with both sources' competing fields side by side."""
    return _pairs(spark, data_dir).select(*JOIN_COLUMNS)


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs whose titles are not both known and equal."""
    p = _pairs(spark, data_dir)
    return reconcile.find_mismatches(p, "title_wiki", "title_kaggle").select(
        "record_no", "kaggle_id", "title_wiki", "title_kaggle"
    )


def false_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with a wiki release after 1996 and a catalog release before 1965."""
    p = _pairs(spark, data_dir)
    return p.filter(false_match(p)).select(
        "record_no", "kaggle_id", "imdb_id", "release_date_wiki", "release_date_kaggle"
    )


def compare_runtime_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (wiki running time, catalog runtime) pairs, unknown as 0."""
    return profiling.pair_counts(_pairs(spark, data_dir), F.col("running_time"), F.col("runtime"))


def compare_budget_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (wiki budget, catalog budget) pairs, unknown as 0."""
    return profiling.pair_counts(_pairs(spark, data_dir), F.col("budget_wiki"), F.col("budget_kaggle"))


def compare_revenue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (wiki box office, catalog revenue) pairs, unknown as 0."""
    return profiling.pair_counts(_pairs(spark, data_dir), F.col("box_office"), F.col("revenue"))


def compare_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (wiki, catalog) release date pairs; pairs with a missing date skipped."""
    return profiling.pair_counts(
        _pairs(spark, data_dir), F.col("release_date_wiki"), F.col("release_date_kaggle"), fill=None,
        names=("release_date_wiki", "release_date_kaggle"),
    )


def compare_sources_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki and catalog values of four measures as grids of at most 11 by 11 cells, unknown as 0."""
    measures = {"runtime": ("running_time", "runtime"), "budget": ("budget_wiki", "budget_kaggle"), "revenue": ("box_office", "revenue")}
    known = [[name, *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in pair)] for name, pair in measures.items()]
    known.append(["release_year", *(F.year(c).cast("double") for c in ("release_date_wiki", "release_date_kaggle"))])
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), x.alias("x"), y.alias("y")) for name, x, y in known]))
    grid = profiling.binned_pairs(_pairs(spark, data_dir).select(rows).where("x IS NOT NULL AND y IS NOT NULL"))
    columns = {f"{side}_{part}": f"{source}_{part}" for side, source in (("x", "wiki"), ("y", "catalog")) for part in ("bin", "min", "max")}
    return grid.withColumnsRenamed(columns).select(
        "measure", "wiki_bin", "catalog_bin", "pairs", "wiki_min", "wiki_max", "catalog_min", "catalog_max"
    )


def movies_original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per catalog original language, NULL included."""
    return profiling.value_counts(_pairs(spark, data_dir), "original_language", dropna=False, count_name="pairs")


def movies_missing_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs missing the wiki date, the catalog date or both."""
    p = _pairs(spark, data_dir)
    w, c = F.col("release_date_wiki").isNull(), F.col("release_date_kaggle").isNull()
    missing = F.when(w & c, "both").when(w, "wiki").when(c, "catalog")
    return p.filter(w | c).select("record_no", "kaggle_id", "imdb_id", missing.alias("missing"))


def movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies table computed from the raw inputs (not stored)."""
    return build_movies(_pairs(spark, data_dir))


def store_movies(spark: SparkSession, data_dir: str, movies: DataFrame) -> tuple[str, int]:
    path = store_path(spark, data_dir, "movies")
    return path, write_replace(movies, Target.files(path))


def movies_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the movies table, replaces the stored one, and returns it from storage.

    A dump that hardly has a needed key any more leaves the stored table as it was.
    """
    wiki_plan.check_keys(wiki_plan.dense_keys(read_table(spark, data_dir, wiki_plan.TABLE)))
    path, _ = store_movies(spark, data_dir, movies_table(spark, data_dir))
    return spark.read.parquet(path).select(*MOVIE_COLUMNS)


def movies_video_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled pairs (false matches dropped) per catalog video flag, NULL included.

    The flag is not one of the 31 stored columns, so it is counted on the pairs
    the movies table is built from.
    """
    pairs = _pairs(spark, data_dir)
    kept = cleaning.drop_where(pairs, false_match(pairs))
    return profiling.value_counts(kept, "video", dropna=False, count_name="rows")


def movies_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the movies table holding one value on every row."""
    return profiling.constant_columns(movies_table(spark, data_dir))


def rating_pivot(ratings: DataFrame) -> DataFrame:
    """Per movie, one ``rating_<value>`` count column per observed rating, ascending."""
    values = reshape.pivot_values(ratings.dropna(subset=["movieId", "rating"]), "rating")
    return reshape.pivot_counts(ratings, "movieId", "rating", "userId", values, prefix="rating_")


def with_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies with zero-filled rating counts, joined on catalog id = rated movie id.

    The ratings are reduced to one row per movie before the join, so the join
    sees the movie count, not the rating count.
    """
    pivot = rating_pivot(ratings)
    names = [c for c in pivot.columns if c != "movieId"]
    joined = reshape.attach_counts(movies, pivot, "kaggle_id", "movieId")
    return reshape.fill_nulls(joined, names, 0)


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies table with one zero-filled count column per rating value."""
    return with_rating_counts(movies_table(spark, data_dir), read_table(spark, data_dir, "ratings"))


def genre_ratings(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films rated, ratings and their mean, for each genre name and year (UTC).

    Ratings are summed up by film and year before they meet the genres.
    """
    day = F.floor(F.col("timestamp") / 86400).cast("int")
    yearly = (
        ratings.where("timestamp is not null")
        .groupBy("movieId", F.year(F.date_add(F.lit("1970-01-01").cast("date"), day)).alias("year"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total"))
    )
    genres = entries.where("field = 'genres' and name is not null").select("kaggle_id", F.col("name").alias("genre")).distinct()
    return (
        yearly.join(genres, F.col("movieId") == F.col("kaggle_id"))
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("movies"), F.sum("ratings").alias("ratings"), (F.sum("total") / F.sum("ratings")).alias("mean_rating"))
    )


def genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many films of each genre were rated in each year, how often and how well."""
    clean, _ = catalog_plan.clean_catalog(read_table(spark, data_dir, catalog_plan.TABLE))
    return genre_ratings(catalog_plan.list_entries(clean)[0], ratings_plan.ratings_current(spark, data_dir))
