"""The movies table kept up to date while infobox records and catalog lines arrive.

Three tables change with every epoch: the films and the catalog lines seen so
far, and the rows of the movies table.  Only imdb ids that new input names are
worked on.  Their rows are built again from everything known about them and
stored under the epoch's number; a film's newest rows count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.cleaning import dedupe_keep_first
from cinesift.plans import catalog, movies, wiki
from cinesift.streaming.epochs import EpochTables, part
from cinesift.streaming.files import read_stream

KEY = "imdb_id"


def _of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose imdb id is among ``ids``; null is an id like any other."""
    return rows.join(ids.select(F.col(KEY).alias("_id")), F.col(KEY).eqNullSafe(F.col("_id")), "left_semi")


def _newest(rows: DataFrame) -> DataFrame:
    """Each film's rows of the last epoch that changed it."""
    last = rows.groupBy(F.col(KEY).alias("_id")).agg(F.max("epoch").alias("_epoch"))
    same = F.col(KEY).eqNullSafe(F.col("_id")) & (F.col("epoch") == F.col("_epoch"))
    return rows.join(last, same, "left_semi").where("kaggle_id IS NOT NULL")


def _first_films(films: DataFrame) -> DataFrame:
    return dedupe_keep_first(films, [KEY], "record_no")


def _build(films: DataFrame, lines: DataFrame) -> DataFrame:
    return movies.build_movies(movies.joined_sources(films.drop("part"), lines.drop("part")))


def refresh(tables: EpochTables, records: DataFrame, lines: DataFrame, epoch: int) -> None:
    """Stores one epoch: new ``records`` and ``lines``, and the movies of every imdb id among them."""
    if tables.has(epoch):
        return
    spark, folder = tables.spark, tables.new_folder()
    clean, rejected = catalog.clean_catalog(lines)
    for name, rows in (("films", wiki.typed_films(records)), ("lines", clean), ("quarantine", rejected)):
        rows.withColumn("part", part(KEY)).write.parquet(f"{folder}/{name}")
    named = [spark.read.parquet(f"{folder}/{name}").select(KEY, "part") for name in ("films", "lines")]
    ids = named[0].unionByName(named[1]).distinct()
    parts = [r["part"] for r in ids.select("part").distinct().collect()]
    films, known = (_of(tables.read(name, parts, folder), ids) for name in ("films", "lines"))
    built = _build(_first_films(films), known).withColumnRenamed(KEY, "_id")
    # an id whose films are gone gets a row without a film, which hides the older ones
    changed = ids.join(built, F.col(KEY).eqNullSafe(F.col("_id")), "left").select(*movies.MOVIE_COLUMNS, "part")
    changed.withColumn("epoch", F.lit(epoch).cast("long")).write.parquet(f"{folder}/movies")
    tables.store(folder, "epoch", epoch)


def current(tables: EpochTables) -> DataFrame:
    """The movies table as of the last stored epoch."""
    return _newest(tables.read("movies")).select(*movies.MOVIE_COLUMNS)


def follow(
    spark: SparkSession, records: str, lines: str, store: str, files_at_once: int | None = None, rewrite_every: int = 20
) -> DataFrame:
    """Takes in all files that are new under ``records`` and ``lines`` and returns the movies table.

    Files may arrive in any order and number.  Progress is kept in ``store``
    beside the tables: a stopped run goes on where it was, and a run without
    new files changes nothing.  ``files_at_once`` bounds the files of an epoch
    from each side; every ``rewrite_every`` epochs the tables are compacted.
    """
    tables = EpochTables(spark, f"{store}/tables")
    text = ", ".join(f"{c} string" for c in ["adult", *catalog.CLEAN_COLUMNS])
    sides = (("record", records, "record_no long, body string"), ("line", lines, text))
    record, line = (
        read_stream(spark, path, schema, files_at_once).select(F.struct("*").alias(name)) for name, path, schema in sides
    )

    def take(batch: DataFrame, epoch: int) -> None:
        new = [batch.where(f"{name} IS NOT NULL").select(f"{name}.*") for name in ("record", "line")]
        refresh(tables, *new, epoch)
        if (epoch + 1) % rewrite_every == 0:
            kept = {"films": _first_films(tables.read("films")), "movies": _newest(tables.read("movies"))}
            tables.rewrite(epoch, kept | {name: tables.read(name) for name in ("lines", "quarantine")})

    both = record.unionByName(line, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(take).option("checkpointLocation", f"{store}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()
    if tables.folders():
        return current(tables)
    return _build(*(wiki.typed_films(spark.createDataFrame([], sides[0][2])), catalog.clean_catalog(spark.createDataFrame([], text))[0]))
