"""Ratings that arrive late or a second time, found while the log is read as a stream.

A row is repeated if an equal one arrived before, and late if a newer rating of
its user did.  Both depend on the order of arrival alone, not on how the stream
is cut into batches, and stay right across restarts: for each user the newest
time so far is stored, and for each row a digest.  A time limit as in a
watermark would not do, because users' ratings arrive one user after another,
years apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.rows import late_arrivals
from cinesift.settings import stored_step
from cinesift.streaming.epochs import EpochTables, part
from cinesift.streaming.files import read_stream

SCHEMA = "arrival_no long, userId long, movieId long, rating double, timestamp long"
RATING = ["userId", "movieId", "rating", "timestamp"]
FOUND = f"{SCHEMA}, kind string, first_arrival long, seconds_late long"
#: Arrivals per window when late rows are searched.
BLOCK = 1_000_000


def _take(tables: EpochTables, batch: DataFrame, epoch: int) -> None:
    """Stores one epoch: its late and repeated rows, and what later ones are compared with."""
    if tables.has(epoch):
        return
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RATING)), 256))
    rows = stored_step(batch.withColumns({"part": part("userId"), "digest": digest}), "arrivals")
    first = rows.groupBy("digest").agg(F.min("arrival_no").alias("first_arrival"), F.first("part").alias("part"))
    times = rows.select("arrival_no", "userId", "timestamp")
    if tables.folders():
        parts = [r["part"] for r in rows.select("part").distinct().collect()]
        seen = tables.read("seen", parts).select("digest", F.col("first_arrival").alias("seen"))
        first = first.join(seen, "digest", "left")
        # what is known of each user stands before all new arrivals
        times = times.unionByName(tables.read("newest", parts).select(F.lit(-1).cast("long").alias("arrival_no"), "userId", "timestamp"))
    else:
        first = first.withColumn("seen", F.lit(None).cast("long"))
    first = stored_step(first, "first-arrivals")
    late = late_arrivals(times, "userId", "timestamp", ["arrival_no"], [F.floor(F.col("arrival_no") / BLOCK)])
    late = late.where("arrival_no >= 0").select("arrival_no", "seconds_late")
    before = F.coalesce("seen", F.when(F.col("first_arrival") < F.col("arrival_no"), F.col("first_arrival")))
    marked = rows.join(first.drop("part"), "digest").withColumn("first_arrival", before).join(late, "arrival_no", "left")
    marked = marked.where("first_arrival IS NOT NULL OR seconds_late IS NOT NULL")
    kind = F.when(F.col("first_arrival").isNotNull(), "repeated").otherwise("late").alias("kind")
    folder = tables.new_folder()
    marked.select("arrival_no", *RATING, kind, "first_arrival", "seconds_late", "part").write.parquet(f"{folder}/found")
    first.where("seen IS NULL").drop("seen").write.parquet(f"{folder}/seen")
    _newest(rows).write.parquet(f"{folder}/newest")
    tables.store(folder, "epoch", epoch)


def _newest(rows: DataFrame) -> DataFrame:
    return rows.where("timestamp IS NOT NULL").groupBy("userId", "part").agg(F.max("timestamp").alias("timestamp"))


def follow(spark: SparkSession, arrivals: str, store: str, files_at_once: int | None = None, rewrite_every: int = 20) -> DataFrame:
    """Takes in the files that are new under ``arrivals`` and returns all late and repeated rows so far.

    ``kind`` is ``repeated``, with the number of the first equal arrival, or
    ``late``; ``seconds_late`` is how much older a row is than the newest rating
    of its user that arrived before.  A row without a time is never late.  Files
    are expected in the order of arrival; ``files_at_once`` bounds those of an
    epoch, and every ``rewrite_every`` epochs the stored tables are compacted.
    """
    tables = EpochTables(spark, f"{store}/tables")

    def take(batch: DataFrame, epoch: int) -> None:
        _take(tables, batch, epoch)
        if (epoch + 1) % rewrite_every == 0:
            tables.rewrite(epoch, {"found": tables.read("found"), "seen": tables.read("seen"), "newest": _newest(tables.read("newest"))})

    stream = read_stream(spark, arrivals, SCHEMA, files_at_once)
    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{store}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()
    return tables.read("found").drop("part") if tables.folders() else spark.createDataFrame([], FOUND)
