"""Restartable streaming loads of a rating log that arrives as files.

Both streams use the file source with ``trigger(availableNow=True)``: each run
consumes every file not yet processed, then stops.  Progress lives in the checkpoint,
so a stopped or failed run resumes where it left off, and a rerun with no new
files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.sources.readers import RATINGS_SCHEMA
from cinesift.sources.sinks import Target, write_append
from cinesift.streaming.files import read_stream


def read_rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating files under ``path`` as a stream; see :func:`read_stream`."""
    return read_stream(spark, path, RATINGS_SCHEMA, max_files_per_trigger)


def stream_load(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Appends every stream row exactly once to the Parquet table at ``target``.

    The file sink commits each micro-batch in its own log, so readers of
    ``target`` see only committed batches and replayed batches are not added
    twice.
    """
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    q.awaitTermination()


def stream_append(stream: DataFrame, target: Target, checkpoint: str) -> None:
    """Appends every stream row to ``target``: a Parquet folder or a JDBC table.

    Parquet goes through the exactly-once file sink (:func:`stream_load`).  A
    JDBC table is written per micro-batch with ``foreachBatch``; a batch that
    fails midway is replayed, so JDBC delivery is at-least-once.
    """
    if target.kind == "parquet":
        stream_load(stream, target.location, checkpoint)
        return

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_append(batch, target)

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _epoch_writer(target: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(target)
        )

    return write


def stream_counts(stream: DataFrame, keys: list[str], target: str, checkpoint: str, name: str = "n") -> None:
    """Keeps per-key row counts up to date as the stream is read.

    Running counts live in the streaming state store.  Each micro-batch writes
    the keys it changed into its own ``epoch`` partition; a replayed epoch
    overwrites the same partition, so the changelog is exactly-once.
    """
    counts = stream.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    # an empty first epoch gives the log its columns, also when no row ever came
    empty = stream.sparkSession.createDataFrame([], counts.schema)
    empty.write.mode("ignore").parquet(f"{target.rstrip('/')}/epoch=-1")


def latest_counts(spark: SparkSession, target: str, keys: list[str], name: str = "n") -> DataFrame:
    """The current count per key: its value in the latest epoch that changed it."""
    log = spark.read.parquet(target)
    return log.groupBy(*keys).agg(F.max_by(F.col(name), F.col("epoch")).alias(name))
