"""Folders of Parquet files, or single files, read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.sources.sinks import file_system


def _is_file(spark: SparkSession, path: str) -> bool:
    if any(ch in path for ch in "*?[{"):
        return False
    fs, place = file_system(spark, path)
    return fs.getFileStatus(place).isFile()


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files under ``path`` (a folder, or a single file) as a stream.

    Each run takes all new files at once, unless ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
