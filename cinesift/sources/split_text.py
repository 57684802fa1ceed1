"""Large text files whose records span lines, read by many tasks at once.

Spark cuts a text file into blocks wherever a separator stands.  What a piece of
text means may depend on all that comes before it: a quote may have been left
open, or a bracket.  So each piece is first measured alone, and the measures are
summed up over all earlier pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import running

PLACE = ["file", "block", "at"]


def pieces(spark: SparkSession, path: str, end: str) -> DataFrame:
    """``file, block, at, text``: the text of every file cut after each ``end``, which is left out.

    Pieces of one file are in order of ``block, at``.
    """
    place = F.col("_metadata")
    return spark.read.text(path, lineSep=end).select(
        place["file_path"].alias("file"),
        place["file_block_start"].alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("text"),
    )


def with_totals_before(rows: DataFrame, **amounts: Column) -> DataFrame:
    """Adds a column for each of ``amounts``: its sum over all earlier pieces of the same file."""
    return running.with_totals_before(rows, *PLACE, **amounts)


def joined(rows: DataFrame, keys: list[str], end: str, *more: Column) -> DataFrame:
    """Puts the pieces of each group of ``keys`` together again, with ``end`` between them."""
    texts = F.array_sort(F.collect_list(F.struct("block", "at", "text")))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(texts, lambda p: p["text"]), end).alias("text"), *more)
