"""Intermediate tables in the folder that the whole cluster shares.

Jobs of several steps write what later steps need as Parquet under the shared
checkpoint folder.  A lost executor then costs only its own tasks: nothing that
a later step reads lives on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.settings import shared_dir


def staging_root(spark: SparkSession) -> str:
    """The folder for intermediate tables; a single-machine session may leave it unset."""
    try:
        return f"{shared_dir(spark)}/llm"
    except RuntimeError:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cinesift-"))
        return staging_root(spark)


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{staging_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Writes ``df`` to a fresh shared folder and returns it read back from there."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows have places in Parquet files, or else a stored copy.

    A table that was read from Parquet may have been filtered or lost columns,
    but not joined or exploded since: that would repeat places.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return stage(docs, "documents")


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: a number for every row of a ``stored`` table, the same in each reading, and its columns.

    Rows count on over the files in path order.  The offsets are one row per file.
    """
    place = docs.metadataColumn("_metadata")
    rows = docs.select(place["file_path"].alias("file"), place["row_index"].alias("at"), F.struct("*").alias("doc"))
    ends = rows.groupBy("file").agg((F.max("at") + 1).alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "file").select((F.col("offset") + F.col("at")).alias("row"), "doc")


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of a ``stored`` table whose number is in the one column of ``rows``, with all their columns."""
    return numbered(docs).join(rows.toDF("row"), "row", "left_semi").select("doc.*")
