"""Range-partitioning documents into shards of near equal size.

The boundaries come from a size-weighted sample of keys.  Keys order documents
by a hash of their text, so equal texts lie side by side and share a shard,
unless one text's copies alone fill more than a range.  A range that turns out
overfull gets splitters from a sample of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.llm.sampling import uniform
from cinesift.llm.staging import stage

#: The low bits of a key, which tell copies of one text apart.
COPY_BITS = 24
COPY_MASK = (1 << COPY_BITS) - 1
#: Sampled keys for each range; with the number of ranges this bounds what the driver sees.
SAMPLE = 32


def _weighted_sample(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``most`` keys, each drawn with a chance in proportion to its size, and the bytes each stands for.

    Rows larger than one draw's share of the bytes are always drawn, so there are never many more than ``most``.
    """
    share = (rows.agg(F.sum("size")).first()[0] or 0) / most
    drawn = rows.where(uniform("doc_id") * share <= F.col("size")).select("key", "size").toPandas().sort_values("key")
    return drawn["key"].to_numpy(np.int64), np.maximum(drawn["size"], share).to_numpy(float)


def _splitters(keys: np.ndarray, weights: np.ndarray, parts: int) -> np.ndarray:
    """Keys that cut the sample into ``parts`` of equal weight, each at the start of its text's copies if it can."""
    if not len(keys):
        return np.empty(0, np.int64)
    upto = np.cumsum(weights)
    cuts = keys[np.searchsorted(upto, upto[-1] * np.arange(1, parts) / parts)]
    starts = cuts & ~COPY_MASK
    inside = np.append(False, starts[1:] == starts[:-1])
    return np.unique(np.where(inside, cuts, starts))


def _with_range(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right"))

    return rows.withColumn("range", place("key"))


def _loads(rows: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Documents and bytes of each range; as many rows as there are ranges."""
    found = _with_range(rows, splitters).groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    return found.toPandas().sort_values("range")


def shard_by_size(docs: DataFrame, shards: int = 8, ranges: int | None = None) -> DataFrame:
    """Puts every row of ``docs`` into a shard, so that the shards' bytes are near equal.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus 1), ``text_crc32,
    shard`` and ``slot``, the place in the shard, gapless from 0.  Null texts
    count as empty.  ``ranges`` (by default 64 for each shard, or more when the
    session has more shuffle partitions) bounds a shard's deviation to about one range,
    or one document where that is larger.  An empty table gives an empty
    result.  Only ``doc_id`` and ``text`` are read; ``doc_id`` must be unique.
    """
    ranges = ranges or max(64 * shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce(F.col("text"), F.lit(""))
    copy = F.xxhash64("doc_id").bitwiseAND(F.lit(COPY_MASK))
    rows = stage(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).bitwiseAND(F.lit(~COPY_MASK)).bitwiseOR(copy).alias("key"),
        ),
        "shard-keys",
    )
    splitters = _splitters(*_weighted_sample(rows, SAMPLE * ranges), ranges)
    loads = _loads(rows, splitters)
    share = loads["bytes"].sum() / ranges
    overfull = loads[(loads["bytes"] > 2 * share) & (loads["low"] < loads["high"])]
    if len(overfull):
        inside = _with_range(rows, splitters).join(
            F.broadcast(docs.sparkSession.createDataFrame(overfull[["range"]])), "range", "left_semi"
        )
        parts = int(np.ceil(2 * overfull["bytes"].sum() / share))
        splitters = np.union1d(splitters, _splitters(*_weighted_sample(inside, SAMPLE * parts), parts))
        loads = _loads(rows, splitters)
    middle = loads["bytes"].cumsum() - loads["bytes"] / 2
    loads["shard"] = np.minimum(middle * shards // max(1, loads["bytes"].sum()), shards - 1).astype(int)
    loads["before"] = loads.groupby("shard")["rows"].cumsum() - loads["rows"]
    places = docs.sparkSession.createDataFrame(
        loads[["range", "shard", "before"]], "range int, shard int, before long"
    )
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    return (
        _with_range(rows, splitters)
        .withColumn("row", F.row_number().over(order) - 1)
        .join(F.broadcast(places), "range")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("row")).alias("slot"))
    )
