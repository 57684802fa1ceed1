"""Mixing the documents of several sources to target weights.

A source that should fill more or less of the mix than it holds has its
documents copied or left out.  Each document's share of copies is a fraction;
dependent rounding makes it whole without moving the source's total: of two
documents with fractions left, one hands words to the other at random until one
of them has a whole number of copies (Deville and Tille, "Unequal probability
sampling without replacement through a splitting method", 1998).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.llm.sampling import uniform
from cinesift.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
#: Less than this part of a word is nothing.
LEAST = 1e-6


def targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """``source, source_size, target`` from ``source, size``: how many words of the mix each source should give.

    Sources by code point, null last, take the ``weights`` in turn.  Together
    they give as many words as they hold, none more than ``most`` times its own;
    what is over is shared by weight among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    # from the source that fills up first, the level of words per weight if all before it are full
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn("level", (total - most * before) / left)
    full = F.col("level") * F.col("weight") > most * F.col("source_size")
    level = F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    target = F.when(full, (most * F.col("source_size")).cast("double")).otherwise(level * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes ``words`` none or all of ``size``, but for one row at most in each run of one ``bucket`` and ``source``."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if waiting is not None:
            table = pa.concat_tables([waiting, table])
        groups = list(zip(table["bucket"].to_pylist(), table["source"].to_pylist()))
        words, sizes, draws = (table[c].to_pylist() for c in ("words", "size", "draw"))
        held = None
        for i, group in enumerate(groups):
            if not 0 < words[i] < sizes[i]:
                continue
            if held is None or groups[held] != group:
                held = i
                continue
            give = min(words[held], sizes[i] - words[i])
            take = min(sizes[held] - words[held], words[i])
            moved = give if draws[i] * (give + take) < take else -take
            for k, now in ((held, words[held] - moved), (i, words[i] + moved)):
                words[k] = 0.0 if now < LEAST else float(sizes[k]) if sizes[k] - now < LEAST else now
            held = next((k for k in (held, i) if 0 < words[k] < sizes[k]), None)
        table = table.set_column(table.schema.get_field_index("words"), "words", pa.array(words, pa.float64()))
        waiting = None
        if held is not None and groups[held] == groups[-1]:
            waiting = table.slice(held, 1)
            table = pa.concat_tables([table.slice(0, held), table.slice(held + 1)])
        yield from table.to_batches()
    if waiting is not None:
        yield from waiting.to_batches()


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, group: int = 20_000) -> DataFrame:
    """Chooses how often the mix takes each document, so that every source comes near its target.

    Returns ``doc_id, size, source_size, target, copies, taken`` for every row of
    ``docs``: its words, its source's words, its source's ``targets``, and how
    many copies and words of it the mix takes.  A null text has no words; a null
    source is a source of its own.  Texts without words are not copied.  Rows
    that repeat are drawn one by one.

    Documents are settled in groups of about ``group``, largest first.  What one
    group leaves unsettled, at most one document of each source, goes to the
    next level, where up to ``group`` such groups meet, until one document of
    each source is left; that one is rounded to the nearest.  A source misses its
    target by at most half a document.  Chance comes from hashes of ids and
    texts, so the same table gives the same mix again.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stage(
        docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("mark")),
        "sizes",
    )
    buckets = max(1, -(-sizes.count() // group))
    wanted = stage(targets(sizes, weights, most), "targets").withColumnRenamed("source", "name")
    share = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    left = sizes.join(wanted, F.col("source").eqNullSafe(F.col("name"))).drop("name").select(
        "*",
        F.floor(share).alias("whole"),
        ((share - F.floor(share)) * F.col("size")).alias("words"),
        F.pmod("mark", F.lit(buckets)).alias("bucket"),
    )
    is_settled = (F.col("words") == 0) | (F.col("words") == F.col("size"))
    settled = []
    while True:
        drawn = left.withColumn("draw", F.xxhash64("mark", F.lit(len(settled)))).withColumn("draw", uniform("draw"))
        ordered = drawn.repartition("bucket").sortWithinPartitions("bucket", "source", F.desc("size"), "mark", "doc_id")
        done = stage(ordered.mapInArrow(_settle, ordered.schema), "settled")
        if buckets == 1:
            settled.append(done)
            break
        settled.append(done.where(is_settled))
        buckets = -(-buckets // group)
        left = done.where(~is_settled).drop("draw").withColumn("bucket", F.pmod("bucket", F.lit(buckets)))
    last = F.when(F.col("words") * 2 >= F.col("size"), F.least("size", F.lit(1))).otherwise(0)
    copies = (F.col("whole") + last).cast("int")
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
