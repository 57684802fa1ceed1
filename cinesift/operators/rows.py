"""Row-level views: first / last / sliced rows, repeated rows and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.names import quote


def head_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each partition keeps only ``n``)."""
    return df.orderBy(F.col(quote(order)).asc()).limit(n)


def tail_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The last ``n`` rows by ``order``, returned in ascending order."""
    return df.orderBy(F.col(quote(order)).desc()).limit(n).orderBy(F.col(quote(order)).asc())


def slice_rows(df: DataFrame, order: str, start: int, stop: int) -> DataFrame:
    """Zero-based, half-open slice ``[start, stop)`` by ``order``."""
    return df.orderBy(F.col(quote(order)).asc()).offset(start).limit(max(stop - start, 0))


def repeated_rows(df: DataFrame, cols: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, with their number of occurrences.

    Rows are equal when all ``cols`` are equal, NULL equal to NULL (grouping
    semantics).  Partial aggregation folds copies before the shuffle.
    """
    cols = list(cols) if cols is not None else df.columns
    return (
        df.groupBy(*[F.col(quote(c)) for c in cols])
        .agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) > 1)
    )


def late_arrivals(
    df: DataFrame,
    entity: str,
    event_time: str,
    order: Sequence[str],
    blocks: Sequence[Column],
) -> DataFrame:
    """Rows that arrived after an earlier row of the same ``entity`` with a newer ``event_time``.

    ``order`` names the columns giving arrival order; ``blocks`` are
    expressions that cut that order into consecutive blocks (ordered by their
    values).  Adds ``newest_before`` (the latest ``event_time`` of that entity
    among rows that arrived earlier) and ``seconds_late`` to each late row.
    Rows with a NULL time are never late and do not count as newer.

    Per (entity, block) a small summary holds the newest time; a window over
    those summaries gives the newest time of all earlier blocks.  That time then
    stands as a row of its own before the rows of the block, so that one window
    inside each (entity, block) finds the newest of all earlier rows, and rows
    are sorted once.  No window partition is larger than one block, so an entity
    that holds a large share of the log is spread over many tasks instead of one.
    """
    t, e = F.col(quote(event_time)), F.col(quote(entity))
    names = [f"_block{i}" for i in range(len(blocks))]
    rows = df.filter(t.isNotNull() & e.isNotNull()).withColumns(dict(zip(names, blocks)))
    before = Window.partitionBy(quote(entity)).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        rows.groupBy(e.alias(entity), *names)
        .agg(F.max(t).alias("_newest"))
        .select(quote(entity), *names, F.max("_newest").over(before).alias(event_time), F.lit(True).alias("_start"))
        .filter(t.isNotNull())
    )
    within = (
        Window.partitionBy(quote(entity), *names)
        .orderBy(F.desc("_start"), *[quote(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = (
        rows.withColumn("_start", F.lit(False))
        .unionByName(summary, allowMissingColumns=True)
        .withColumn("newest_before", F.max(t).over(within))
        .filter(~F.col("_start") & (t < F.col("newest_before")))
        .withColumn("seconds_late", F.col("newest_before") - t)
    )
    return marked.drop(*names, "_start")
