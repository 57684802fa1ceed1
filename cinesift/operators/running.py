"""Running totals over long sequences, without one task for a whole sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_totals_before(rows: DataFrame, group: str, block: str, at: str, **amounts: Column) -> DataFrame:
    """Adds a column for each of ``amounts``: its sum over all rows that come earlier in the same ``group``.

    Rows are in order of ``block``, then ``at``.  A window runs inside each
    block, and another over one row for each block, so a block must fit a task.
    """
    rows = rows.withColumns({f"_{name}": amount.cast("long") for name, amount in amounts.items()})
    blocks = rows.groupBy(group, block).agg(*[F.sum(f"_{name}").alias(name) for name in amounts])
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(group, block, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in amounts])
    inside = Window.partitionBy(group, block).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    before = {name: F.col(name) + F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in amounts}
    return rows.join(starts, [group, block]).withColumns(before).drop(*[f"_{name}" for name in amounts])
