"""Filters, projections and de-duplication for flat tables.

All predicates follow two-valued logic on purpose: a comparison with an unknown
value is wrapped in ``coalesce(..., false)`` before it is negated, so rows with
a NULL are neither silently kept nor silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.names import quote


def known(cond: Column) -> Column:
    """The condition with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def find_missing(df: DataFrame, col: str, blank: bool = False) -> DataFrame:
    """Rows whose ``col`` is NULL, or NULL or the empty string when ``blank``."""
    c = F.col(quote(col))
    cond = c.isNull() | (c == "") if blank else c.isNull()
    return df.filter(cond)


def find_out_of_domain(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is not exactly one of ``allowed``; NULL is outside."""
    return df.filter(~known(F.col(quote(col)).isin(list(allowed))))


def drop_where(df: DataFrame, cond: Column) -> DataFrame:
    """Removes rows where ``cond`` is true; an unknown condition keeps the row."""
    return df.filter(~known(cond))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keeps the row with the smallest ``order`` per key; NULL keys form one group.

    Every task first reduces its own rows to the first of each key, before they
    are shuffled, so a key that holds a large share of the rows never lands
    whole in one task.  ``order`` must be unique.
    """
    first = Window.partitionBy(*[F.col(quote(k)) for k in keys]).orderBy(F.col(quote(order)))
    return df.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")


def group_sizes(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key group: the first ``order`` value and the group's row count."""
    return df.groupBy(*[F.col(quote(k)) for k in keys]).agg(
        F.min(F.col(quote(order))).alias(order), F.count(F.lit(1)).alias("n_records")
    )


def sparse_columns(df: DataFrame, max_null_share: float = 0.9) -> list[str]:
    """Columns whose NULL count is at least ``max_null_share`` of the rows.

    One aggregate computes every column's non-null count; only the counts reach
    the driver.  An empty table prunes nothing.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(quote(c))).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs).first()
    rows = counts["_rows"]
    return [c for i, c in enumerate(df.columns) if rows and not (rows - counts[f"_nn{i}"] < max_null_share * rows)]


def prune_sparse_columns(df: DataFrame, max_null_share: float = 0.9, required: Sequence[str] = ()) -> DataFrame:
    """Keeps a column only if fewer than ``max_null_share`` of its values are NULL.

    Exactly that share is dropped.  Pruning a ``required`` column is an error.
    """
    drop = sparse_columns(df, max_null_share)
    lost = [c for c in required if c in drop]
    if lost:
        raise ValueError(f"required columns are at least {max_null_share:.0%} null: {lost}")
    return df.drop(*drop)
