"""Grouped counts and the count pivot (one row per key, one column per value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.names import quote


def group_count(df: DataFrame, keys: Sequence[str], col: str, name: str = "count") -> DataFrame:
    """Non-null ``col`` per key combination; rows with a NULL key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*[F.col(quote(k)) for k in keys])
        .agg(F.count(F.col(quote(col))).alias(name))
    )


def value_label(v: object) -> str:
    """Text of a pivot value as Python prints it (``4.0``, ``0.5``)."""
    return str(v)


def pivot_values(df: DataFrame, column: str) -> list:
    """Distinct non-null values of ``column``, ascending; each becomes a column of the pivot."""
    c = F.col(quote(column))
    rows = df.filter(c.isNotNull()).select(c.alias("v")).distinct().orderBy("v").collect()
    return [r["v"] for r in rows]


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    col: str,
    values: Sequence | None = None,
    prefix: str = "",
) -> DataFrame:
    """One row per ``index``, one column per value of ``column`` holding non-null ``col`` counts.

    Written as one conditional count per value in a single aggregate: one
    shuffle, with partial aggregation, where ``groupBy().pivot()`` plans two.
    Rows with a NULL index or value are dropped; a missing combination is 0.
    """
    if values is None:
        values = pivot_values(df, column)
    src = df.dropna(subset=[index, column])
    c, v = F.col(quote(column)), F.col(quote(col))
    aggs = [F.count(F.when(c == F.lit(x), v)).alias(prefix + value_label(x)) for x in values]
    if not aggs:
        return src.select(F.col(quote(index))).distinct()
    return src.groupBy(F.col(quote(index))).agg(*aggs)


def attach_counts(df: DataFrame, counts: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join of ``df`` to a per-key table; the right key column is dropped."""
    r = counts.withColumnRenamed(right_on, "_right_key")
    joined = df.join(r, F.col(quote(left_on)) == F.col("_right_key"), "left")
    return joined.drop("_right_key")


def fill_nulls(df: DataFrame, cols: Sequence[str], value: float | int = 0) -> DataFrame:
    """Replaces NULL in ``cols`` by ``value`` (names with dots are safe)."""
    wanted = set(cols)
    return df.select(
        *[
            (F.coalesce(F.col(quote(c)), F.lit(value)).alias(c) if c in wanted else F.col(quote(c)))
            for c in df.columns
        ]
    )
