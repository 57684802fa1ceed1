"""Joining two sources of the same entities and resolving their competing fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.names import quote


def join_sources(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Inner equi-join on ``on`` where NULL matches NULL; shared names get suffixes.

    Repeated keys on either side fan out, one row per matching pair.  The key
    appears once, from the left.  The join strategy is left to the planner:
    with adaptive execution a side that proves small at run time is broadcast,
    otherwise both sides are shuffled on the key.
    """
    shared = (set(left.columns) & set(right.columns)) - {on}
    lcols = [F.col(quote(c)).alias(c + suffixes[0] if c in shared else c) for c in left.columns]
    rcols = [F.col(quote(c)).alias(c + suffixes[1] if c in shared else c) for c in right.columns if c != on]
    l = left.select(*lcols)
    r = right.select(F.col(quote(on)).alias("_join_key"), *rcols)
    joined = l.join(r, F.col(quote(on)).eqNullSafe(F.col("_join_key")), "inner")
    return joined.drop("_join_key")


def find_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` and ``b`` are not both known and equal."""
    return df.filter(~F.coalesce(F.col(quote(a)) == F.col(quote(b)), F.lit(False)))


def zero_fallback(primary: Column, fallback: Column) -> Column:
    """``fallback`` where ``primary`` is exactly 0; NULL stays NULL.  Not a coalesce."""
    p = primary.cast("double")
    return F.when(p == 0, fallback.cast("double")).otherwise(p)


def fill_zero_from(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Replaces a zero ``primary`` by ``fallback``, then drops ``fallback``."""
    out = df.withColumn(primary, zero_fallback(F.col(quote(primary)), F.col(quote(fallback))))
    return out.drop(fallback)


def fill_zeros(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    for primary, fallback in pairs:
        df = fill_zero_from(df, primary, fallback)
    return df
