"""Samples of a bounded size that do not depend on how a table is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(column: str) -> Column:
    """A number above 0 and up to 1 that depends only on the column's value."""
    return (F.shiftrightunsigned(F.xxhash64(column, F.lit("sample")), 11) + 1) / F.lit(float(1 << 53))


def bounded_sample(rows: DataFrame, column: str, most: int) -> DataFrame:
    """At most ``most`` rows: those with the smallest hashed ``column``.

    Tasks first leave out all but slightly more than the wanted share, so what
    is sorted does not grow with the table.
    """
    total = rows.count()
    share = min(1.0, (1.2 * most + 50) / max(1, total))
    return rows.where(uniform(column) <= share).orderBy(uniform(column), column).limit(most)
