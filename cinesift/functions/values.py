"""Helpers for JSON values held as Spark ``VARIANT``.

Irregular records are kept as ``map<string, variant>``: a key that is absent is
missing from the map, while a key holding JSON ``null`` maps to a variant null,
which is *not* a SQL NULL.  These helpers turn such values into typed columns
without any Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_kind(v: Column) -> Column:
    """JSON kind of a variant: string, list, number, boolean, object or null.

    SQL NULL (an absent key) gives SQL NULL.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("list"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def has_value(v: Column) -> Column:
    """True when the value is present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def json_text(v: Column) -> Column:
    """The value as JSON text; a JSON null gives the text ``null``."""
    return F.to_json(v)


def sql_value(v: Column) -> Column:
    """The variant with JSON null turned into SQL NULL."""
    return F.when(has_value(v), v)


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL (lists, numbers, nulls)."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def string_array(v: Column) -> Column:
    """The value as ``array<string>``: a list keeps its order, a scalar is one element.

    Absent keys and JSON null give NULL.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(~has_value(v), F.lit(None).cast("array<string>"))
        .when(t.startswith("ARRAY"), F.try_variant_get(v, "$", "array<string>"))
        .otherwise(F.array(F.try_variant_get(v, "$", "string")))
    )


def list_to_text(v: Column) -> Column:
    """Joins a list with single spaces; a string passes through; anything else is NULL."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("ARRAY"), F.array_join(F.try_variant_get(v, "$", "array<string>"), " "))
        .when(t == "STRING", F.variant_get(v, "$", "string"))
    )
