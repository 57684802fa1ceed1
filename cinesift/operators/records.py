"""Operators over irregular records held as ``rec map<string, variant>``.

A record keeps its raw keys (case, inner and trailing spaces, Unicode) until they
are canonical.  Presence is tested with ``map_contains_key``, so a key holding a
JSON null counts as present, exactly like ``key in dict``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions import values as V

RECORD_TYPE = "map<string,variant>"


def parse_records(df: DataFrame, body: str = "body", order: str = "record_no") -> DataFrame:
    """JSON object text to ``(order, rec map<string, variant>)``; other columns are dropped.

    The parse is the output of a one-row generator.  A plain projection would
    let the optimizer copy ``from_json`` into every filter pushed below it (the
    film filter, the non-empty test Spark adds before an explode), parsing each
    body several times; filters are never pushed below a generator's output.
    """
    parsed = F.struct(F.from_json(F.col(body), RECORD_TYPE).alias("rec"))
    return df.select(F.col(order), F.inline_outer(F.transform(F.array(parsed), lambda p: F.struct(last_values(p["rec"]).alias("rec")))))


def last_values(rec: Column) -> Column:
    """The record with every key once; a key that the JSON text repeats keeps its last value."""
    keys = F.array_distinct(F.map_keys(rec))
    last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(rec), lambda e: e["key"] == k), -1)["value"])
    return F.when(F.size(keys) < F.size(rec), F.map_from_arrays(keys, last)).otherwise(rec)


def has_key(rec: Column, key: str) -> Column:
    return F.map_contains_key(rec, F.lit(key))


def key_filter(
    rec: Column,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Predicate on key presence: one of ``any_of``, all of ``all_of``, none of ``none_of``."""
    cond = F.lit(True)
    if any_of:
        alt = F.lit(False)
        for k in any_of:
            alt = alt | has_key(rec, k)
        cond = cond & alt
    for k in all_of:
        cond = cond & has_key(rec, k)
    for k in none_of:
        cond = cond & ~has_key(rec, k)
    return cond


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    rec: str = "rec",
) -> DataFrame:
    """Keeps records by key presence (a JSON-null value counts as present)."""
    return df.filter(key_filter(F.col(rec), any_of, all_of, none_of))


def fold_keys(rec: Column, keys: Iterable[str], into: str) -> Column:
    """Moves the held ``keys`` into one object under ``into``.

    When none of them is held the record is returned unchanged: the new key is
    absent, never an empty object.
    """
    keys = list(keys)
    folded = F.map_filter(rec, lambda k, v: k.isin(keys))
    rest = F.map_filter(rec, lambda k, v: ~k.isin(keys + [into]))
    merged = F.map_concat(rest, F.create_map(F.lit(into), F.to_variant_object(folded)))
    return F.when(F.size(folded) > 0, merged).otherwise(rec)


def folded_keys_text(rec: Column, keys: Iterable[str]) -> Column:
    """The held ``keys`` as ``map<string, string>`` of JSON text; NULL when none is held."""
    keys = list(keys)
    folded = F.map_filter(rec, lambda k, v: k.isin(keys))
    return F.when(F.size(folded) > 0, F.transform_values(folded, lambda k, v: F.to_json(v)))


def _rename_plan(rec: Column, renames: Sequence[tuple[str, str]]):
    """Symbolic run of ordered, overwriting renames.

    Returns ``{key: (present, value)}`` for every key a rename touches, where
    ``present`` and ``value`` are expressions over the original record.  Each
    rename moves the old key's value (JSON null included) to the new key; a
    later rename overwrites an earlier one, and chains are followed.
    """
    state: dict[str, tuple[Column, Column]] = {}

    def current(key: str) -> tuple[Column, Column]:
        if key not in state:
            state[key] = (has_key(rec, key), rec[key])
        return state[key]

    for old, new in renames:
        old_present, old_value = current(old)
        new_present, new_value = current(new)
        state[new] = (old_present | new_present, F.when(old_present, old_value).otherwise(new_value))
        state[old] = (F.lit(False), F.lit(None).cast("variant"))
    return state


def merge_synonyms(rec: Column, renames: Sequence[tuple[str, str]]) -> Column:
    """Applies ordered, overwriting key renames to a record in one expression."""
    plan = _rename_plan(rec, renames)
    touched = list(plan)
    untouched = F.map_filter(rec, lambda k, v: ~k.isin(touched))
    entries = F.array(
        *[
            F.when(present, F.struct(F.lit(k).alias("key"), value.alias("value")))
            for k, (present, value) in plan.items()
        ]
    )
    renamed = F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))
    return F.map_concat(untouched, renamed)


def normalize_records(
    df: DataFrame,
    fold: Iterable[str],
    into: str,
    renames: Sequence[tuple[str, str]],
    rec: str = "rec",
) -> DataFrame:
    """Folds alternate keys, then applies the renames.

    Two projections on purpose: the rename expression reads the record many
    times, and the planner keeps an expensive fold in its own projection rather
    than copying it into every read.
    """
    folded = df.withColumn(rec, fold_keys(F.col(rec), fold, into))
    return folded.withColumn(rec, merge_synonyms(F.col(rec), renames))


def record_fields(df: DataFrame, order: str = "record_no", rec: str = "rec") -> DataFrame:
    """One row per record and present key: ``(order, key, kind, value_json)``."""
    exploded = df.select(F.col(order), F.explode(F.col(rec)).alias("key", "value"))
    return exploded.select(
        order,
        "key",
        V.value_kind(F.col("value")).alias("kind"),
        V.json_text(F.col("value")).alias("value_json"),
    )


def key_type_census(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Records per (key, JSON kind) over the whole input."""
    exploded = df.select(F.explode(F.col(rec)).alias("key", "value"))
    return (
        exploded.groupBy("key", V.value_kind(F.col("value")).alias("kind"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def _marker() -> Column:
    """One entry with a NULL key, added to every record so records can be counted with keys."""
    return F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))


def _entries(rec: Column) -> Column:
    """The record's entries; an unreadable (NULL) record has none."""
    return F.map_entries(F.coalesce(rec, F.create_map().cast(RECORD_TYPE)))


def key_counts(entries: DataFrame) -> DataFrame:
    """``(key, present_count, non_null_count)`` per key; the NULL key counts the records."""
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("present_count"), F.count_if(V.has_value(F.col("value"))).alias("non_null_count")
    )


def presence_counts(entries: DataFrame) -> DataFrame:
    """``(key, present_count, non_null_count, row_count)`` from exploded ``(key, value)`` rows.

    Each record contributes one marker row with a NULL key, so the aggregate
    that counts keys also counts records; a window over the small per-key
    result spreads the record count.
    """
    counts = key_counts(entries)
    everything = Window.partitionBy()
    return (
        counts.withColumn("row_count", F.max(F.when(F.col("key").isNull(), F.col("present_count"))).over(everything))
        .filter(F.col("key").isNotNull())
        .select("key", "present_count", "non_null_count", "row_count")
    )


def key_presence(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Per key present anywhere: ``(key, present_count, non_null_count, row_count)``.

    One pass, no join, nothing on the driver.  The explode is an outer one over
    the entries plus a marker, so Spark adds no extra filter that would
    evaluate the record twice.
    """
    exploded = df.select(F.inline_outer(F.concat(_entries(F.col(rec)), _marker())))
    return presence_counts(exploded)


def sql_text(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CanonicalKeys:
    """A record's canonical fields after folding alternate keys and ordered renames.

    Instead of rebuilding every record's map, each canonical field is an
    expression over the raw record: a symbolic run of the renames gives, per
    final key, its raw source keys in priority order, and the value is the
    first one present.  The folded key ``into`` holds the alternate keys.

    Expressions are written as SQL text and parsed once by Spark, so building
    a plan with dozens of them costs one call each rather than one per node.
    """

    def __init__(self, fold: Sequence[str], into: str, renames: Sequence[tuple[str, str]]):
        self.fold = list(fold)
        self.into = into
        self.renames = list(renames)
        renamed = {k for pair in self.renames for k in pair}
        if renamed & (set(self.fold) | {into}):
            raise ValueError("folded keys and renamed keys must be distinct")
        sources: dict[str, list[str]] = {}
        for old, new in self.renames:
            moved = sources.get(old, [old])
            sources[new] = moved + sources.get(new, [new])
            sources[old] = []
        self.sources = sources
        self.touched = sorted(renamed | set(self.fold) | {into})
        self.derived = [k for k, src in sources.items() if src] + [into]

    @staticmethod
    def _has(rec: str, key: str) -> str:
        return f"map_contains_key({rec}, {sql_text(key)})"

    @staticmethod
    def _get(rec: str, key: str) -> str:
        return f"{rec}[{sql_text(key)}]"

    def _folded_sql(self, rec: str) -> str:
        return "(" + " OR ".join(self._has(rec, k) for k in self.fold) + ")"

    def present_sql(self, rec: str, key: str) -> str:
        if key in self.fold:
            return "false"
        if key == self.into:
            return f"({self._folded_sql(rec)} OR {self._has(rec, key)})"
        if key in self.sources:
            src = self.sources[key]
            return "(" + " OR ".join(self._has(rec, k) for k in src) + ")" if src else "false"
        return self._has(rec, key)

    def value_sql(self, rec: str, key: str) -> str:
        """The canonical value (variant); NULL when the key is absent after normalization."""
        if key in self.fold:
            return "CAST(NULL AS VARIANT)"
        if key == self.into:
            names = ", ".join(sql_text(k) for k in self.fold)
            folded = f"to_variant_object(map_filter({rec}, (k, v) -> k IN ({names})))"
            return f"CASE WHEN {self._folded_sql(rec)} THEN {folded} ELSE {self._get(rec, key)} END"
        if key in self.sources:
            src = self.sources[key]
            if not src:
                return "CAST(NULL AS VARIANT)"
            whens = " ".join(f"WHEN {self._has(rec, k)} THEN {self._get(rec, k)}" for k in src)
            return f"CASE {whens} END"
        return self._get(rec, key)

    def present(self, rec: Column | str, key: str) -> Column:
        return F.expr(self.present_sql(_name(rec), key))

    def value(self, rec: Column | str, key: str) -> Column:
        return F.expr(self.value_sql(_name(rec), key))

    def presence_entries_sql(self, rec: str, extra: Sequence[tuple[str, str]] = ()) -> str:
        """Per record, ``(key, value)`` entries for presence counting: raw entries first,
        then derived keys (the folded key's value is a stand-in object), ``extra``
        (name, SQL value) pairs, and a marker with a NULL key."""
        parts = []
        for k in self.derived:
            if k == self.into:
                value = f"CASE WHEN {self._folded_sql(rec)} THEN parse_json('{{}}') ELSE {self._get(rec, k)} END"
            else:
                value = self.value_sql(rec, k)
            parts.append(
                f"CASE WHEN {self.present_sql(rec, k)} THEN named_struct('key', {sql_text(k)}, 'value', {value}) END"
            )
        for k, value in extra:
            parts.append(f"named_struct('key', {sql_text(k)}, 'value', {value})")
        marker = "array(named_struct('key', CAST(NULL AS STRING), 'value', CAST(NULL AS VARIANT)))"
        raw = f"map_entries(coalesce({rec}, CAST(map() AS {RECORD_TYPE})))"
        return f"concat({raw}, array({', '.join(parts)}), {marker})"

    def exploded_presence(self, df: DataFrame, rec: str = "rec", extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
        """``(key, value)`` rows of the canonical records, plus one marker row per record.

        An outer explode, so Spark adds no filter that would evaluate the
        entries twice; raw entries are the first ``size(rec)`` positions, so
        touched raw keys are dropped by position.
        """
        r = _name(rec)
        out = df.select(
            F.expr(f"size(coalesce({r}, CAST(map() AS {RECORD_TYPE})))").alias("_n"),
            F.posexplode_outer(F.expr(self.presence_entries_sql(r, extra))).alias("_pos", "_e"),
        )
        touched = self.touched + [k for k, _ in extra]
        keep = F.col("_e").isNotNull() & (
            F.col("_e.key").isNull() | (F.col("_pos") >= F.col("_n")) | ~F.col("_e.key").isin(touched)
        )
        return out.filter(keep).select(F.col("_e.key").alias("key"), F.col("_e.value").alias("value"))


def _name(rec: Column | str) -> str:
    if isinstance(rec, str):
        return "`" + rec.replace("`", "``") + "`"
    raise TypeError("pass the record column by name")


def key_null_counts(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Per key present anywhere: ``(key, non_null_count, null_count)``; absent counts as null."""
    return key_presence(df, rec).select(
        "key", "non_null_count", (F.col("row_count") - F.col("non_null_count")).alias("null_count")
    )


def discover_keys(df: DataFrame, rec: str = "rec", order: str = "record_no") -> list[str]:
    """Distinct keys in first-appearance order (record order, then position in the record).

    Only key names reach the driver: each becomes a column, so a table's schema bounds them.
    """
    firsts = (
        df.select(F.col(order), F.posexplode(F.map_keys(F.col(rec))).alias("pos", "key"))
        .groupBy("key")
        .agg(F.min(F.struct(F.col(order), F.col("pos"))).alias("first"))
    )
    return [r["key"] for r in firsts.orderBy("first").select("key").collect()]


def unique_column_names(keys: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    """Column names for keys, made unique without regard to case.

    Spark resolves names case-insensitively by default, so ``Release Date`` and
    ``Release date`` would clash; later ones get a ``#2``, ``#3`` suffix.
    ``reserved`` names (the order column) count as already taken.
    """
    taken: set[str] = {r.lower() for r in reserved}
    out = []
    for k in keys:
        name, n = k, 1
        while name.lower() in taken:
            n += 1
            name = f"{k}#{n}"
        taken.add(name.lower())
        out.append(name)
    return out


def records_to_table(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    rec: str = "rec",
    order: str = "record_no",
) -> DataFrame:
    """One column per key; an absent key or a JSON null is SQL NULL.

    Without ``keys`` a small job discovers them first.  Values stay ``variant``,
    so strings, lists and numbers keep their type.
    """
    if keys is None:
        keys = discover_keys(df, rec, order)
    names = unique_column_names(keys, reserved=[order])
    cols = [V.sql_value(F.col(rec)[k]).alias(n) for k, n in zip(keys, names)]
    return df.select(F.col(order), *cols)


def key_types(df: DataFrame, rec: str = "rec", order: str = "record_no") -> dict[str, str]:
    """The narrowest type that holds all values of each key, keys in first-appearance order.

    Whole numbers and decimals share a decimal type.  Where values have nothing
    in common, or are objects, whose fields may differ from record to record,
    the type is ``VARIANT``.  Only keys and types reach the driver.
    """
    entries = df.select(F.col(order), F.posexplode(F.col(rec)).alias("pos", "key", "value"))
    found = entries.groupBy("key").agg(
        F.min(F.struct(F.col(order), F.col("pos"))).alias("first"), F.schema_of_variant_agg(F.col("value")).alias("type")
    )
    types = {row["key"]: row["type"] for row in found.orderBy("first").select("key", "type").collect()}
    return {key: "VARIANT" if "OBJECT<" in type_ or "VOID" in type_ else type_ for key, type_ in types.items()}


def records_to_typed_table(df: DataFrame, types: dict[str, str] | None = None, rec: str = "rec", order: str = "record_no") -> DataFrame:
    """One column per key, of the type that all its values share; an absent key or a JSON null is SQL NULL.

    Without ``types`` a job over the same records finds them first.
    """
    if types is None:
        types = key_types(df, rec, order)
    names = unique_column_names(list(types), reserved=[order])
    values = {key: V.sql_value(F.col(rec)[key]) for key in types}
    typed = [values[key] if type_ == "VARIANT" else F.variant_get(values[key], "$", type_) for key, type_ in types.items()]
    return df.select(F.col(order), *[column.alias(name) for column, name in zip(typed, names)])
