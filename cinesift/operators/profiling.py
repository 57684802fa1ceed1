"""Data-quality profiles: counts, null profiles, frequencies, summaries and bins.

Each profile is one aggregation over the input (two for the histogram, whose
bin edges depend on the data), with partial aggregation before any shuffle, so
a profile of a huge table moves only per-partition summaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.functions.names import quote
from cinesift.operators import running
from cinesift.settings import stored_step


def null_profile(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    name: str = "column_name",
    null_first: bool = True,
) -> DataFrame:
    """One row per column: its null and non-null counts, from a single aggregate."""
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(quote(c))).alias(f"_nn{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias(name),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    out = one.select(F.inline(entries))
    order = [name, "null_count", "non_null_count"] if null_first else [name, "non_null_count", "null_count"]
    return out.select(*order)


def value_counts(df: DataFrame, col: str, dropna: bool = True, count_name: str = "count") -> DataFrame:
    """Frequency of each distinct value of ``col``; NULL left out when ``dropna``."""
    c = F.col(quote(col))
    src = df.filter(c.isNotNull()) if dropna else df
    return src.groupBy(c.alias(col)).agg(F.count(F.lit(1)).alias(count_name))


def value_counts_json(df: DataFrame, value: Column, name: str = "value_json", count_name: str = "records") -> DataFrame:
    """Frequencies of string-or-list values, compared as JSON text.

    A list is one value and ``"x"`` differs from ``["x"]``; absent and JSON null
    form one group whose text is NULL.
    """
    text = F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))
    return df.groupBy(text.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def _comparable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.MapType, T.VariantType)) or (
        isinstance(dtype, (T.ArrayType, T.StructType)) and "map" in dtype.simpleString()
    ):
        return F.to_json(c)
    return c


def constant_columns(df: DataFrame, name: str = "column_name") -> DataFrame:
    """Columns with exactly one distinct value, NULL counting as a value.

    One aggregate: a column qualifies when the table has rows and either every
    value is NULL, or none is and ``min = max``.  Arrays compare whole, in order.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = _comparable(F.col(quote(f.name)), f.dataType)
        aggs += [F.count(c).alias(f"_nn{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    flags = F.array(
        *[
            F.struct(
                F.lit(f.name).alias(name),
                (
                    (F.col("_rows") > 0)
                    & (
                        (F.col(f"_nn{i}") == 0)
                        | ((F.col(f"_nn{i}") == F.col("_rows")) & (F.col(f"_lo{i}") == F.col(f"_hi{i}")))
                    )
                ).alias("_constant"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one.select(F.inline(flags)).filter("_constant").select(name)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], partitions: int | None = None) -> list:
    """Exact quantiles with linear interpolation (position ``p * (n - 1)``), for any cardinality.

    The values are reduced to ``(value, count)`` first, so a value that holds a
    large share of the rows is one row.  Those are range-partitioned by value
    and written to the shared checkpoint folder; one small aggregate gives each
    partition's row count (one row per partition to the driver), and each
    needed rank is then picked inside its own partition with a window over
    that partition only.  Only the picked values reach the driver.
    """
    from cinesift.settings import cut_lineage

    spark = df.sparkSession
    c = F.col(quote(col))
    counts = df.filter(c.isNotNull()).groupBy(c.cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    parts_n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = cut_lineage(counts.repartitionByRange(parts_n, "v").withColumn("part", F.spark_partition_id()))
    sizes = {r["part"]: r["rows"] for r in ranged.groupBy("part").agg(F.sum("n").alias("rows")).collect()}
    total = sum(sizes.values())
    if total == 0:
        return [None for _ in probs]
    starts, acc = {}, 0
    for part in sorted(sizes):
        starts[part] = acc
        acc += sizes[part]

    def locate(rank: int) -> tuple[int, int]:
        part = max(p for p in starts if starts[p] <= rank)
        return part, rank - starts[part]

    ranks = set()
    for p in probs:
        pos = p * (total - 1)
        ranks |= {math.floor(pos), math.ceil(pos)}
    wanted = {r: locate(r) for r in ranks}
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    cond = F.lit(False)
    for part, local in wanted.values():
        cond = cond | ((F.col("part") == part) & (F.col("_upto") - F.col("n") <= local) & (F.col("_upto") > local))
    needed_parts = sorted({part for part, _ in wanted.values()})
    picked = (
        ranged.filter(F.col("part").isin(needed_parts)).withColumn("_upto", upto).filter(cond)
        .select("part", "v", "n", "_upto").collect()
    )
    by_rank = {}
    for r, (part, local) in wanted.items():
        for row in picked:
            if row["part"] == part and row["_upto"] - row["n"] <= local < row["_upto"]:
                by_rank[r] = row["v"]
    out = []
    for p in probs:
        pos = p * (total - 1)
        lo, hi = by_rank[math.floor(pos)], by_rank[math.ceil(pos)]
        out.append(lo + (pos - math.floor(pos)) * (hi - lo))
    return out


def describe_column(df: DataFrame, col: str, many_values: bool = False) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of ``col``.

    By default the quartiles come from ``percentile``, whose partial
    aggregates keep a value -> frequency map: almost free on a low-cardinality
    column such as star ratings.  With ``many_values`` they come from
    :func:`exact_quantiles`, whose memory does not grow with the number of
    distinct values.
    """
    c = F.col(quote(col))
    src = df.filter(c.isNotNull())
    aggs = [F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"), F.max(c).alias("max")]
    if many_values:
        q25, q50, q75 = exact_quantiles(src, col, [0.25, 0.5, 0.75])
        quartiles = [F.lit(q25).cast("double"), F.lit(q50).cast("double"), F.lit(q75).cast("double")]
        one = src.agg(*aggs)
    else:
        one = src.agg(*aggs, F.percentile(c, [0.25, 0.5, 0.75]).alias("_q"))
        quartiles = [F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]]
    return one.select(
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        quartiles[0].alias("q25"),
        quartiles[1].alias("q50"),
        quartiles[2].alias("q75"),
        "max",
    )


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles from Spark's mergeable quantile sketch.

    The rank error is at most ``n / accuracy``; every result is a value that
    occurs in the data.  Columns are named ``q`` + the percentage.
    """
    c = F.col(quote(col))
    one = df.filter(c.isNotNull()).agg(F.percentile_approx(c, list(probs), accuracy).alias("_q"))
    return one.select(*[F.col("_q")[i].alias(f"q{round(p * 100)}") for i, p in enumerate(probs)])


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed.

    The bounds come from one small aggregate (two numbers reach the driver); the
    counting pass then bins with comparisons against the same ``lower``/``upper``
    values it reports, so a value on an edge lands where the table says it does.
    """
    spark = df.sparkSession
    c = F.col(quote(col))
    vals = df.filter(c.isNotNull()).select(c.cast("double").alias("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, rows bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    edges = [lo + i * w for i in range(bins + 1)]
    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    lower_of = F.element_at(F.array(*[F.lit(e) for e in edges]), guess)
    upper_of = F.element_at(F.array(*[F.lit(e) for e in edges]), guess + 1)
    fixed = (
        F.when(guess < 1, F.lit(1))
        .when(guess > bins, F.lit(bins))
        .when(F.col("v") < lower_of, guess - 1)
        .when((F.col("v") >= upper_of) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = vals.select(F.greatest(F.least(fixed, F.lit(bins)), F.lit(1)).alias("bin")).groupBy("bin").count()
    frame = spark.createDataFrame(
        [(i, edges[i - 1], edges[i]) for i in range(1, bins + 1)], "bin int, lower double, upper double"
    )
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows"))
    )


def pair_counts(df: DataFrame, x: Column, y: Column, fill: float | None = 0.0,
                names: tuple[str, str] = ("x", "y"), count_name: str = "pairs") -> DataFrame:
    """Counts of distinct ``(x, y)`` value pairs, NULL replaced by ``fill`` (or skipped when None)."""
    if fill is None:
        src = df.filter(x.isNotNull() & y.isNotNull())
        keys = [x.alias(names[0]), y.alias(names[1])]
    else:
        src = df
        keys = [F.coalesce(x.cast("double"), F.lit(fill)).alias(names[0]),
                F.coalesce(y.cast("double"), F.lit(fill)).alias(names[1])]
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def binned_pairs(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Counts ``measure, x, y`` pairs in a grid whose size doesn't depend on the data.

    Each measure's values other than 0 are dealt to about equally full bins from
    1, for ``x`` and ``y`` apart; equal values share a bin, and 0 has bin 0.
    Returns ``measure, x_bin, y_bin, pairs`` for the cells that occur, and the
    smallest and greatest value of each bin: ``x_min, x_max, y_min, y_max``.
    """
    cells = stored_step(pairs.groupBy("measure", "x", "y").agg(F.count(F.lit(1)).alias("pairs")), "value-pairs")
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("value")) for s in ("x", "y")]))
    values = cells.select(F.col("measure"), "pairs", sides).groupBy("measure", "side", "value").agg(F.sum("pairs").alias("n"))
    ranged = values.repartitionByRange("measure", "side", "value").withColumn("part", F.spark_partition_id())
    ranged = stored_step(ranged.withColumn("of", F.struct("measure", "side")), "ranged-values")
    counted = F.when(F.col("value") != 0, F.col("n")).otherwise(0)
    totals = ranged.groupBy("of").agg(F.sum(counted).alias("total"))
    place = running.with_totals_before(ranged, "of", "part", "value", smaller=counted).join(totals, "of")
    number = F.when(F.col("value") == 0, 0).otherwise(F.expr(f"1 + {bins} * smaller div total")).cast("int")
    place = stored_step(place.select("measure", "side", "value", number.alias("bin")), "value-bins")
    ends = place.groupBy("measure", "side", "bin").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    grid = cells
    for side in ("x", "y"):
        own = place.where(F.col("side") == side).select("measure", F.col("value").alias(side), F.col("bin").alias(f"{side}_bin"))
        grid = grid.join(own, ["measure", side])
    grid = grid.groupBy("measure", "x_bin", "y_bin").agg(F.sum("pairs").alias("pairs"))
    for side in ("x", "y"):
        names = {"bin": f"{side}_bin", "least": f"{side}_min", "most": f"{side}_max"}
        grid = grid.join(ends.where(F.col("side") == side).drop("side").withColumnsRenamed(names), ["measure", f"{side}_bin"])
    return grid


def pattern_coverage(df: DataFrame, text: Column, patterns: Mapping[str, str], total: str = "texts") -> DataFrame:
    """One row: non-null texts, and how many each named Java regex finds."""
    aggs = [F.count(text).alias(total)]
    aggs += [F.count_if(text.rlike(p)).alias(n) for n, p in patterns.items()]
    return df.agg(*aggs)


def row_counts(stages: Mapping[str, DataFrame], name: str = "stage", count_name: str = "records") -> DataFrame:
    """One row per named stage with its row count (one aggregate per stage, unioned)."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_name)).select(F.lit(s).alias(name), count_name)
             for s, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(df: DataFrame) -> DataFrame:
    """Column names and Spark types, sorted by name (metadata only, no data read)."""
    spark = df.sparkSession
    return spark.createDataFrame(sorted(df.dtypes), "column_name string, data_type string")
