"""Properties: format-then-parse round trips and results independent of partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinesift.functions import parsing as P
from cinesift.operators import cleaning

MONTHS = P.MONTH_NAMES


def parse_all(spark, texts, expr, dtype):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = {r.i: r.v for r in df.select("i", expr(F.col("t")).cast(dtype).alias("v")).collect()}
    return [out[i] for i in range(len(texts))]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(1_000, 999_999_999_999), min_size=1, max_size=30))
def test_grouped_dollars_round_trip(spark, amounts):
    texts = [f"${n:,}" for n in amounts]
    assert parse_all(spark, texts, P.parse_money_text, "double") == [float(n) for n in amounts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 9), st.sampled_from(["million", "billion"])),
                min_size=1, max_size=30))
def test_scaled_dollars_round_trip(spark, amounts):
    texts = [f"${whole}.{tenth} {unit}" for whole, tenth, unit in amounts]
    expected = [float(f"{whole}.{tenth}") * (1e6 if unit == "million" else 1e9) for whole, tenth, unit in amounts]
    assert parse_all(spark, texts, P.parse_money_text, "double") == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)), min_size=1, max_size=30))
def test_dates_round_trip(spark, dates):
    full = [f"{MONTHS[d.month - 1]} {d.day}, {d.year}" for d in dates]
    iso = [d.isoformat() for d in dates]
    expected_full = [d if d.day >= 10 else dt.date(d.year, 1, 1) for d in dates]
    expected_iso = [d if d.day >= 10 else dt.date(d.year, 1, 1) for d in dates]
    assert parse_all(spark, full, P.parse_mixed_date, "date") == expected_full
    assert parse_all(spark, iso, P.parse_mixed_date, "date") == expected_iso


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 59)), min_size=1, max_size=30))
def test_durations_round_trip(spark, parts):
    hm = [f"{h} hours {m} minutes" if h else f"{m} minutes" for h, m in parts]
    expected = [float(h * 60 + m) for h, m in parts]
    assert parse_all(spark, hm, P.parse_duration, "double") == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 100)), max_size=50),
       st.integers(1, 6))
def test_dedupe_independent_of_order_and_partitions(spark, rows, parts):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(list(reversed(data)), "n bigint, k string, v int").repartition(parts)
    got = sorted((r.n, r.k, r.v) for r in cleaning.dedupe_keep_first(df, ["k"], "n").collect())
    first = {}
    for n, k, v in data:
        first.setdefault(k, (n, k, v))
    assert got == sorted(first.values())
