"""Parser cases worked out by hand from the money, date and duration rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinesift.functions import parsing as P

NBSP = chr(0xA0)

MONEY = [
    ("$21.5 million", 21_500_000.0),
    ("US$3 Million", 3_000_000.0),
    ("$3 millon", 3_000_000.0),
    ("$1.25 billion", 1_250_000_000.0),
    ("$1,234,567", 1_234_567.0),
    ("$ 12,000", 12_000.0),
    ("$1.2–1.5 million", 1_500_000.0),
    ("$10–$12 million", 12_000_000.0),
    ("$4 million $9,000,000", 4_000_000.0),
    ("$1.234", 1.234),
    ("$1,234,567 million", 1234.0),
    ("$5 million (1990–91)", None),
    ("$10-million", None),
    ("$500", None),
    ("£3 million", None),
    ("$1,234 million", None),
    ("$1.234.567", None),
    ("$6 [1] million", None),
    (None, None),
]

DATES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("July 1990", dt.date(1990, 7, 1)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("1990", dt.date(1990, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("July 4, 1996", dt.date(1996, 1, 1)),
    ("1996-07-04", dt.date(1996, 1, 1)),
    ("July 4, 1996 ( 1996-07-04 )", dt.date(1996, 1, 1)),
    ("TBA", None),
    ("February 30, 1990", None),
    ("0000", None),
    (None, None),
]

DURATIONS = [
    ("102 minutes", 102.0),
    ("95 min", 95.0),
    ("1 hour 30 minutes", 90.0),
    ("1h 48m", 108.0),
    ("2 hours", 120.0),
    ("90–100 minutes", 100.0),
    ("1 hour and 30 minutes", 60.0),
    ("1.5 hours", 300.0),
    ("90 Minutes", 0.0),
    ("unknown", 0.0),
    (None, None),
]


def with_nbsp(cases):
    """Each spaced input again with a no-break space in place of every space."""
    return cases + [(t.replace(" ", NBSP), e) for t, e in cases if t and " " in t]


def run(spark, cases, expr, dtype):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", expr(F.col("t")).cast(dtype).alias("v")).collect()}
    return [(t, e, got[i]) for i, (t, e) in enumerate(cases)]


@pytest.mark.parametrize("citations", [False, True])
def test_money(spark, citations):
    cases = with_nbsp(MONEY)
    for text, expected, got in run(spark, cases, lambda c: P.parse_money_text(c, citations), "double"):
        if citations and text and text.replace(NBSP, " ") == "$6 [1] million":
            expected = 6_000_000.0
        assert got == expected, text


def test_dates(spark):
    for text, expected, got in run(spark, with_nbsp(DATES), P.parse_mixed_date, "date"):
        assert got == expected, text


def test_durations(spark):
    for text, expected, got in run(spark, with_nbsp(DURATIONS), P.parse_duration, "double"):
        assert got == expected, text


def test_duration_forms(spark):
    df = spark.createDataFrame(
        [("102 minutes",), ("95 min",), ("100 minutes\n",), ("90 Minutes",), ("1h 48m",), ("about 90 minutes",)], "t string"
    )
    got = {r.t: (r.s, r.l) for r in df.select("t", P.is_strict_minutes(F.col("t")).alias("s"),
                                              P.is_loose_minutes(F.col("t")).alias("l")).collect()}
    assert got["102 minutes"] == (True, True)
    assert got["95 min"] == (False, True)
    assert got["100 minutes\n"] == (True, True)
    assert got["90 Minutes"] == (True, True)
    assert got["1h 48m"] == (False, False)
    assert got["about 90 minutes"] == (False, False)


def test_range_collapse_and_citations(spark):
    df = spark.createDataFrame([("$10–$12 million",), ("$6 [1] million [2]",)], "t string")
    out = df.select(P.collapse_range(F.col("t")).alias("c"), P.strip_citations(F.col("t")).alias("s")).collect()
    assert out[0].c == "$$12 million"
    assert out[1].s == "$6 million "


def test_extract_id(spark):
    df = spark.createDataFrame([("/title/tt12345678/",), ("tt123",), ("https://x/title/tt0045814/",), (None,)], "t string")
    got = [r[0] for r in df.select(P.extract_id(F.col("t"))).collect()]
    assert got == ["tt1234567", None, "tt0045814", None]


def test_flags_and_casts(spark):
    # Made-up catalog fields, some deliberately malformed.
    df = spark.createDataFrame(
        [("True", "12", "1.5e-05", "1990-07-11"), ("true", "1.0", "NaN", "1990-02-30"),
         (None, " 7 ", "words", None), ("False", "abc", "3", "1990-7-1")],
        "f string, i string, d string, dt string",
    )
    rows = df.select(
        P.to_flag(F.col("f")).alias("f"), P.as_long(F.col("i")).alias("i"),
        P.as_double(F.col("d")).alias("d"), P.as_date(F.col("dt")).alias("dt"),
    ).collect()
    assert [r.f for r in rows] == [True, False, False, False]
    assert [r.i for r in rows] == [12, None, 7, None]
    assert [r.d for r in rows] == [1.5e-05, None, None, 3.0]
    assert [r.dt for r in rows] == [dt.date(1990, 7, 11), None, None, None]


def test_epoch_to_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(1234567890,), (None,)], "t bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(P.epoch_to_timestamp(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2009, 2, 13, 23, 31, 30), None]
