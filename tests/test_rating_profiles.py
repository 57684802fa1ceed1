"""Stored rating profiles against counts of the log itself."""

import bisect
import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from cinesift.plans import rating_profiles as profiles
from cinesift.sources.readers import RATINGS_SCHEMA

EPOCH = dt.date(1970, 1, 1)


def by_day(log):
    days = defaultdict(list)
    for row in log:
        if row[2] is not None and row[3] is not None and not math.isnan(row[2]):
            days[EPOCH + dt.timedelta(row[3] // 86400)].append((row[0], row[2]))
    return days


def check(found, rows):
    """Whether a period's row fits the ratings in it."""
    values, users, n = sorted(v for _, v in rows), len({u for u, _ in rows}), len(rows)
    assert found["ratings"] == n
    assert abs(found["raters"] - users) <= math.ceil(0.05 * users) and found["raters"] >= 1
    for name, p in profiles.QUARTILES.items():
        low, high = bisect.bisect_left(values, found[name]) + 1, bisect.bisect_right(values, found[name])
        assert low <= high and low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1
    assert found.q25 <= found.q50 <= found.q75


def check_years(found, days, length):
    assert sorted(r.day for r in found) == sorted(days)
    for row in found:
        check(row, [x for d in days if 0 <= (row.day - d).days < length for x in days[d]])


@pytest.mark.parametrize("length", [1, 2, 7, 365])
def test_periods_of_random_logs(spark, length):
    draw = random.Random(length)
    log = [(draw.randrange(30), 1, draw.choice([0.5, 3.0, 4.5, draw.random(), None, math.nan]),
            draw.choice([None, draw.randrange(-90, 90) * 86400 + draw.choice([0, 86399]), draw.randrange(-20, 20) * 86400 * 60])) for _ in range(900)]
    stored = profiles.daily_profiles(spark.createDataFrame(log, RATINGS_SCHEMA))
    years = profiles.trailing_profiles(stored, length)
    found = years.select("day", *profiles.summary(years.ratings, years.users, years.ranks)).collect()
    check_years(found, by_day(log), length)


def test_many_different_ratings(spark):
    log = spark.range(200_000).selectExpr("id % 50000 userId", "1L movieId", "rand(1) rating", "id % 500 * 86400 timestamp")
    days = by_day([tuple(r) for r in log.collect()])
    stored = profiles.daily_profiles(log)
    found = profiles.period_profile(stored, "1970-02-01", "1971-03-01").collect()
    assert len(found) == 1
    check(found[0], [x for d in days if dt.date(1970, 2, 1) <= d <= dt.date(1971, 3, 1) for x in days[d]])
    assert profiles.period_profile(stored, "1980-01-01", "1981-01-01").collect() == []


def test_years_of_the_given_log(spark, data_root):
    folder = f"{data_root}/odd"
    days = by_day(map(tuple, spark.read.parquet(f"{folder}/ratings.parquet").select("userId", "movieId", "rating", "timestamp").collect()))
    found = profiles.rating_year_profiles(spark, folder).collect()
    assert sorted(r.day for r in found) == sorted(days)
    for row in random.Random(1).sample(found, 60):
        check(row, [x for back in range(365) for x in days.get(row.day - dt.timedelta(back), ())])


def test_empty_log(spark):
    stored = profiles.daily_profiles(spark.createDataFrame([], RATINGS_SCHEMA))
    assert profiles.trailing_profiles(stored).collect() == []
