"""How ratings develop: one stored profile per day, put together for any period.

A profile holds the day's number of ratings and two sketches of fixed size, one
of the users and one of the ratings.  Periods are answered from the profiles
alone, so the log is read once, however many periods are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.plans import ratings
from cinesift.settings import store_path
from cinesift.sources.readers import read_table
from cinesift.sources.sinks import Target, read_stored, write_replace

# Sketch sizes: users are counted with a standard error of 0.8 %, and ranks are off by more than 0.5 % of the
# ratings in fewer than one of a hundred periods.
USERS_LOG_SIZE, RATINGS_SIZE = 14, 800
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
YEAR = 365


def daily_profiles(log: DataFrame) -> DataFrame:
    """``day, ratings, users, ranks``: the profile of each day (UTC) with ratings.

    A row counts on the day of its timestamp, whenever it arrived; rows without
    a rating or a timestamp are left out.  Days are put together from partial
    sketches, so a day with very many ratings is no large task.
    """
    known = log.where("timestamp IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timestamp") / 86400).cast("int"))
    return known.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.hll_sketch_agg("userId", USERS_LOG_SIZE).alias("users"),
        F.kll_sketch_agg_double("rating", RATINGS_SIZE).alias("ranks"),
    )


def summary(count: Column, users: Column, ranks: Column) -> list[Column]:
    """Columns ``ratings, raters, q25, q50, q75`` of a profile; only ``ratings`` is exact."""
    quartiles = [F.kll_sketch_get_quantile_double(ranks, F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return [count.alias("ratings"), F.hll_sketch_estimate(users).alias("raters"), *quartiles]


def period_profile(profiles: DataFrame, first: str, last: str) -> DataFrame:
    """One row for the days from ``first`` to ``last``, both included; no row if they have no ratings."""
    whole = profiles.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.sum("ratings").alias("ratings"), F.hll_union_agg("users").alias("users"), F.kll_merge_agg_double("ranks").alias("ranks")
    )
    return whole.where("ratings > 0").select(*summary(*map(F.col, ["ratings", "users", "ranks"])))


def trailing_profiles(profiles: DataFrame, days: int = YEAR) -> DataFrame:
    """For each day with ratings, the profile of the ``days`` days that end with it.

    Time is cut into blocks of that many days.  Such a period is the end of one
    block and the beginning of the next, and both are running totals, so each
    profile is merged a few times, however long the periods are.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    numbered = profiles.withColumn("block", F.floor(number / days)).withColumn("place", F.pmod(number, F.lit(days)))
    totals = {"ratings": F.sum, "users": F.hll_union_agg, "ranks": F.kll_merge_agg_double}

    def running(order: Column) -> list[Column]:
        window = Window.partitionBy("block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return [total(name).over(window).alias(name) for name, total in totals.items()]

    begun = numbered.select("day", "block", "place", *running(F.col("place")))
    onward = Window.partitionBy("block").orderBy("place")
    ended = numbered.select(
        (F.col("block") + 1).alias("block"), F.coalesce(F.lag("place").over(onward), F.lit(-1)).alias("after"),
        F.col("place").alias("upto"), *[c.alias(f"old_{n}") for n, c in zip(totals, running(F.col("place").desc()))],
    )
    # of the block before, the days after `place` belong to the period; the first of them with ratings is `upto`
    inside = (F.col("b.block") == F.col("e.block")) & (F.col("place") >= F.col("after")) & (F.col("place") < F.col("upto"))
    both = begun.alias("b").join(ended.alias("e"), inside, "left")
    old = F.col("old_ratings").isNotNull()
    return both.select(
        "day",
        (F.col("ratings") + F.coalesce("old_ratings", F.lit(0))).alias("ratings"),
        F.when(old, F.hll_union("users", "old_users")).otherwise(F.col("users")).alias("users"),
        F.when(old, F.kll_sketch_merge_double("ranks", "old_ranks")).otherwise(F.col("ranks")).alias("ranks"),
    )


def rating_year_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and quartiles of the year up to each day; the daily profiles replace the stored ones."""
    target = Target.files(store_path(spark, data_dir, "rating_days"))
    write_replace(daily_profiles(read_table(spark, data_dir, ratings.TABLE)), target)
    years = trailing_profiles(read_stored(spark, target))
    return years.select("day", *summary(*map(F.col, ["ratings", "users", "ranks"])))
