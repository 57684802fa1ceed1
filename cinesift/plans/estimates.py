"""Revenue estimates, so that films without a known revenue can be compared with the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.plans import movies

FOLDS = 5


def estimated(films: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``kaggle_id, revenue, estimate`` from films with ``kaggle_id, revenue, budget``, the latter two known if above 0.

    A power law of the budget, fitted by least squares on logarithms; films
    without a known budget get the geometric mean revenue.  Each film's estimate comes
    from the films of the other folds (remainders of its id), so its own revenue
    has no part in it.  Without any such film the estimate is NULL.
    """
    def known(name: str):
        greatest = F.max(F.when(~F.isnan(F.col(name).cast("double")), F.col(name).cast("double")))
        return greatest.alias(name)

    films = films.where("kaggle_id IS NOT NULL").groupBy("kaggle_id").agg(known("revenue"), known("budget"))
    films = films.select("kaggle_id", *[F.when(F.col(name) > 0, F.col(name)).alias(name) for name in ("revenue", "budget")])
    films = films.withColumn("fold", F.pmod("kaggle_id", F.lit(folds)))
    # each film with a revenue teaches all folds but its own
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda n: n != F.col("fold"))).alias("fold")
    lessons = films.where("revenue IS NOT NULL").select(others, F.log("revenue").alias("y"), F.log("budget").alias("x"))
    laws = lessons.groupBy("fold").agg(
        F.avg("y").alias("mean"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept")
    )
    line = F.col("intercept") + F.col("slope") * F.log("budget")
    return films.join(laws, "fold", "left").select("kaggle_id", "revenue", F.exp(F.coalesce(line, F.col("mean"))).alias("estimate"))


def revenue_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known and estimated revenue of every film of the movies table."""
    return estimated(movies.movies_table(spark, data_dir))
