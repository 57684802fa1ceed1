"""Jobs over the ratings log (``ratings``: userId, movieId, rating, timestamp).

The log is the large input: one film holds a tenth of all rows and a few users
hold thousands.  Every job here aggregates with partial aggregation before its
shuffle, or bounds its window partitions, so a hot film or user never lands
whole in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import parsing as P
from cinesift.operators import profiling, reshape, rows
from cinesift.settings import checkpoint_path, store_path
from cinesift.sources.positions import file_offsets, with_file_position
from cinesift.sources.readers import input_format, read_table
from cinesift.sources.sinks import Target, append_in_batches
from cinesift.streaming import arrivals
from cinesift.streaming import ratings as stream

TABLE = "ratings"
COLUMNS = ["userId", "movieId", "rating", "timestamp"]
BATCH_ROWS = 1_000_000
# Rows per block when late arrivals are searched; bounds every window partition.
LATE_BLOCK_ROWS = 1_000_000
QUANTILE_ACCURACY = 10_000
# Version of the streaming plans.  A stream restarts from its checkpoint only if
# the plan is unchanged, so a changed plan gets new table and checkpoint folders.
STREAM_VERSION = "v1"


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _table_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{TABLE}.parquet"


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows per (movieId, rating); rows with either NULL are skipped."""
    return reshape.group_count(ratings, ["movieId", "rating"], "userId", name="n").select(
        "movieId", "rating", F.col("n").cast("bigint")
    )


def rating_counts_by_movie_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie and rating value."""
    return rating_counts(_ratings(spark, data_dir))


def ratings_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null and null counts of the four log columns."""
    return profiling.null_profile(_ratings(spark, data_dir), COLUMNS, null_first=False)


def ratings_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once (NULL equal to NULL), with their copies."""
    return rows.repeated_rows(_ratings(spark, data_dir).select(*COLUMNS), COLUMNS)


def rating_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the ratings."""
    return profiling.describe_column(_ratings(spark, data_dir), "rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the ratings from minimum to maximum."""
    return profiling.histogram(_ratings(spark, data_dir), "rating", 10)


def rating_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the ratings, rank error at most n / 10000."""
    return profiling.approx_quantiles(_ratings(spark, data_dir), "rating", (0.25, 0.5, 0.75), QUANTILE_ACCURACY)


def ratings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with epoch seconds as zone-less UTC timestamps."""
    r = _ratings(spark, data_dir)
    return r.select("userId", "movieId", "rating", P.epoch_to_timestamp(F.col("timestamp")).alias("rated_at"))


def ratings_unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids with no catalog line, with their rating rows.

    Ratings are reduced to one row per movie first (partial aggregation absorbs
    the hot movie), and only the per-movie table meets the distinct catalog ids,
    compared as decimal text.  An outer join with a NULL test is used rather
    than an anti join, which the optimizer would push below the aggregate and
    so join every rating row.
    """
    per_movie = (
        _ratings(spark, data_dir).filter(F.col("movieId").isNotNull())
        .groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"))
    )
    ids = read_table(spark, data_dir, "movie_catalog").select(F.col("id").alias("_id")).distinct()
    joined = per_movie.join(ids, F.col("movieId").cast("string") == F.col("_id"), "left")
    return joined.filter(F.col("_id").isNull()).select("movieId", "rows")


def ratings_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived after a newer rating of the same user.

    Arrival order is the position in the log (files in path order, rows in file
    order).  Each row gets it as one number before it is shuffled: the path of its
    file takes more memory than the rest of the row, which compressed shuffle
    sizes don't show.  Each late row carries the newest earlier timestamp of its
    user and how many seconds older it is.
    """
    positioned = with_file_position(loadable(spark, data_dir))
    offsets = file_offsets(positioned).select("_file", "_offset")
    arrived = positioned.join(F.broadcast(offsets), "_file").select((F.col("_offset") + F.col("_row")).alias("arrival_no"), *COLUMNS)
    late = rows.late_arrivals(arrived, "userId", "timestamp", ["arrival_no"], [F.floor(F.col("arrival_no") / LATE_BLOCK_ROWS)])
    return late.select("arrival_no", *COLUMNS, "newest_before", "seconds_late")


def rating_arrivals_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that arrived late or a second time, told apart while the arrivals are read as a stream."""
    return arrivals.follow(spark, f"{data_dir.rstrip('/')}/rating_arrivals.parquet", store_path(spark, data_dir, "rating_arrivals"))


def current_ratings(log: DataFrame) -> DataFrame:
    """One rating for each user and film: the newest, and of equally new ones the highest.

    Rows without a film or a rating are left out; a missing timestamp is older
    than any other.
    """
    newest = F.max(F.struct("timestamp", "rating")).alias("newest")
    found = log.dropna(subset=["movieId", "rating"]).groupBy("userId", "movieId").agg(newest)
    return found.select("userId", "movieId", "newest.rating", "newest.timestamp")


def ratings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without double exports and outdated ratings."""
    return current_ratings(_ratings(spark, data_dir))


def loadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log in a form whose rows have fixed places; text files are converted to Parquet first.

    No converted file is longer than a batch, so that loading a batch reads little more than its own rows.
    """
    log = read_table(spark, data_dir, TABLE)
    if input_format(spark) == "parquet":
        return log
    path = store_path(spark, data_dir, f"ratings_import/{uuid.uuid4().hex}")
    log.write.option("maxRecordsPerFile", BATCH_ROWS).parquet(path)
    return spark.read.parquet(path)


def ratings_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the raw log to the stored ratings table in batches of one million rows."""
    target = Target.files(store_path(spark, data_dir, "ratings"))
    progress = store_path(spark, data_dir, "ratings_load_progress")
    return append_in_batches(loadable(spark, data_dir), target, progress, BATCH_ROWS)


def ratings_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the log as a restartable stream; returns the stored table."""
    name = f"ratings_stream_{STREAM_VERSION}"
    target = store_path(spark, data_dir, name)
    src = stream.read_rating_stream(spark, _table_path(data_dir))
    stream.stream_load(src, target, checkpoint_path(spark, data_dir, name))
    return spark.read.schema(src.schema).parquet(target).select(*COLUMNS)


def ratings_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (movieId, rating) counts kept up to date while the log streams in."""
    name = f"rating_counts_stream_{STREAM_VERSION}"
    target = store_path(spark, data_dir, name)
    src = stream.read_rating_stream(spark, _table_path(data_dir))
    stream.stream_counts(src, ["movieId", "rating"], target, checkpoint_path(spark, data_dir, name))
    return stream.latest_counts(spark, target, ["movieId", "rating"]).select(
        "movieId", "rating", F.col("n").cast("bigint")
    )


# SQL (DuckDB dialect) stating the expected result, over the raw tables registered as views
# under their own names; the tests compare the jobs above with it.

NULL_PROFILE_SQL = """
SELECT 'userId' AS column_name, count(userId)::BIGINT AS non_null_count, (count(*) - count(userId))::BIGINT AS null_count FROM ratings
UNION ALL SELECT 'movieId', count(movieId)::BIGINT, (count(*) - count(movieId))::BIGINT FROM ratings
UNION ALL SELECT 'rating', count(rating)::BIGINT, (count(*) - count(rating))::BIGINT FROM ratings
UNION ALL SELECT 'timestamp', count("timestamp")::BIGINT, (count(*) - count("timestamp"))::BIGINT FROM ratings
"""

REPEATED_ROWS_SQL = """
SELECT userId, movieId, rating, "timestamp", count(*)::BIGINT AS copies
FROM ratings GROUP BY ALL HAVING count(*) > 1
"""

COUNTS_BY_MOVIE_VALUE_SQL = """
SELECT movieId, rating, count(*)::BIGINT AS n FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId, rating
"""

DESCRIBE_SQL = """
SELECT count(rating)::BIGINT AS count, avg(rating) AS mean, stddev_samp(rating) AS std,
       min(rating) AS min, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75, max(rating) AS max
FROM ratings WHERE rating IS NOT NULL
"""

TYPED_SQL = """
SELECT userId, movieId, rating, make_timestamp("timestamp" * 1000000) :: TIMESTAMP AS rated_at FROM ratings
"""

UNKNOWN_MOVIES_SQL = """
SELECT r.movieId, count(*)::BIGINT AS rows FROM ratings r
WHERE r.movieId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movie_catalog c WHERE c.id = CAST(r.movieId AS VARCHAR))
GROUP BY r.movieId
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
     s AS (SELECT CASE WHEN min(rating) = max(rating) THEN min(rating) - 0.5 ELSE min(rating) END AS lo,
                  CASE WHEN min(rating) = max(rating) THEN max(rating) + 0.5 ELSE max(rating) END AS hi
           FROM v HAVING count(*) > 0),
     b AS (SELECT i::INTEGER AS bin, lo + (i - 1) * ((hi - lo) / 10) AS lower, lo + i * ((hi - lo) / 10) AS upper, hi
           FROM s, range(1, 11) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.rating >= b.lower AND (v.rating < b.upper OR (b.bin = 10 AND v.rating <= b.hi)))::BIGINT AS rows
FROM b
"""

CURRENT_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC NULLS LAST, rating DESC) = 1
"""

ARRIVALS_CHECKED_SQL = """
WITH a AS (SELECT *, min(arrival_no) OVER (PARTITION BY userId, movieId, rating, timestamp) AS first_no,
                  max(timestamp) OVER (PARTITION BY userId ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM rating_arrivals)
SELECT arrival_no, userId, movieId, rating, timestamp, CASE WHEN first_no < arrival_no THEN 'repeated' ELSE 'late' END AS kind,
       CASE WHEN first_no < arrival_no THEN first_no END AS first_arrival,
       CASE WHEN timestamp < newest THEN newest - timestamp END AS seconds_late
FROM a WHERE first_no < arrival_no OR timestamp < newest
"""
