"""Jobs over the film catalog export (``movie_catalog``: 24 text columns).

Cleaning keeps non-adult lines, drops the adult flag and types the columns.  A
kept line whose id, budget, popularity or release date does not read as its
type is set aside in a quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import parsing as P
from cinesift.functions.literals import read_mappings
from cinesift.operators import cleaning, profiling
from cinesift.settings import store_path
from cinesift.sources.readers import read_table
from cinesift.sources.sinks import Target, write_replace

TABLE = "movie_catalog"
ADULT = "adult"
ADULT_VALUES = ["True", "False"]
KEEP_ADULT = "False"

CLEAN_COLUMNS = [
    "id", "imdb_id", "belongs_to_collection", "budget", "genres", "homepage", "original_language",
    "original_title", "overview", "popularity", "poster_path", "production_companies",
    "production_countries", "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "video", "vote_average", "vote_count",
]
# The list fields, and the key that holds an entry's code in each.
LIST_CODES = {
    "genres": "id",
    "production_companies": "id",
    "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1",
}
LIST_KEYS = ["id", "iso_3166_1", "iso_639_1", "name"]
LENIENT_DOUBLES = ["revenue", "runtime", "vote_average", "vote_count"]


def cast_failure(df: DataFrame) -> Column:
    """The first strict cast that fails, in the order id, budget, popularity, release_date."""
    c = F.col
    return (
        F.when(P.as_long(c("id")).isNull(), F.lit("id"))
        .when(P.as_long(c("budget")).isNull(), F.lit("budget"))
        .when(P.as_double(c("popularity")).isNull(), F.lit("popularity"))
        .when(c("release_date").isNotNull() & P.as_date(c("release_date")).isNull(), F.lit("release_date"))
    )


def typed(df: DataFrame) -> DataFrame:
    """Typed projection of kept lines, columns in catalog order (adult removed)."""
    c = F.col
    casts = {
        "id": P.as_long(c("id")),
        "budget": P.as_long(c("budget")),
        "popularity": P.as_double(c("popularity")),
        "release_date": P.as_date(c("release_date")),
        "video": P.to_flag(c("video")),
    }
    for name in LENIENT_DOUBLES:
        casts[name] = P.as_double(c(name))
    return df.select(*[casts.get(n, c(n)).alias(n) for n in CLEAN_COLUMNS])


def clean_catalog(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from the raw catalog.

    Both come from one projection of the kept lines: a ``_reject`` column
    carries the first failing cast, so no cast can raise and Spark is free to
    evaluate filter and projection in any order.
    """
    kept = raw.filter(F.col(ADULT) == KEEP_ADULT).withColumn("_reject", cast_failure(raw))
    clean = typed(kept.filter(F.col("_reject").isNull()))
    quarantine = kept.filter(F.col("_reject").isNotNull()).select(
        "id", "imdb_id", "title", F.col("_reject").alias("reason")
    )
    return clean, quarantine


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed non-adult catalog lines that pass every strict cast; the others replace the stored quarantine table."""
    clean, quarantine = clean_catalog(_raw(spark, data_dir))
    write_replace(quarantine, Target.files(store_path(spark, data_dir, "catalog_quarantine")))
    return clean


def list_entries(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The list texts of the clean catalog as rows, and the texts that cannot be read."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in LIST_CODES])
    texts = clean.select(F.col("id").alias("kaggle_id"), F.inline(fields)).where("text is not null")
    read = texts.withColumn("entries", read_mappings(F.col("text"), LIST_KEYS))
    unread = F.col("entries").isNull()
    code = F.coalesce(*[F.when(F.col("field") == f, F.col(key)) for f, key in LIST_CODES.items()])
    rows = read.where(~unread).select("kaggle_id", "field", F.inline("entries"))
    return rows.select("kaggle_id", "field", code.alias("code"), "name").distinct(), read.where(unread).select("kaggle_id", "field", "text")


def catalog_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres, companies, countries and languages of every clean film, one row each; unreadable texts are stored aside."""
    found, unread = list_entries(clean_catalog(_raw(spark, data_dir))[0])
    write_replace(unread, Target.files(store_path(spark, data_dir, "catalog_list_quarantine")))
    return found


def catalog_cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-adult lines a strict cast rejects, with the first failing check."""
    return clean_catalog(_raw(spark, data_dir))[1]


def catalog_adult_out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose adult flag is neither ``True`` nor ``False`` (malformed lines)."""
    raw = _raw(spark, data_dir).select("id", ADULT, "title")
    return cleaning.find_out_of_domain(raw, ADULT, ADULT_VALUES)


def catalog_adult_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct adult text, NULL left out."""
    return profiling.value_counts(_raw(spark, data_dir), ADULT, count_name="rows")


def catalog_video_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct raw video text among non-adult lines."""
    kept = _raw(spark, data_dir).filter(F.col(ADULT) == KEEP_ADULT)
    return profiling.value_counts(kept, "video", count_name="rows")


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts for every column of the raw catalog."""
    return profiling.null_profile(_raw(spark, data_dir))


def catalog_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog films whose title is NULL or empty."""
    clean, _ = clean_catalog(_raw(spark, data_dir))
    return cleaning.find_missing(clean, "title", blank=True).select("id", "imdb_id")


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more lines: number of copies and of distinct lines among them.

    Two aggregates, both with partial aggregation: distinct lines first (NULL
    equal to NULL), then per id.  Lines are compared by digest, so only ids and
    digests are shuffled, and a hot id never collects its lines in one task.
    """
    raw = _raw(spark, data_dir)
    line = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns)), 256))
    lines = raw.groupBy("id", line.alias("line")).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = lines.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.filter(F.col("copies") >= 2)


# SQL (DuckDB dialect) stating the expected result, over the raw tables registered as views
# under their own names; the tests compare the jobs above with it.

ADULT_OUT_OF_DOMAIN_SQL = """
SELECT id, adult, title FROM movie_catalog
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

ADULT_VALUE_COUNTS_SQL = """
SELECT adult, count(*)::BIGINT AS rows FROM movie_catalog
WHERE adult IS NOT NULL GROUP BY adult
"""

VIDEO_VALUE_COUNTS_SQL = """
SELECT video, count(*)::BIGINT AS rows FROM movie_catalog
WHERE adult = 'False' AND video IS NOT NULL GROUP BY video
"""

DUPLICATE_IDS_SQL = """
SELECT id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS n FROM movie_catalog GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""

_CATALOG_COLUMNS = ["id", "imdb_id", "adult"] + [c for c in CLEAN_COLUMNS if c not in ("id", "imdb_id")]

NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count(\"{c}\"))::BIGINT AS null_count, "
    f"count(\"{c}\")::BIGINT AS non_null_count FROM movie_catalog"
    for c in _CATALOG_COLUMNS
)
