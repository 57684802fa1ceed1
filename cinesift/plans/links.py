"""Jobs that find which records describe the same film where the imdb id doesn't tell.

A record counts as a film here also without an imdb link.  Titles are compared
without accents, capitals and outer white space, and only within a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import values as V
from cinesift.functions.titles import title_key
from cinesift.operators import components, records
from cinesift.plans import catalog, wiki
from cinesift.sources.readers import read_table


def identified_films(raw: DataFrame) -> DataFrame:
    """``record_no, imdb_id, title_key, year, url`` of every film record; what is missing or of another type is NULL."""
    films = records.filter_by_keys(wiki.parsed(raw), wiki.FILM_ANY_OF, none_of=wiki.FILM_NONE_OF)
    year = F.col("rec")["year"]
    return films.select(
        "record_no",
        wiki.imdb_id(F.col("rec")).alias("imdb_id"),
        V.string_value(F.col("rec")["title"]).alias("title"),
        F.when(V.value_kind(year) == "number", F.try_variant_get(year, "$", "double")).alias("year"),
        F.nullif(V.string_value(F.col("rec")["url"]), F.lit("")).alias("url"),
    ).select("record_no", "imdb_id", title_key(F.col("title")).alias("title_key"), "year", "url")


def relink(films: DataFrame, clean: DataFrame) -> DataFrame:
    """``record_no, kaggle_id, candidates``: films and catalog lines without a partner by imdb id, by title and year.

    ``candidates`` is how many catalog films a record could be.
    """
    left = films.join(clean.select("imdb_id"), "imdb_id", "left_anti").select("record_no", "title_key", "year")
    lines = clean.join(films.select("imdb_id"), "imdb_id", "left_anti").select(
        F.col("id").alias("kaggle_id"), title_key(F.col("title")).alias("title_key"), F.year("release_date").cast("double").alias("year")
    )
    pairs = left.join(lines.distinct(), ["title_key", "year"]).select("record_no", "kaggle_id").distinct()
    counts = pairs.groupBy("record_no").agg(F.count(F.lit(1)).alias("candidates"))
    return pairs.join(counts, "record_no").select("record_no", "kaggle_id", "candidates")


def same_films(films: DataFrame) -> DataFrame:
    """``record_no, film_no, records``: films linked by imdb id, or by title or page address within a year.

    ``film_no`` is the smallest record number of all that are linked, directly
    or through others, and ``records`` is how many they are.
    """
    def key(kind: str, year: Column, value: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), year.alias("year"), F.col(value).alias("value"))

    year = F.col("year")
    keys = F.array(key("imdb", F.lit(0.0), "imdb_id"), key("title", year, "title_key"), key("url", year, "url"))
    members = films.select(F.col("record_no").alias("node"), F.explode(keys).alias("key"))
    linked = components.smallest_linked(members.where("key.year IS NOT NULL AND key.value IS NOT NULL"))
    found = films.select("record_no").join(linked.withColumnRenamed("node", "record_no"), "record_no", "left")
    found = found.select("record_no", F.coalesce("smallest", "record_no").alias("film_no"))
    sizes = found.groupBy("film_no").agg(F.count(F.lit(1)).alias("records"))
    return found.join(sizes, "film_no").select("record_no", "film_no", "records")


def unmatched_films_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films for the wiki films that share no imdb id with any, among those that nothing matched."""
    clean, _ = catalog.clean_catalog(read_table(spark, data_dir, catalog.TABLE))
    return relink(identified_films(read_table(spark, data_dir, wiki.TABLE)), clean)


def films_scraped_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which infobox records describe the same film, also without an imdb id or with other values."""
    return same_films(identified_films(read_table(spark, data_dir, wiki.TABLE)))
