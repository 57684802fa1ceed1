"""The movies table kept up to date from inputs that keep growing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.plans import catalog, wiki
from cinesift.settings import store_path
from cinesift.streaming import movies


def movies_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes new infobox records and catalog lines into the stored movies table and returns it."""
    inputs = [f"{data_dir.rstrip('/')}/{table}.parquet" for table in (wiki.TABLE, catalog.TABLE)]
    return movies.follow(spark, *inputs, store_path(spark, data_dir, "movies_refresh"))
