"""Stored tables of digests, bucketed and sorted by digest.

Each table is written with one sorted file per bucket, so a join of new digests
against it shuffles only the new side.  A table lives in a folder named after it
and its number of buckets; a later session finds it there, whatever catalog it
uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.functions.names import quote
from cinesift.sources.sinks import file_system


class DigestTables:
    """Bucketed tables in the folder ``path``, known to Spark as the database ``name``."""

    def __init__(self, spark: SparkSession, name: str, path: str, key: str, buckets: int | None = None):
        self.spark, self.name, self.path, self.key = spark, name, path.rstrip("/"), key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{self.path}'")

    def _stored(self) -> dict[str, int]:
        """Each complete table's name and number of buckets."""
        fs, place = file_system(self.spark, self.path)
        folders = [f.getPath() for f in fs.listStatus(place)] if fs.exists(place) else []
        done = [f.getName() for f in folders if fs.exists(file_system(self.spark, f"{f.toString()}/_SUCCESS")[1])]
        return {name: int(buckets) for name, buckets in (f.rsplit(".", 1) for f in done)}

    def names(self) -> list[str]:
        return sorted(self._stored())

    def _table(self, name: str) -> str:
        return f"{quote(self.name)}.{quote(name)}"

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written."""
        buckets = self._stored().get(name)
        if buckets is None:
            return None
        if not self.spark.catalog.tableExists(self._table(name)):
            folder = f"{self.path}/{name}.{buckets}"
            columns = ", ".join(f"{quote(c)} {kind}" for c, kind in self.spark.read.parquet(folder).dtypes)
            key = quote(self.key)
            self.spark.sql(
                f"CREATE TABLE {self._table(name)} ({columns}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'"
            )
        return self.spark.table(self._table(name))

    def write(self, rows: DataFrame, name: str) -> None:
        """Writes or appends ``rows`` with one file per bucket, sorted by the key."""
        known = self.read(name) is not None
        buckets = self._stored()[name] if known else self.buckets
        (
            rows.repartition(buckets, self.key)
            .write.mode("append" if known else "errorifexists")
            .format("parquet")
            .option("path", f"{self.path}/{name}.{buckets}")
            .bucketBy(buckets, self.key)
            .sortBy(self.key)
            .saveAsTable(self._table(name))
        )
