"""Stored tables that a stream changes together, one epoch after another.

An epoch's rows of all tables are written to a hidden folder that gets its name
once they are complete.  A stopped run therefore leaves whole epochs only, and
an epoch that the stream repeats after a restart is known to be stored.  Now and
then everything so far is rewritten as a base that readers start from, so the
number of folders to read stays bounded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.sources.sinks import file_system, rename

#: Rows are stored by hashed key in this many parts of a base; a reader opens only the parts it needs.
PARTS = 64


def part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


class EpochTables:
    """Named tables under ``path``; every row has ``part``, which depends on its key alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self, kind: str) -> list[int]:
        fs, place = file_system(self.spark, self.path)
        names = [f.getPath().getName() for f in fs.listStatus(place)] if fs.exists(place) else []
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{kind}="))

    def has(self, epoch: int) -> bool:
        return epoch in self._stored("epoch")

    def folders(self) -> list[str]:
        """What a reader needs: the newest base, if any, and all epochs after it."""
        base = self._stored("base")[-1:]
        later = [e for e in self._stored("epoch") if not base or e > base[0]]
        return [f"{self.path}/base={b}" for b in base] + [f"{self.path}/epoch={e}" for e in later]

    def read(self, table: str, parts: Iterable[int] | None = None, also: str | None = None) -> DataFrame:
        """The rows of ``table`` in the given ``parts``, or all; ``also`` names a folder that is not stored yet."""
        found = [self.spark.read.parquet(f"{folder}/{table}") for folder in [*self.folders(), *([also] if also else [])]]
        rows = reduce(DataFrame.unionByName, found)
        return rows if parts is None else rows.where(F.col("part").isin(list(parts)))

    def new_folder(self) -> str:
        return f"{self.path}/_new-{uuid.uuid4().hex}"

    def store(self, folder: str, kind: str, epoch: int) -> None:
        """Makes a complete folder part of the tables: as an ``epoch``, or as a ``base`` in place of all up to it."""
        rename(*file_system(self.spark, folder, f"{self.path}/{kind}={epoch}"))

    def rewrite(self, epoch: int, tables: dict[str, DataFrame]) -> None:
        """Stores ``tables`` as the base up to ``epoch``."""
        if epoch in self._stored("base"):
            return
        folder = self.new_folder()
        for name, rows in tables.items():
            # a partitioned table without rows would have no file to tell its columns
            parts = [] if rows.isEmpty() else ["part"]
            rows.repartition("part").write.partitionBy(*parts).parquet(f"{folder}/{name}")
        self.store(folder, "base", epoch)
