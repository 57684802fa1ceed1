"""Dropping lines that an earlier document already holds.

Every line that has been loaded is kept as a 128-bit hash in sorted runs.  A new
batch of documents is reduced to its distinct lines, merge-anti-joined with the
runs, and the lines that are new become a run of their own.  When enough runs
of a level have gathered, they are merged into one of the next level, so the
number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.digest_index import DigestTables
from cinesift.llm.staging import new_folder, stage

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Sorted runs ``hash, first`` (the document that keeps the line), no hash in two runs.

    A run's table is named after the batches it covers.  Merging never deletes:
    a run that lies within a wider one is no longer read and can be dropped.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, fanout: int = 4, buckets: int | None = None):
        self.fanout = fanout
        self.tables = DigestTables(spark, name, path, "hash", buckets)

    def spans(self) -> list[tuple[int, int]]:
        """First and last batch of every run that is in use, in order."""
        found = [tuple(map(int, name.split("_")[1:])) for name in self.tables.names()]
        return sorted(s for s in found if not any(s != w and w[0] <= s[0] and s[1] <= w[1] for w in found))

    def read(self, span: tuple[int, int]) -> DataFrame:
        return self.tables.read(f"run_{span[0]}_{span[1]}")

    def _write(self, rows: DataFrame, span: tuple[int, int]) -> None:
        self.tables.write(rows, f"run_{span[0]}_{span[1]}")

    def append(self, rows: DataFrame) -> None:
        """Adds the lines of one batch as a new run, then merges the newest runs while enough have one width."""
        spans = self.spans()
        batch = spans[-1][1] + 1 if spans else 0
        self._write(rows, (batch, batch))
        spans.append((batch, batch))
        while len(last := spans[-self.fanout :]) == self.fanout and len({b - a for a, b in last}) == 1:
            merged = (last[0][0], last[-1][1])
            self._write(reduce(DataFrame.unionByName, map(self.read, last)), merged)
            spans[-self.fanout :] = [merged]


def new_runs(spark: SparkSession, fanout: int = 4) -> LineRuns:
    """Empty runs in the shared folder, for a corpus that is loaded in one go."""
    path = new_folder(spark, "lines")
    return LineRuns(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, fanout)


def _split(text: F.Column) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keyed(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, place, hash`` of every line whose key has at least ``least`` code points."""
    key = F.btrim("line", F.lit(WHITE_SPACE))
    only_ascii = F.octet_length("key") == F.char_length("key")
    lower = F.when(only_ascii, F.lower("key")).otherwise(F.translate("key", CAPITALS, CAPITALS.lower()))
    return (
        docs.select("doc_id", F.posexplode(_split(F.col("text"))).alias("place", "line"))
        .select("doc_id", "place", key.alias("key"))
        .where(F.char_length("key") >= least)
        .select("doc_id", "place", F.unhex(F.md5(lower)).alias("hash"))
    )


def load_lines(docs: DataFrame, runs: LineRuns, least: int = 10) -> DataFrame:
    """Adds the lines of ``docs`` to ``runs`` and returns those that repeat: ``hash, first``.

    A line repeats when two documents of the batch hold it, or one of the batch
    and an earlier batch.  ``first`` is the document that keeps it: the one of
    the earliest batch, and within a batch the smallest ``doc_id``.
    """
    lines = stage(
        _keyed(docs, least).groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")),
        "batch-lines",
    )
    spans = runs.spans()
    fresh, repeats = lines, lines.where("first < last").select("hash", "first")
    if spans:
        for span in spans:
            fresh = fresh.join(runs.read(span).hint("merge"), "hash", "left_anti")
        known = [lines.select("hash").join(runs.read(span).hint("merge"), "hash") for span in spans]
        seen = reduce(DataFrame.unionByName, known).select("hash", "first")
        repeats = stage(
            seen.unionByName(fresh.where("first < last").select("hash", "first")), "repeated-lines"
        )
    runs.append(fresh.select("hash", "first"))
    return repeats


def drop_repeated(docs: DataFrame, repeats: DataFrame, least: int = 10) -> DataFrame:
    """Drops the lines ``hash, first`` from every document but their first.

    Returns ``doc_id``, ``text`` (what stays, joined by line feeds), ``n_lines``
    and ``n_dropped``, for every row of ``docs``.  A null or empty text is one
    empty line.  ``doc_id`` must be unique; other columns are not read.
    """
    repeats = stage(repeats.groupBy("hash").agg(F.min("first").alias("first")), "repeated-lines")
    places = (
        _keyed(docs, least)
        .join(repeats, "hash")
        .where("doc_id <> first")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
        .withColumnRenamed("doc_id", "_holder")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    text = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return (
        docs.select("doc_id", "text")
        .join(places, F.col("doc_id") == F.col("_holder"), "left")
        .withColumn("lines", _split(F.col("text")))
        .select(
            "doc_id",
            F.when(F.col("places").isNull(), F.coalesce("text", F.lit(""))).otherwise(text).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def dedup_lines(docs: DataFrame, runs: LineRuns, batches: int = 4, least: int = 10) -> DataFrame:
    """Loads ``docs`` in ``batches`` by ascending ``doc_id`` and drops every repeated line.

    The result is that of ``drop_repeated`` and does not depend on ``batches``
    when ``runs`` starts empty.  Batches are ranges of about equal numbers of
    documents; a table stored in that order is read only where a batch lies.
    """
    shares = F.lit([i / batches for i in range(1, batches)])
    edges = docs.select(F.percentile_approx("doc_id", shares)).first()[0] if batches > 1 else None
    edges = [None, *sorted(set(edges or [])), None]
    repeats = []
    for low, high in zip(edges, edges[1:]):
        part = docs if low is None else docs.where(F.col("doc_id") > low)
        repeats.append(load_lines(part if high is None else part.where(F.col("doc_id") <= high), runs, least))
    return drop_repeated(docs, reduce(DataFrame.unionByName, repeats), least)
