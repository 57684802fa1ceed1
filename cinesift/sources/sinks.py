"""Writers for stored tables: replace, append, and a batched append with progress.

Nothing is written into a stored table directly: rows go to a new folder beside
it, which takes the table's place, or whose files join it, once all are written.

A target is a Parquet folder (``Target.files(path)``) or a JDBC table
(``Target.jdbc(url, table, properties)``).  JDBC tables cannot hold arrays,
maps or variants, so those columns are written as JSON text.  File writes go
through Spark's commit protocol, so a lost executor's task is retried without
duplicating output; JDBC appends are at-least-once under retries.
"""

from __future__ import annotations

import bisect
import math
import time
import uuid
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.sources.positions import file_offsets, with_file_position

BATCH_REPORT_SCHEMA = "batch_no int, rows_in_batch bigint, rows_total bigint, elapsed_seconds double"


@dataclass(frozen=True)
class Target:
    kind: str
    location: str
    table: str | None = None
    properties: dict = field(default_factory=dict)

    @staticmethod
    def files(path: str) -> "Target":
        return Target("parquet", path)

    @staticmethod
    def jdbc(url: str, table: str, properties: dict | None = None) -> "Target":
        return Target("jdbc", url, table, dict(properties or {}))


def _jdbc_safe(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _write(df: DataFrame, target: Target, mode: str, batch_size: int | None = None) -> None:
    if target.kind == "parquet":
        df.write.mode(mode).parquet(target.location)
        return
    w = _jdbc_safe(df).write.format("jdbc").option("url", target.location).option("dbtable", target.table)
    for k, v in target.properties.items():
        w = w.option(k, v)
    if batch_size:
        w = w.option("batchsize", batch_size)
    if mode == "overwrite":
        w = w.option("truncate", "false")
    w.mode(mode).save()


def file_system(spark: SparkSession, *paths: str) -> tuple:
    """The file system of the paths, and each as its path object."""
    found = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return (found[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), *found)


def rename(fs, old, new) -> None:
    if not fs.rename(old, new):
        raise OSError(f"could not move {old} to {new}")


def write_replace(df: DataFrame, target: Target) -> int:
    """Replaces the stored table with ``df``; returns the rows written (counted in the same job).

    A Parquet table is written to a new folder first, so a failed write leaves
    the old table as it was; so does a failed move of the new one into its place.  The old one stays beside it as ``<name>.old-...``
    until someone removes it.
    """
    obs = Observation("write_replace")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if target.kind != "parquet":
        _write(observed, target, "overwrite")
        return int(obs.get["rows"])
    place, tag = target.location.rstrip("/"), uuid.uuid4().hex[:8]
    _write(observed, Target.files(f"{place}.new-{tag}"), "errorifexists")
    fs, table, new, old = file_system(df.sparkSession, place, f"{place}.new-{tag}", f"{place}.old-{tag}")
    replaced = fs.exists(table)
    if replaced:
        rename(fs, table, old)
    try:
        rename(fs, new, table)
    except Exception:
        if replaced:
            rename(fs, old, table)
        raise
    return int(obs.get["rows"])


def write_append(df: DataFrame, target: Target, batch_size: int | None = None) -> int:
    """Appends ``df`` to the stored table; returns the rows written."""
    obs = Observation("write_append")
    _write(df.observe(obs, F.count(F.lit(1)).alias("rows")), target, "append", batch_size)
    return int(obs.get["rows"])


def load_metrics(df: DataFrame, target: Target, mode: str = "append") -> DataFrame:
    """Writes ``df`` to ``target`` and returns one row: ``rows_loaded`` and ``elapsed_seconds``.

    The row count is observed during the write itself, so the data is read once.
    """
    started = time.monotonic()
    rows = write_append(df, target) if mode == "append" else write_replace(df, target)
    return df.sparkSession.createDataFrame(
        [(rows, time.monotonic() - started)], "rows_loaded bigint, elapsed_seconds double"
    )


def read_stored(spark: SparkSession, target: Target) -> DataFrame:
    if target.kind == "parquet":
        return spark.read.parquet(target.location)
    r = spark.read.format("jdbc").option("url", target.location).option("dbtable", target.table)
    for k, v in target.properties.items():
        r = r.option(k, v)
    return r.load()


def _rows_between(source: DataFrame, files: list[tuple[str, int, int]], low: int, high: int) -> DataFrame:
    """Rows ``low`` to ``high`` of a Parquet source whose files start at the given places; other files are not read."""
    first = max(bisect.bisect_right([start for _, start, _ in files], low) - 1, 0)
    held = [f for f in files[first:] if f[1] < high]
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    wanted = path.isin([name for name, _, _ in held])
    name, start, _ = held[0]
    wanted &= (path != name) | (row >= low - start)
    name, start, _ = held[-1]
    return source.where(wanted & ((path != name) | (row < high - start)))


def _add_files(df: DataFrame, table: str) -> None:
    """Writes ``df`` to a folder that readers skip, then moves the finished files into the table."""
    spark = df.sparkSession
    fs, place, loading = file_system(spark, table, f"{table.rstrip('/')}/_loading-{uuid.uuid4().hex}")
    df.write.parquet(loading.toString())
    for file in fs.listStatus(loading):
        if file.getPath().getName().startswith("part-"):
            rename(fs, file.getPath(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place, file.getPath().getName()))
    fs.delete(loading, True)


def append_in_batches(
    source: DataFrame, target: Target, progress_path: str, batch_rows: int = 1_000_000, at_once: int | None = None
) -> DataFrame:
    """Appends a Parquet source unchanged to ``target`` in batches of ``batch_rows`` rows.

    Batches follow input order (files in path order, rows in file order), so
    every batch but the last holds exactly ``batch_rows`` rows.  Each batch is
    one job that reads only the files its rows live in; up to ``at_once`` run
    side by side, by default one for each core and at least four.

    Returns the run's progress table: ``batch_no``, ``rows_in_batch`` and
    ``rows_total`` as counted while writing, and ``elapsed_seconds`` since the
    load began when the batch and all before it were stored.  Each row is
    written at that moment, to a fresh run folder under ``progress_path``;
    batches that were stored while the last rows were written share one write.  A
    rerun appends every row again, as an append should.
    """
    spark, started = source.sparkSession, time.monotonic()
    run_path = f"{progress_path.rstrip('/')}/run={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    listed = file_offsets(with_file_position(source)).orderBy("_offset").collect()
    files = [(r["_file"], int(r["_offset"]), int(r["_rows"])) for r in listed if r["_rows"]]
    total = sum(rows for _, _, rows in files)

    def load(batch: int) -> int:
        rows = _rows_between(source, files, batch * batch_rows, min((batch + 1) * batch_rows, total))
        seen = Observation(f"batch_{batch + 1}")
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
        if target.kind == "parquet":
            _add_files(rows, target.location)
        else:
            _write(rows, target, "append", batch_rows)
        return int(seen.get["rows"])

    def report(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, BATCH_REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(run_path)

    report([])
    if target.kind == "parquet" and not total:
        source.write.mode("append").parquet(target.location)
    stored, number = 0, 0
    with ThreadPoolExecutor(at_once or max(spark.sparkContext.defaultParallelism, 4)) as pool:
        loads = deque(pool.submit(load, batch) for batch in range(math.ceil(total / batch_rows)))
        try:
            while loads:
                ended = [loads.popleft().result()]
                while loads and loads[0].done():
                    ended.append(loads.popleft().result())
                elapsed, rows = time.monotonic() - started, []
                for number, count in enumerate(ended, start=number + 1):
                    stored += count
                    rows.append((number, count, stored, elapsed))
                report(rows)
        finally:
            for waiting in loads:
                waiting.cancel()
    if stored != total:
        raise RuntimeError(f"stored {stored} of {total} rows")
    return spark.read.schema(BATCH_REPORT_SCHEMA).parquet(run_path)
