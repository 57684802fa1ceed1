"""Where jobs keep what they store: tables, stream checkpoints and lineage cuts.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read what another wrote and a
restarted job finds its progress.  ``cinesift.store.dir`` overrides the root.
Stored tables are grouped per input folder, so runs over different inputs never
mix and a rerun over the same input finds its own streaming progress.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "cinesift.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error when it is unset."""
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Root for the tables and checkpoints of jobs reading ``data_dir``."""
    root = spark.conf.get(STORE_CONF, None) or f"{shared_dir(spark)}/cinesift-store"
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{root.rstrip('/')}/{tag}"


def store_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{store_root(spark, data_dir)}/{name}"


def checkpoint_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{store_root(spark, data_dir)}/_checkpoints/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it read back from there.

    Later jobs start from the checkpoint files instead of recomputing the plan,
    and a lost executor costs only its share of the checkpoint.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return df.checkpoint(eager=True)


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the shared one and returns it read back from there.

    Unlike a checkpoint, later jobs read only the columns that they need.
    """
    path = f"{shared_dir(df.sparkSession)}/cinesift-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
