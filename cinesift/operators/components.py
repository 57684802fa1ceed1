"""Rows that belong together because they share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.settings import stored_step


def smallest_linked(members: DataFrame) -> DataFrame:
    """For ``node`` (a whole number), ``key``: each node that shares a key, and the smallest node it is linked to.

    Every round hands the smallest node known so far to all that share a key, to
    the nodes they followed before, and on to what it has found itself, so long
    chains need few rounds.
    Each round is stored, and none gathers the nodes of a key in one task.
    """
    shared = members.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    members = stored_step(members.join(shared, "key", "left_semi"), "members")
    smallest = members.select("node", F.col("node").alias("smallest")).distinct()
    before = None
    while True:
        smallest = stored_step(smallest, "smallest-linked")
        # what is known only ever gets smaller, so an equal sum means that nothing changed
        now = smallest.agg(F.sum(F.col("smallest").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return smallest
        before = now
        by_key = members.join(smallest, "node").groupBy("key").agg(F.min("smallest").alias("smallest"))
        near = members.join(by_key.withColumnRenamed("smallest", "near"), "key").join(smallest, "node")
        # the node that this one followed so far learns of the smaller one too, and takes its other followers along
        told = F.inline(F.array(F.struct("node", "near"), F.struct(F.col("smallest").alias("node"), "near")))
        near = near.select(told).groupBy("node").agg(F.min("near").alias("near"))
        onward = near.select(F.col("node").alias("near"), F.col("near").alias("smallest"))
        smallest = near.join(onward, "near").select("node", "smallest")
