"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinesift.llm.staging import stage


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.join(least, "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        .distinct()
    )


def _within_smaller(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them.  Edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For edges ``a, b`` between whole numbers: ``node, component``, its smallest reachable node.

    Alternates two local rewrites that draw every component into a star around
    its smallest node (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).  Each round is one job over the edges; none gathers a
    component in one task.  Nodes that are their component's smallest, or have
    no edge, are not listed.  Self-loops and repeated edges are allowed.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        seen = Observation()
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        edges = stage(edges.observe(seen, F.count(F.lit(1)).alias("n"), mark.alias("mark")), "components")
        now = (seen.get["n"], seen.get["mark"])
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        edges = _within_smaller(_toward_smallest(edges))
