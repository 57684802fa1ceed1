"""A Merkle manifest of a dataset, and proofs that its rows are unchanged.

Every row is a leaf.  Within a tree, runs of eight neighbouring nodes are
hashed together, level by level, until one is left; the roots of all trees are
joined in the same way.  Each hashed run is stored as a row that names its
parent, so a recursive query can climb from every leaf to the top.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.llm.staging import numbered, stage

#: Nodes that are hashed together, and the tree that joins the roots of the others.
RUN, TOP = 8, -1
#: A node above this level has over 4,096 leaves.  Those nodes are few and are joined apart from the
#: others, because so many leaves meet in each of them.
CROWDED = 4

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT * FROM {leaves}
  UNION ALL
  SELECT c.key, c.tree, c.run, c.slot, c.leaf, node.parent, node.place,
         unhex(sha2(lower(hex(overlay(node.children PLACING c.folded FROM 32 * c.place + 1 FOR 32))), 256)),
         CASE WHEN octet_length(c.siblings) = 0 THEN node.children
              ELSE c.siblings || overlay(node.children PLACING X'' FROM 32 * c.place + 1 FOR 32) END
  FROM climb c JOIN {nodes} node ON c.parent = node.node
)
SELECT * FROM climb LIMIT ALL
"""


class Manifest(NamedTuple):
    """``leaves``, the hashed runs above them (``nodes``), each tree's root (``subroots``) and the root of all."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: bytes | None


def digest(text: Column) -> Column:
    """The SHA-256 digest of a text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def leaf(*values: Column) -> Column:
    """The digest of a row: each value is its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _links(level: int, trees: int) -> list[Column]:
    """``parent``, the run that a node of this level belongs to (null at the root of all), and its ``place`` there."""
    inside = F.struct("tree", F.lit(level + 1).alias("level"), F.expr(f"at div {RUN}").alias("at"))
    above = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(1).alias("level"), F.expr(f"tree div {RUN}").alias("at"))
    joined = F.when((F.col("tree") != TOP) & F.lit(trees > 1), above)
    return [
        F.when(F.col("size") > 1, inside).otherwise(joined).alias("parent"),
        (F.when(F.col("size") > 1, F.col("at")).otherwise(F.col("tree")) % RUN).cast("int").alias("place"),
    ]


def _levels(nodes: DataFrame, largest: int, trees: int) -> list[DataFrame]:
    """Hashes ``tree, size, at, hash`` upwards until every tree has one node; each level is stored."""
    levels = []
    while largest > 1:
        children = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda c: _hex(c["hash"]))
        runs = (
            nodes.where("size > 1")
            .groupBy("tree", "size", F.expr(f"at div {RUN}").alias("up"))
            .agg(F.array_join(children, "").alias("text"))
            .select("tree", F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), F.col("up").alias("at"), "text")
        )
        level = len(levels) + 1
        nodes = stage(
            runs.select(
                "tree", "size", "at", F.struct("tree", F.lit(level).alias("level"), "at").alias("node"),
                F.unhex("text").alias("children"), digest(F.col("text")).alias("hash"), *_links(level, trees),
            ),
            "manifest-level",
        )
        levels.append(nodes)
        largest = -(-largest // RUN)
    return levels


def build(rows: DataFrame) -> Manifest:
    """Builds the manifest of ``rows``: ``tree`` (any type), ``key``, ``leaf`` and ``claimed``.

    ``leaf`` is the row's digest and ``claimed`` the digest of the copy that is
    to be checked.  Trees are ordered by their value, leaves by ``key``, null
    ones first; rows with equal keys by digest.  Every row is a leaf of its own,
    also if it repeats.  Without rows there is no root.
    """
    order = ["tree", "key", "leaf", "claimed"]
    hashed = stage(rows.select(*order), "leaves")
    found = numbered(stage(hashed.repartitionByRange(*order).sortWithinPartitions(*order), "ordered-leaves"))
    found = found.select("row", "doc.*")
    trees = found.groupBy("tree").agg(F.min("row").alias("start"), F.count(F.lit(1)).alias("size"))
    number = F.row_number().over(Window.orderBy("start")) - 1
    trees = stage(trees.select(F.col("tree").alias("name"), number.cast("long").alias("tree"), "start", "size"), "trees")
    count, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = found.withColumnRenamed("tree", "value").join(trees, F.col("value").eqNullSafe(F.col("name")))
    leaves = leaves.select("tree", "size", (F.col("row") - F.col("start")).alias("at"), "key", F.col("leaf").alias("hash"), "claimed")
    levels = _levels(leaves, largest, count)
    lone = [part.where("size = 1").select("tree", "hash") for part in [leaves, *levels]]
    subroots = stage(reduce(DataFrame.unionByName, lone), "subroots")
    joined = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("at"), "hash")
    top = _levels(joined, count, count)
    last = (top[-1] if top else subroots).select("hash").first()
    columns = ["node", "children", "parent", "place"]
    nodes = [part.select(*columns) for part in levels + top]
    if not nodes:
        kind = "struct<tree: bigint, level: int, at: bigint>"
        nodes = [rows.sparkSession.createDataFrame([], f"node {kind}, children binary, parent {kind}, place int")]
    return Manifest(
        leaves.select("tree", "at", "key", "hash", "claimed", *_links(0, count)),
        reduce(DataFrame.unionByName, nodes),
        subroots.withColumnRenamed("hash", "subroot"),
        last and bytes(last[0]),
    )


def check(manifest: Manifest) -> DataFrame:
    """Climbs from every leaf to the root with its ``claimed`` digest in place of its own.

    Returns ``key, leaf, subroot, root, proof, folded_root, verified``, all
    digests as lowercase hex.  ``proof`` is the digest of all siblings on the
    way.  The leaves of a run share all siblings but those within the run, so
    only the first of each run gathers them.
    """
    spark = manifest.leaves.sparkSession
    lone = F.col("parent").isNull() | (F.col("parent.tree") != F.col("tree"))
    at = manifest.leaves.select(
        "key", "tree", F.expr(f"at div {RUN}").alias("run"), F.col("place").alias("slot"), F.col("hash").alias("leaf"),
        "parent", "place", F.col("claimed").alias("folded"), F.when(lone | (F.col("place") == 0), F.lit(b"")).alias("siblings"),
    )
    crowded = "{0}.tree = -1 OR {0}.level > " + str(CROWDED)
    for nodes, arrived in (
        (manifest.nodes.where(f"NOT ({crowded.format('node')})"), f"parent IS NULL OR {crowded.format('parent')}"),
        (manifest.nodes.where(crowded.format("node")), "parent IS NULL"),
    ):
        at = stage(spark.sql(CLIMB, leaves=at, nodes=nodes).where(arrived), "climbed")
    shared = at.where("siblings IS NOT NULL").select("tree", "run", F.col("siblings").alias("shared"))
    own = F.overlay("shared", F.lit(b""), 32 * F.col("slot") + 1, F.lit(32))
    root = F.lit(manifest.root and manifest.root.hex())
    return (
        at.join(shared, ["tree", "run"])
        .join(manifest.subroots, "tree")
        .select(
            "key",
            _hex(F.col("leaf")).alias("leaf"),
            _hex(F.col("subroot")).alias("subroot"),
            root.alias("root"),
            F.sha2(_hex(own), 256).alias("proof"),
            _hex(F.col("folded")).alias("folded_root"),
            (_hex(F.col("folded")) == root).alias("verified"),
        )
    )
