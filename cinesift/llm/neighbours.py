"""Approximate nearest neighbours by learned partitions of a neighbour graph.

After "Learning Space Partitions for Nearest Neighbor Search" (Dong et al.,
2020): the neighbour graph of a sample is cut into balanced parts, a small
classifier learns to tell a vector's part, every vector is stored with its most
probable part, and a query visits its most probable parts, where all vectors
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm.sampling import bounded_sample
from cinesift.llm.staging import stage

#: Below every inner product of finite vectors that occur, and above the minus infinity of a query's own row.
LOWEST = -1e300


@dataclass(frozen=True)
class Index:
    """Settings of the index.

    ``sample`` bounds the vectors that the parts and the classifier are fitted
    on, and so what the driver and a broadcast hold.  A query visits as many
    parts as ``recall`` of the sample's neighbours call for.
    """

    sample: int = 8000
    parts: int = 64
    links: int = 10
    recall: float = 0.97
    #: Stored vectors, and queries, that one task compares at a time.
    block: int = 16384


@dataclass(frozen=True)
class Router:
    """A linear classifier over the parts, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def parts(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` most probable parts of each vector, best first."""
        if len(self.bias) == 1:
            return np.zeros((len(vectors), 1), int)
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :most]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is not null or zero and has only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    )


def _graph(spark: SparkSession, sample: np.ndarray, links: int) -> np.ndarray:
    """The nearest ``links`` others of each sampled vector; each task does a share of the rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch["id"].to_numpy()[at : at + 512]
                near = sample[rows] @ sample.T
                near[np.arange(len(rows)), rows] = -np.inf
                yield pd.DataFrame({"id": rows, "near": list(np.argsort(-near, axis=1)[:, :links])})

    found = spark.range(len(sample)).mapInPandas(run, "id long, near array<long>").toPandas().sort_values("id")
    return np.stack(found["near"].to_numpy())


def balanced_parts(sample: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cuts the graph into parts of near equal size with few links between them.

    Vectors move to the part that most of their neighbours are in, the
    surest first, as long as it has room; the nearness to a part's centre
    breaks ties.
    """
    room = -(-len(sample) * 21 // (20 * parts))
    centres = sample[np.linspace(0, len(sample) - 1, parts).astype(int)]
    part = None
    for _ in range(rounds):
        gain = sample @ centres.T
        if part is not None:
            np.add.at(gain, (np.arange(len(sample))[:, None], part[graph]), 1.0)
        wish = np.argsort(-gain, axis=1)
        taken, part = np.zeros(parts, int), np.zeros(len(sample), int)
        for row in np.argsort(-gain.max(axis=1)):
            best = next(p for p in wish[row] if taken[p] < room)
            part[row] = best
            taken[best] += 1
        centres = np.stack([sample[part == p].mean(axis=0) if taken[p] else centres[p] for p in range(parts)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return part


def _train(sample: np.ndarray, part: np.ndarray, graph: np.ndarray, parts: int, epochs: int = 30) -> tuple:
    """Softmax regression on the parts of a vector and of its neighbours, by Adam."""
    target = np.eye(parts)[part]
    target = (target + target[graph].mean(axis=1)) / 2
    scale = np.linalg.norm(sample, axis=1).mean()
    inputs = np.column_stack([sample / scale, np.ones(len(sample))])
    weights = np.zeros((inputs.shape[1], parts))
    first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(inputs)), -(-len(inputs) // 256)):
            out = inputs[rows] @ weights
            chance = np.exp(out - out.max(axis=1, keepdims=True))
            slope = inputs[rows].T @ (chance / chance.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            step += 1
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope * slope
            weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1] / scale, weights[-1]


def fit(vectors: DataFrame, how: Index = Index()) -> Router:
    """Learns the parts from a sample of ``vectors``, drawn by hashed id."""
    rows = bounded_sample(vectors, "vec_id", how.sample).select("vector").toPandas()
    if len(rows) < 4 * how.parts:
        return Router(np.empty(0), np.zeros(1), 1)  # too few to cut: one part
    sample = np.stack(rows["vector"].to_numpy())
    graph = _graph(vectors.sparkSession, sample, how.links)
    part = balanced_parts(sample, graph, how.parts)
    weights, bias = _train(sample, part, graph, how.parts)
    ranked = Router(weights, bias, 1).parts(sample, how.parts)
    place = np.take_along_axis(np.argsort(ranked, axis=1), ranked[graph, 0], axis=1)
    found = np.cumsum(np.bincount(place.ravel(), minlength=how.parts)) / place.size
    return Router(weights, bias, int(np.searchsorted(found, how.recall)) + 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _with_parts(rows: DataFrame, router: Router, most: int) -> DataFrame:
    @F.pandas_udf("array<int>")
    def route(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(router.parts(np.stack(vectors.to_numpy()), most).astype(np.int32)))

    return rows.withColumn("parts", route("vector"))


def _nearest(most: int):
    """The ``most`` best of a block of stored vectors for each query of a block, never the query itself."""

    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(stored):
            ids, asked = stored["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            points, wanted = _matrix(stored["vector"]), _matrix(queries["vector"])
            for at in range(0, len(asked), 256):
                near = wanted[at : at + 256] @ points.T
                near[asked[at : at + 256, None] == ids] = -np.inf
                if len(ids) > most:
                    least = -np.partition(-near, most - 1, axis=1)[:, most - 1]
                else:
                    least = np.full(len(near), LOWEST)
                for row, low in enumerate(least):
                    # a product's last bits depend on its place in the matrix: take near ties too, then compute each alone
                    best = np.flatnonzero(near[row] >= max(low - 1e-9 * max(1.0, abs(low)), LOWEST))
                    exact = np.einsum("ij,j->i", points[best], wanted[at + row])
                    best, exact = (x[np.lexsort((ids[best], -exact))[:most]] for x in (best, exact))
                    found.append((np.full(len(best), asked[at + row]), ids[best], exact))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return run


def search(vectors: DataFrame, queries: DataFrame, most: int = 20, how: Index = Index()) -> DataFrame:
    """The ``most`` vectors with the largest inner product with each query.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``embedding``; the vector
    with the query's own id is left out.  Returns ``query_id, rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller ``vec_id``.  Vectors that are
    null or zero, or hold null or non-finite components, take no part; all others must have one length.

    Of equal vectors only the ``most + 1`` with the smallest ids can be among
    the nearest, so the others are left out before anything is compared.  Large parts are dealt out
    in blocks of stored vectors and of queries.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    stored = usable(vectors)
    router = fit(stored, how)
    stored = stage(
        _with_parts(
            stored.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most + 1).drop("copy"), router, 1
        ).select("vec_id", "vector", F.col("parts")[0].alias("part")),
        "stored-vectors",
    )
    asked = stage(
        _with_parts(usable(queries), router, router.visits).select("vec_id", "vector", F.explode("parts").alias("part")),
        "query-vectors",
    )

    def blocks(rows: DataFrame, name: str) -> DataFrame:  # one row for each part
        return rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / how.block).cast("int").alias(name))

    grid = F.broadcast(stage(blocks(stored, "stored_blocks").join(blocks(asked, "query_blocks"), "part"), "blocks"))

    def own(blocks: str) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    stored = stored.join(grid, "part").select(
        "part", own("stored_blocks").alias("s"), every("query_blocks").alias("q"), "vec_id", "vector"
    )
    asked = asked.join(grid, "part").select(
        "part", every("stored_blocks").alias("s"), own("query_blocks").alias("q"), "vec_id", "vector"
    )
    found = (
        asked.groupBy("part", "s", "q")
        .cogroup(stored.groupBy("part", "s", "q"))
        .applyInArrow(_nearest(most), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )
