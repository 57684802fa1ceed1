"""Hard negatives: rows of another label that score almost as high as a positive.

Anchors are scored against all rows in blocks, and a block hands on only the
pairs that could be among an anchor's best.  Those are sorted by anchor and
descending score, so one pass over the sorted pairs is enough: a positive opens
a window of scores below its own, and the negatives that follow fall into it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.llm.staging import stage

PAIR = "anchor_id long, score long, id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Anchors that are scored at once inside a task.
SLICE = 256


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def _products(a: pa.ChunkedArray, b: pa.ChunkedArray) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact inner products of every row of ``a`` with every row of ``b``, a slice of ``a`` at a time."""
    width = max(int(np.max(np.asarray(c.combine_chunks().value_lengths()))) for c in (a, b))
    left, right = _matrix(a, width), _matrix(b, width)
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if largest < 2**53:  # sums of doubles are then exact, and much faster
        left, right = left.astype(float), right.astype(float)
    for start in range(0, len(left), SLICE):
        part = slice(start, start + SLICE)
        yield part, (left[part] @ right.T).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest allowed scores of each row; of equal scores the first columns."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if masked.shape[1] > most:
        allowed = allowed & (masked >= np.partition(masked, -most, axis=1)[:, -most, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[first], column[first]


def _pairs(anchors: pa.Table, rows: pa.Table, choose: Callable) -> pa.Table:
    """``anchor_id, score, id`` of the pairs that ``choose`` picks from each slice of scores."""
    found = []
    if len(anchors) and len(rows):
        rows = rows.sort_by("id")
        ids, names = rows["id"].to_numpy(), anchors["id"].to_numpy()
        labels = [t["label"].to_numpy() for t in (anchors, rows)]
        for part, scores in _products(anchors["vector"], rows["vector"]):
            same = labels[0][part, None] == labels[1]
            row, column = choose(anchors[part], scores, same, names[part, None] != ids)
            found.append((names[part][row], scores[row, column], ids[column]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("anchor_id", "score", "id"), columns)))


def _in_blocks(anchors: DataFrame, rows: DataFrame, block: int, choose: Callable) -> DataFrame:
    """Scores every anchor against every row; a task gets about ``block`` of each."""
    across, down = (max(1, -(-table.count() // block)) for table in (anchors, rows))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return table.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own), every.alias(other))

    left = dealt(anchors, "across", across, "down", down).groupBy("across", "down")
    right = dealt(rows, "down", down, "across", across).groupBy("across", "down")
    return left.cogroup(right).applyInArrow(lambda a, b: _pairs(a, b, choose), PAIR)


def _windows(batches: Iterator[pa.RecordBatch], most: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Emits the first ``most`` negatives of every positive from pairs sorted by anchor and descending score."""
    anchor, opened = None, []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["anchor_id"] != anchor:
                anchor, opened = row["anchor_id"], []
            score = row["score"]
            if row["positive"]:
                opened.append([row["id"], score, 0])
                continue
            for window in opened:
                positive, top, rank = window
                if rank < most and low * top <= 100 * score <= high * top:
                    window[2] += 1
                    found.append((anchor, positive, rank + 1, row["id"], top, score))
        columns = list(zip(*found)) or [[]] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in MINED.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def mine(
    rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, block: int = 16_384
) -> DataFrame:
    """Finds hard negatives for every anchor among ``rows``: ``id``, ``label``, ``vector`` (whole numbers), ``anchor``.

    An anchor's positives are the ``positives`` rows of its label with the
    highest inner products.  For each of them, its hard negatives are the
    ``negatives`` highest-scoring rows of other labels whose score is between
    ``low`` and ``high`` percent of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without negatives has no rows.  Rows with a
    null id, label, vector or component take no part.  Of rows with equal ids
    one takes part, the smallest by label and vector.  Shorter vectors count as
    ending in zeros.  Other columns are not read.
    """
    known = rows.where("id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    values = F.min(F.struct("label", F.col("vector").cast("array<long>").alias("vector"), "anchor"))
    known = stage(known.groupBy("id").agg(values.alias("row")).select("id", "row.*"), "vectors")
    anchors, others = known.where("anchor").drop("anchor"), known.drop("anchor")

    def nearest(part: pa.Table, scores: np.ndarray, same: np.ndarray, other: np.ndarray) -> tuple:
        return _best(scores, same & other, positives)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = _in_blocks(anchors, others, block, nearest).withColumn("place", F.row_number().over(first))
    best = stage(best.where(F.col("place") <= positives).drop("place"), "positives")

    def below(part: pa.Table, scores: np.ndarray, same: np.ndarray, other: np.ndarray) -> tuple:
        chosen = []
        for top in _matrix(part["tops"], positives).T[:, :, None]:
            row, column = _best(scores, ~same & (scores >= -(-low * top // 100)) & (scores <= high * top // 100), negatives)
            chosen.append(row * scores.shape[1] + column)
        return np.divmod(np.unique(np.concatenate(chosen)), scores.shape[1])

    tops = best.groupBy("anchor_id").agg(F.collect_list("score").alias("tops")).withColumnRenamed("anchor_id", "id")
    rest = _in_blocks(stage(anchors.join(tops, "id"), "anchors"), others, block, below)
    pairs = best.withColumn("positive", F.lit(True)).unionByName(rest.withColumn("positive", F.lit(False)))
    # of equal scores the positive comes first, so that its window is open
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
    return ordered.mapInArrow(lambda batches: _windows(batches, negatives, low, high), MINED)
