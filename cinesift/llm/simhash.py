"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles.  Documents link when their fingerprints
differ in at most ``radius`` bits.

Links are found with covering locality-sensitive hashing (Pagh, 2016).  Every
bit position gets a vector of ``radius + 1`` bits.  Every non-zero vector v
defines a table that compares only the positions whose vector has an odd inner
product with v.  At most ``radius`` differing positions cannot span the whole
space, so some v is orthogonal to all of them, and the pair agrees on every
compared bit of that table.  So no pair within the radius is missed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinesift.llm.components import smallest_reachable
from cinesift.llm.staging import keep_rows, numbered, stage, stored

BITS = 64
HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs no more memory than a short one.
CHUNK = 1 << 16
#: Fingerprints of one bucket that a task compares with each other; larger buckets are split by further tables.
BUCKET = 4096


def _votes(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(bits), 255):  # eight one-byte counters add up in one 64-bit word without overflow
        total += np.add.reduce(bits[start : start + 255].view(np.uint64), axis=0).view(np.uint8)
    return total


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    count = max(1, len(tokens) - words + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, CHUNK):
        to = min(at + CHUNK, count)
        last = ends[min(words, len(tokens)) - 1 :][at:to]
        shingles = [line[i:j] for i, j in zip(starts[at:to].tolist(), last.tolist())]
        votes += _votes(np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)))
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``; null and empty texts get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The bits that each table compares, as signed 64-bit masks; another ``level`` deals the bits anew."""
    size = 1 << (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    random.Random(level).shuffle(vectors)
    masks = [sum(1 << i for i in range(BITS) if (vectors[i] & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _tree(fps: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the rows of a bucket exactly as all links within the radius would."""
    links = []
    left = np.arange(len(fps))
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= radius
            links.extend((int(ids[at]), int(ids[i])) for i in left[near])
            todo.extend(left[near])
            left = left[~near]
    return links


def _links_of_buckets(radius: int, most: int):
    """Links within sorted buckets.  Rows of a bucket of over ``most`` rows pass through for finer tables."""

    def batch(links: list, rest: list[np.ndarray]) -> pa.RecordBatch:
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        mask, fp, rep = np.concatenate([np.empty((0, 3), np.int64), *rest]).T
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([a, rep])),
                pa.array(np.concatenate([b, rep]), mask=np.arange(len(b) + len(rep)) >= len(b)),
                pa.array(np.concatenate([0 * a, fp])),
                pa.array(np.concatenate([0 * a, mask])),
            ],
            ["a", "b", "fp", "mask"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)  # the bucket that may go on in the next batch
        passing = None  # the large bucket that is being passed through
        for arrow in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in arrow.columns], axis=1)])
            buckets = np.stack([rows[:, 0], rows[:, 0] & rows[:, 1]], axis=1)
            rest = []
            if passing is not None:
                same = int(np.argmin(np.append((buckets == passing).all(axis=1), False)))
                rest.append(rows[:same])
                rows, buckets = rows[same:], buckets[same:]
                passing = passing if not len(rows) else None
            starts = np.flatnonzero(np.append(True, (buckets[1:] != buckets[:-1]).any(axis=1))) if len(rows) else np.array([], int)
            last = int(starts[-1]) if len(starts) else 0
            if len(rows) - last > most:
                rest.append(rows[last:])
                passing, held = buckets[last], rows[:0]
            else:
                held = rows[last:]
            links, more = _within(rows[:last], starts, radius, most)
            yield batch(links, rest + more)
        links, more = _within(held, np.array([0, len(held)]), radius, most)
        yield batch(links, more)

    return run


def _within(rows: np.ndarray, starts: np.ndarray, radius: int, most: int) -> tuple[list, list[np.ndarray]]:
    """The links within the buckets that begin at ``starts``; the last start ends the one before."""
    if len(rows) < 2:
        return [], []
    sizes = np.diff(starts)
    fps, ids = rows[:, 1].astype(np.uint64), rows[:, 2]
    two = starts[:-1][sizes == 2]
    two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= radius]
    links = list(zip(ids[two].tolist(), ids[two + 1].tolist()))
    more = []
    for at, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        if size > most:
            more.append(rows[at : at + size])
        else:
            links += _tree(fps[at : at + size], ids[at : at + size], radius)
    return links, more


def near_links(nodes: DataFrame, radius: int = 4, bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` that connect the rows ``fp, rep`` just as all pairs within ``radius`` bits would.

    ``fp`` must be unique.  Buckets are compared in the task that holds them,
    and only a spanning tree of their links leaves it.  A bucket of more than
    ``bucket`` fingerprints is dealt out again by further covering tables over
    the bits that it leaves open.  Each level about halves those bits, and
    with 12 open bits a bucket cannot exceed 4,096 distinct fingerprints.
    """
    todo = nodes.select(F.lit(0).cast("long").alias("mask"), "fp", "rep")
    found = None
    level = 0
    while True:
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, level)])
        rows = todo.select(F.explode(masks).alias("m"), "mask", "fp", "rep").select(
            F.col("m").bitwiseOR(F.col("mask")).alias("mask"), "fp", "rep"
        )
        key = F.col("fp").bitwiseAND(F.col("mask"))
        out = stage(
            rows.repartition("mask", key)
            .sortWithinPartitions("mask", key)
            .mapInArrow(_links_of_buckets(radius, bucket), "a long, b long, fp long, mask long"),
            "simhash-links",
        )
        links = out.where("b is not null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        todo = out.where("b is null").select("mask", "fp", F.col("a").alias("rep")).distinct()
        if todo.isEmpty():
            return found
        level += 1


def near_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fp, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that the document reaches over
    links, its own included.  Documents with one fingerprint enter the search
    as one node, however many they are.  Null, empty and blank texts have
    fingerprint 0 and link like any other.  An empty table gives an empty
    result; only ``doc_id`` and ``text`` are read.
    """
    prints = stage(fingerprints(docs, words), "simhash-prints")
    nodes = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "simhash-nodes")
    roots = smallest_reachable(near_links(nodes, radius))
    groups = stage(
        nodes.join(roots, nodes["rep"] == roots["node"], "left").select(
            "fp", F.coalesce("component", "rep").alias("component_id")
        ),
        "simhash-groups",
    )
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the smallest ``doc_id``, null ones last, then the first row."""
    docs = stored(docs)
    texts = numbered(docs.select("doc_id", "text"))
    groups = near_groups(texts.select(F.col("row").alias("doc_id"), "doc.text"), words, radius)
    ids = numbered(docs.select("doc_id")).select("row", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).getField("row")
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    return keep_rows(docs, members.groupBy("component_id").agg(first.alias("row")).select("row"))
