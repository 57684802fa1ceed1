"""Films that the same people rated, as a base for recommendations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.plans import ratings
from cinesift.settings import stored_step
from cinesift.sources.positions import file_offsets, with_file_position
from cinesift.sources.readers import read_table

PLACES = 10
# Films of one user that are paired in one piece of work.
TOGETHER = 400
# Pairs of films that are sorted at once where they are made, and that one block of films has on average.
SORTED_PAIRS = 16_000_000
BLOCK_PAIRS = 4_000_000
COUNTED = "task int, block int, pairs binary, repeated binary, times binary"
FOUND = "x int, y int, common bigint, similarity double, place int"


def _numbered_films(rated: DataFrame) -> DataFrame:
    """``movieId, raters, film``: the films numbered from 0 in order of their ids, so that two of them fit one integer."""
    films = rated.groupBy("movieId").agg(F.count(F.lit(1)).alias("raters")).orderBy("movieId")
    placed = with_file_position(stored_step(films, "film-raters"))
    numbered = placed.join(file_offsets(placed), "_file").select("movieId", "raters", (F.col("_offset") + F.col("_row")).cast("int").alias("film"))
    return stored_step(numbered, "numbered-films")


def _products(x: pa.Array, y: pa.Array, blocks: int, width: int) -> Iterator[np.ndarray]:
    """Each film of a list in ``x`` with each other of the list beside it in ``y``, about a million pairs at a time.

    Films are dealt to the blocks in turn; a dealt film is its block times
    ``width`` plus its place there.  A pair is one integer, the first film in its
    upper half.
    """
    left, right = (side.flatten().to_numpy().astype(np.int64) for side in (x, y))
    left, right = (films % blocks * width + films // blocks for films in (left, right))
    sizes = y.value_lengths().to_numpy().astype(np.int64)
    partners, starts = (np.repeat(a, x.value_lengths().to_numpy()) for a in (sizes, np.cumsum(sizes) - sizes))
    ends, low = np.cumsum(partners), 0
    while low < len(left):
        high = max(int(np.searchsorted(ends, (ends[low - 1] if low else 0) + 1_000_000, "right")), low + 1)
        n = partners[low:high]
        at = np.arange(n.sum()) + np.repeat(starts[low:high] - (np.cumsum(n) - n), n)
        first, second = np.repeat(left[low:high], n), right[at]
        yield (first << 32 | second)[first != second]
        low = high


def _count(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in order, and how often each occurs; sorts ``pairs`` in place."""
    pairs.sort()
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[starts], np.diff(starts, append=len(pairs))


def _packed(pairs: np.ndarray) -> bytes:
    # bytes of the same place side by side, which compress to less than half
    return pairs.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _paired(blocks: int, width: int, tasks: int, ordered: bool):
    """Counts the pairs of films in lists ``x`` and ``y``, block by block of the first film.

    If ``ordered``, each pair counts once, whichever film comes first.
    """

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, times = _count(np.concatenate(held))
        cuts = np.searchsorted(pairs, (np.arange(blocks + 1) * width) << 32)
        rows = []
        for block in np.flatnonzero(np.diff(cuts)).tolist():
            p, n = (a[cuts[block] : cuts[block + 1]] for a in (pairs, times))
            rows.append((block % tasks, block, _packed(p), p[n > 1].tobytes(), n[n > 1].tobytes()))
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["task", "block", "pairs", "repeated", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for pairs in _products(batch.column("x"), batch.column("y"), blocks, width):
                held.append(pairs[pairs >> 32 < (pairs & 0xFFFFFFFF)] if ordered else pairs)
                size += len(held[-1])
                if size >= SORTED_PAIRS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return run


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Adds up counts given as distinct pairs, those of them that occur repeatedly, and how often these do."""
    pairs, common = _count(np.concatenate([p for p, _, _ in parts]))
    repeated, times = (np.concatenate([part[i] for part in parts]) for i in (1, 2))
    np.add.at(common, np.searchsorted(pairs, repeated), times - 1)
    return pairs, common


def _likely_nearest(first: np.ndarray, similarity: np.ndarray, places: int) -> np.ndarray:
    """The pairs that may be among the ``places`` most similar of their first film; ``first`` is in order.

    Compares rounded similarities, so it keeps a few too many, but never too few.
    """
    starts = np.flatnonzero(np.diff(first, prepend=-1))
    sizes = np.diff(starts, append=len(first))
    # the bits of positive numbers are in the order of the numbers
    rank = first << 32 | (0x7FFFFFFF - similarity.astype(np.float32).view(np.int32))
    last = np.sort(rank)[starts + np.minimum(sizes, places) - 1]
    return np.flatnonzero(rank <= np.repeat(last, sizes))


def _scored(blocks: int, width: int, places: int | None):
    """Adds up the counts of each block and scores its pairs; the films' raters come first, as block -1."""

    def scored(parts: list, raters: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs, common = _merged(parts)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        similarity = common / (raters[first] + raters[second] - common)
        if places is not None:
            kept = _likely_nearest(first, similarity, places)
            first, second, common, similarity = (a[kept] for a in (first, second, common, similarity))
        first, second = (dealt % width * blocks + dealt // width for dealt in (first, second))
        place = np.zeros(len(first), np.int64)
        if places is None:
            first, second = np.minimum(first, second), np.maximum(first, second)
        else:
            order = np.lexsort((second, -similarity, first))
            place = np.arange(1, len(order) + 1) - np.searchsorted(first[order], first[order])
            order, place = order[place <= places], place[place <= places]
            first, second, common, similarity = (a[order] for a in (first, second, common, similarity))
        found = [first.astype(np.int32), second.astype(np.int32), common, similarity, place.astype(np.int32)]
        for low in range(0, len(found[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(a[low : low + 100_000]) for a in found], ["x", "y", "common", "similarity", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raters, current, parts, size = np.zeros(blocks * width, np.int64), None, [], 0
        for batch in batches:
            for block, *data in zip(*(batch.column(c).to_pylist() for c in ("block", "pairs", "repeated", "times"))):
                pairs, repeated, times = _unpacked(data[0]), *(np.frombuffer(d, np.int64) for d in data[1:])
                if block < 0:
                    raters[repeated % blocks * width + repeated // blocks] = times
                    continue
                if block != current and parts:
                    yield from scored(parts, raters)
                    parts, size = [], 0
                current = block
                parts.append((pairs, repeated, times))
                size += len(pairs)
                if size > 4 * BLOCK_PAIRS and len(parts) > 1:
                    pairs, common = _merged(parts)
                    parts, size = [(pairs, pairs[common > 1], common[common > 1])], 0
        if parts:
            yield from scored(parts, raters)

    return run


def _raters_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        film, raters = (batch.column(c).to_numpy().astype(np.int64).tobytes() for c in ("film", "raters"))
        yield pa.RecordBatch.from_arrays([pa.array([film], pa.binary()), pa.array([raters], pa.binary())], ["repeated", "times"])


def common_raters(rated: DataFrame, together: int = TOGETHER, places: int | None = None) -> DataFrame:
    """``a, b, common, similarity, place``: for every two films the users who rated both, from distinct ``userId, movieId``.

    The similarity is the share of these users among those who rated either
    film.  Each pair comes once, with ``a < b`` and no place; or, given
    ``places``, each film ``a`` comes with only that many most similar ``b``,
    numbered from 1, ties in order of ``b``.

    Pairs are counted in arrays, first where they are made and then for each
    block of films.  The films of a user are cut into parts of ``together``, and
    each two parts meet on their own, so a user with very many films is spread
    over many tasks.
    """
    spark = rated.sparkSession
    films = _numbered_films(rated)
    known = rated.where("userId IS NOT NULL").join(films, "movieId")
    lists = stored_step(known.groupBy("userId").agg(F.collect_list("film").alias("films")).select("films"), "films-of-users")
    size = F.size("films").cast("long")
    pairs, count = lists.agg(F.coalesce(F.sum(size * size), F.lit(0))).first()[0], films.count()
    blocks = max(math.ceil(pairs / BLOCK_PAIRS), 1)
    width = count // blocks + 1
    tasks = min(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))

    cuts = F.sequence(F.lit(1), F.size("films"), F.lit(together))
    parts = F.transform(cuts, lambda at: F.slice("films", at, together))
    many = lists.where(size > together).select(parts.alias("parts")).select("parts", F.explode("parts").alias("x"))
    many = many.select("x", F.explode("parts").alias("y")).repartition(tasks)
    sides = lists.where(size <= together).select(F.col("films").alias("x"), F.col("films").alias("y")).unionByName(many)
    counted = sides.mapInArrow(_paired(blocks, width, tasks, places is None), COUNTED)

    raters = films.select("film", "raters").mapInArrow(_raters_packed, "repeated binary, times binary")
    everywhere = raters.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), F.lit(-1).alias("block"), F.lit(b"").alias("pairs"), "repeated", "times")
    dealt = counted.unionByName(everywhere).repartitionById(tasks, "task").sortWithinPartitions("block")
    found = dealt.mapInArrow(_scored(blocks, width, places), FOUND)
    for side, name in (("x", "a"), ("y", "b")):
        found = found.join(films.select(F.col("film").alias(side), F.col("movieId").alias(name)), side)
    return found.select("a", "b", "common", "similarity", F.when(F.col("place") > 0, F.col("place")).alias("place"))


def most_similar(log: DataFrame, places: int = PLACES) -> DataFrame:
    """``movieId, place, similar_id, common, similarity``: each film's nearest by shared users.

    The similarity is the share of users who rated both among those who rated
    either; ties go to the smaller id.  Rows without a film or a rating count for nothing.
    """
    rated = stored_step(log.dropna(subset=["movieId", "rating"]).select("userId", "movieId").distinct(), "rated-films")
    nearest = common_raters(rated, places=places)
    return nearest.select(F.col("a").alias("movieId"), "place", F.col("b").alias("similar_id"), "common", "similarity")


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films most often rated by the same people, for each film."""
    return most_similar(read_table(spark, data_dir, ratings.TABLE))


# SQL (DuckDB dialect) stating the expected result, over the raw tables registered as views
# under their own names; the tests compare the job above with it.

SIMILAR_SQL = """
WITH rated AS (SELECT DISTINCT userId, movieId FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL),
     raters AS (SELECT movieId, count(*) AS n FROM rated GROUP BY movieId),
     pairs AS (SELECT x.movieId, y.movieId AS similar_id, count(*)::BIGINT AS common
               FROM rated x JOIN rated y ON x.userId = y.userId AND x.movieId <> y.movieId GROUP BY ALL),
     scored AS (SELECT p.*, common / (x.n + y.n - common) AS similarity
                FROM pairs p JOIN raters x ON p.movieId = x.movieId JOIN raters y ON similar_id = y.movieId)
SELECT movieId, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, similar_id)::INTEGER AS place,
       similar_id, common, similarity
FROM scored QUALIFY place <= 10
"""
