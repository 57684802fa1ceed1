"""Similar films against SQL over the same log, and with users whose films are dealt into many parts."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from cinesift.plans import similar


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_similar_films_of_the_given_logs(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{folder}/ratings.parquet')")
    assert Counter(map(tuple, similar.similar_films(spark, folder).collect())) == Counter(con.execute(similar.SIMILAR_SQL).fetchall())


@pytest.mark.parametrize("together", [1, 3, 1000])
def test_every_pair_is_counted_once(spark, together):
    draw = random.Random(together)
    users = {user: draw.sample(range(60), draw.choice([0, 1, 2, 5, 50])) for user in range(30)}
    rated = spark.createDataFrame([(u, f) for u, films in users.items() for f in films], "userId long, movieId long")
    expected = Counter(pair for films in users.values() for pair in combinations(sorted(films), 2))
    assert {(r.a, r.b): r.common for r in similar.common_raters(rated, together).collect()} == expected


def test_pairs_of_many_blocks_and_parts(monkeypatch):
    """Counts that are cut, packed and added up in many steps give each film's nearest, ties by number."""
    monkeypatch.setattr(similar, "SORTED_PAIRS", 50)
    monkeypatch.setattr(similar, "BLOCK_PAIRS", 5)
    draw = random.Random(7)
    users = [draw.sample(range(40), draw.choice([1, 2, 5, 30])) for _ in range(200)]
    common = Counter((a, b) for films in users for a in films for b in films if a != b)
    raters = Counter(f for films in users for f in films)
    blocks, width = 7, 6
    sides = [pa.array(users[at : at + 10], pa.list_(pa.int32())) for at in range(0, 200, 10)]
    lists = [pa.RecordBatch.from_pydict({"x": films, "y": films}) for films in sides]
    counted = [row for batch in similar._paired(blocks, width, 3, False)(lists) for row in batch.to_pylist()]
    films = pa.RecordBatch.from_pydict({"film": list(raters), "raters": list(raters.values())})
    first = [{"task": 0, "block": -1, "pairs": b"", **row} for batch in similar._raters_packed([films]) for row in batch.to_pylist()]
    rows = pa.RecordBatch.from_pylist(first + sorted(counted, key=lambda r: r["block"]))
    found = [tuple(r.values()) for batch in similar._scored(blocks, width, 4)([rows]) for r in batch.to_pylist()]
    expected = []
    for a in raters:
        near = sorted((-n / (raters[a] + raters[b] - n), b, n) for (x, b), n in common.items() if x == a)[:4]
        expected += [(a, b, n, -s, place) for place, (s, b, n) in enumerate(near, start=1)]
    assert len(counted) > 50 and sorted(found) == sorted(expected)
