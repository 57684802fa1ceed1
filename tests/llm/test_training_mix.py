"""Mixing, hard negatives and the dataset manifest against row-by-row versions."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinesift.llm import hard_negatives, manifest, mixing, queries

SIZES = "doc_id long, text string, source string, target string"


def expected_targets(sizes, weights, most):
    """Water-filling, one source at a time."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        shares = {s: left * weight[s] / sum(weight[o] for o in sizes if o not in full) for s in sizes if s not in full}
        over = {s for s, share in shares.items() if share > most * sizes[s]}
        if not over:
            return shares | {s: most * sizes[s] for s in full}
        full |= over


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, SIZES)
    return [r.asDict() for r in mixing.mix(docs, **options).collect()]


@pytest.mark.parametrize("group", [7, 20_000])
def test_every_source_comes_near_its_target(spark, group):
    draw = random.Random(3)
    # made-up texts: sources of very different sizes, one of them without a name
    sources = ["a"] * 300 + ["b"] * 40 + ["é"] * 15 + [None] * 5 + ["𝒳"] * 60 + ["empty"] * 3
    rows = [(i, None if s == "empty" else "w " * draw.randint(0, 30), s, "x") for i, s in enumerate(sources)]
    rows += [(None, "no id\x0bhere", "a", None)] * 4
    found = mixed(spark, rows, group=group)
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    wanted = expected_targets(sizes, (5, 2, 1), 3)
    source_of = {i: s for i, _, s, _ in rows}
    taken = defaultdict(int)
    for row in found:
        source = source_of[row["doc_id"]]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(wanted[source])
        assert 0 <= row["copies"] <= 3 and row["taken"] == row["copies"] * row["size"]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - wanted[s]) <= 15.001 for s in sizes)  # half of the largest document
    assert sorted(map(str, mixed(spark, rows[::-1], group=group))) == sorted(map(str, found))


def test_mix_of_nothing(spark):
    assert mixed(spark, []) == []
    assert [r["taken"] for r in mixed(spark, [(1, "", "a", "")])] == [0]


VECTORS = "id long, label int, vector array<long>, anchor boolean, score string"


def expected_negatives(rows, positives=5, negatives=3):
    first = {}
    for id, label, vector, anchor, _ in sorted((r for r in rows if None not in r[:3] and None not in r[2]), key=lambda r: r[:3]):
        first.setdefault(id, (label, vector, anchor))

    def score(a, b):
        return sum(x * y for x, y in zip(first[a][1], first[b][1]))

    found = set()
    for a in (i for i, row in first.items() if row[2]):
        order = sorted((i for i in first if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if first[i][0] == first[a][0]][:positives]:
            top = score(a, p)
            below = [i for i in order if first[i][0] != first[a][0] and 50 * top <= 100 * score(a, i) <= 95 * top]
            found |= {(a, p, rank, i, top, score(a, i)) for rank, i in enumerate(below[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [9, 16_384])
@pytest.mark.parametrize("most", [2, 40])
def test_hard_negatives_are_those_of_all_pairs(spark, block, most):
    draw = random.Random(most)
    rows = [(i, draw.randint(0, 2), [draw.randint(-most, most) for _ in range(4)], i % 5 == 0, "x") for i in range(-40, 80)]
    rows += [(200, None, [1, 1, 1, 1], True, ""), (201, 1, None, True, ""), (202, 1, [1, None, 1, 1], False, "")]
    rows += [(None, 1, [9, 9, 9, 9], True, ""), (203, 1, [3], True, ""), (204, 2, [], True, ""), rows[0], rows[0]]
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), block=block).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_negatives(rows)


def test_products_beyond_exact_doubles(spark):
    big = 3 * 10**8 + 1
    rows = [(0, 0, [big, 1], True, ""), (1, 0, [big, 2], False, ""), (2, 1, [big * 9 // 10, 1], False, "")]
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS)).collect()
    assert set(map(tuple, found)) == expected_negatives(rows) != set()


def test_components_that_are_not_numbers(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([math.inf],), ([None],), (None,), ([],)]
    vectors = spark.createDataFrame(rows, "v array<float>").select(hard_negatives.whole_numbers(F.col("v"), 256))
    assert [r[0] for r in vectors.collect()] == [[128, -1], None, None, None, None, []]
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine(empty).collect() == []


def joined_hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def expected_proofs(trees):
    """``trees``: name -> [(key, leaf, claimed)].  The same as ``check``, one row after another."""
    found = []

    def climb(nodes):
        while len(nodes) > 1:
            runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
            nodes = []
            for run in runs:
                hashes = [h for h, _ in run]
                below = []
                for i, (_, rows) in enumerate(run):
                    others = hashes[:i] + hashes[i + 1 :]
                    for key, folded, siblings in rows:
                        below.append((key, joined_hash(*hashes[:i], folded, *hashes[i + 1 :]), siblings + others))
                nodes.append((joined_hash(*hashes), below))
        return nodes[0]

    subroots, leaves = [], {}
    for name in sorted(trees, key=lambda t: (t is not None, (t or "").encode())):
        rows = sorted(trees[name], key=lambda r: (r[0] is not None, r))
        top = climb([(leaf, [((name, i), claimed, [])]) for i, (_, leaf, claimed) in enumerate(rows)])
        leaves |= {(name, i): (row[0], row[1], top[0]) for i, row in enumerate(rows)}
        subroots.append(top)
    root, rows = climb(subroots)
    for place, folded, siblings in rows:
        found.append((*leaves[place], root, joined_hash(*siblings), folded, folded == root))
    return found


@pytest.mark.parametrize(
    "crowded, sizes", [(4, {"a": 8}), (1, {"a": 70, None: 1, "é": 9}), (4, {str(i): i for i in range(1, 12)})]
)
def test_proofs_of_trees_of_all_shapes(spark, monkeypatch, crowded, sizes):
    monkeypatch.setattr(manifest, "CROWDED", crowded)
    trees = {
        name: [(i // 2 if i > 1 else i, joined_hash(str(name), str(i)), joined_hash(str(name), str(i), "x" * (i % 3 == 0))) for i in range(n)]
        for name, n in sizes.items()
    }
    rows = [(name, *row) for name, tree in trees.items() for row in tree]
    table = spark.createDataFrame(rows, "tree string, key long, leaf string, claimed string")
    found = manifest.check(manifest.build(table.withColumns({c: F.unhex(c) for c in ("leaf", "claimed")})))
    assert sorted(map(tuple, found.collect())) == sorted(expected_proofs(trees))


def test_manifest_of_nothing_and_of_nulls(spark):
    rows = spark.createDataFrame([(None, None)], "tree string, key long")
    one = manifest.leaf(F.lit(None), F.lit("é:"), F.lit(12))
    found = manifest.check(manifest.build(rows.select("*", one.alias("leaf"), one.alias("claimed")))).collect()
    assert [tuple(r) for r in found] == [(None, *[joined_hash("-3:é:2:12")] * 3, joined_hash(), joined_hash("-3:é:2:12"), True)]
    none = rows.where("false").select("*", one.alias("leaf"), one.alias("claimed"))
    assert manifest.check(manifest.build(none)).collect() == []


def test_given_tables(spark, data_root):
    folder = f"{data_root}/odd"
    docs = queries.read(spark, folder, "documents")
    found = queries.verified_documents(spark, folder)
    changed = docs.where("crc32(cast(doc_id as string)) % 3 = 0 AND text RLIKE '[A-Z]'").select("doc_id")
    assert found.count() == docs.count()
    assert {r[0] for r in found.where("NOT verified").select("doc_id").collect()} == {r[0] for r in changed.collect()}
    mix = queries.mixed_documents(spark, folder).agg(F.sum("size"), F.sum("taken")).first()
    assert mix[1] == pytest.approx(mix[0], rel=0.02)
