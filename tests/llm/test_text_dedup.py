"""Exact, line and near-duplicate removal against row-by-row versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
import xxhash

from cinesift.llm import components, exact_dedup, line_dedup, queries, simhash

SPACE = "[\x20\x09-\x0D]"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# made up for the tests: repeated, blank and odd texts
TEXTS = [
    "One line that is shared\nand one of its own here",
    "one line that is SHARED  \nand another of its own",
    "One  line that is shared\nand one of its own here ",
    None,
    "",
    " \n\t",
    "short\nshort\nÄÖÜ ärger überall\nÄÖÜ ÄRGER überall",
    "äöü ärger überall\nÄÖÜ ÄRGER überall\nshort",
    "a b c",
    "A\x0bB\x0cC",
    "word " * 3000,
    "the very same line again\n" * 5,
    "the very same line again",
]


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i % len(v)] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))


def by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def expected_copies(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}


@pytest.mark.parametrize("batches", [1, 4])
def test_exact_dedup_keeps_the_longest_copy(spark, batches):
    docs = frame(spark, TEXTS, digest=["x"], kept=[None])
    found = by_id(exact_dedup.dedup_texts(docs, exact_dedup.new_index(spark), batches))
    assert {i: (r["keep_id"], r["group_size"]) for i, r in found.items()} == expected_copies(TEXTS)
    assert all(r["kept"] == (i == r["keep_id"]) for i, r in found.items())
    assert bytes(found[8]["digest"]) == hashlib.sha256(b"abc").digest()
    kept = exact_dedup.keep_first_copies(docs, exact_dedup.new_index(spark))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, _ in expected_copies(TEXTS).values()}


def test_exact_dedup_of_a_second_load_keeps_what_is_stored(spark):
    index = exact_dedup.new_index(spark)
    exact_dedup.dedup_texts(frame(spark, ["a b", "c"]), index).collect()
    later = spark.createDataFrame([(10, "a  b  "), (11, "d"), (12, "d ")], "doc_id long, text string")
    found = by_id(exact_dedup.dedup_texts(later, index))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {
        10: (0, 2, False), 11: (12, 2, False), 12: (12, 2, True),
    }
    assert index.read().count() == 3


def test_another_session_continues_the_indexes(spark, scratch_dir):
    sizes = []
    for i, name in enumerate(["first", "second", "third"]):  # a catalog that does not know the tables yet
        index = exact_dedup.TextIndex(spark, f"texts_{name}", f"{scratch_dir}/texts", buckets=3 + i)
        found = exact_dedup.dedup_texts(spark.createDataFrame([(i, "a b" + " " * i), (10 + i, f"own {i}")], "doc_id long, text string"), index)
        sizes.append({r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()})
        runs = line_dedup.LineRuns(spark, f"lines_{name}", f"{scratch_dir}/lines", fanout=2, buckets=3 + i)
        lines = spark.createDataFrame([(i, f"a line in every load\nand line {i} of its own")], "doc_id long, text string")
        assert [r["n_dropped"] for r in line_dedup.dedup_lines(lines, runs, batches=1).collect()] == [min(i, 1)]
    assert sizes == [{i: (0, i + 1, i == 0), 10 + i: (10 + i, 1, True)} for i in range(3)]
    assert "Exchange" not in index.read()._jdf.queryExecution().executedPlan().toString()


def line_key(line):
    return re.sub(f"^{SPACE}+|{SPACE}+$", "", line).translate(ASCII_LOWER)


def expected_lines(texts):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(line_key(x)) < 10 or min(holders[line_key(x)]) == i]
        out[i] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return out


@pytest.mark.parametrize("batches, fanout", [(1, 4), (4, 2)])
def test_line_dedup_in_any_number_of_batches(spark, batches, fanout):
    texts = TEXTS + [f"line number {i % 7} of many\nline number {i % 5} of many" for i in range(40)]
    runs = line_dedup.new_runs(spark, fanout)
    found = by_id(line_dedup.dedup_lines(frame(spark, texts, lines=["x"]), runs, batches))
    assert {i: (r["text"], r["n_lines"], r["n_dropped"]) for i, r in found.items()} == expected_lines(texts)
    assert len(runs.spans()) <= 2


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 300)
    for text in TEXTS + ["x y z w v " * 200]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("level", range(3))
def test_masks_cover_every_pair_within_the_radius(level):
    masks, rng = simhash.covering_masks(4, level), random.Random(level)
    for _ in range(3000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(mask & flips == 0 for mask in masks)


@pytest.mark.parametrize("bucket", [4096, 30])
def test_near_links_connect_as_all_pairs_do(spark, bucket):
    rng = random.Random(5)
    fps = set()
    for size in (60, 12, 12, 3):
        centre = rng.getrandbits(64)
        for _ in range(size):
            fps.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    fps = sorted(fps)
    root = list(range(len(fps)))
    for i, a in enumerate(fps):
        for j in range(i):
            if (a ^ fps[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    signed = [(f - (1 << 64) if f >> 63 else f, i) for i, f in enumerate(fps)]
    nodes = spark.createDataFrame(signed, "fp long, rep long")
    found = components.smallest_reachable(simhash.near_links(nodes, 4, bucket))
    links = {r["node"]: r["component"] for r in found.collect()}
    assert [links.get(i, i) for i in range(len(fps))] == root


def test_components_of_a_long_chain_and_of_no_edges(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(7, 7), (90, 80), (80, 90)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.smallest_reachable(chain).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 90: 80}
    assert components.smallest_reachable(chain.where("a < 0")).count() == 0


def test_near_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base.replace("w399", "other"), base.upper(), None, "  ", "entirely different words stand here", base]
    found = by_id(simhash.near_groups(frame(spark, texts, component_id=["x"])))
    assert [found[i]["component_id"] for i in range(7)] == [0, 0, 0, 3, 3, 5, 0]
    kept = simhash.keep_one_per_group(frame(spark, texts, fp=["x"]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 5]


def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark, scratch_dir):
    words = {c: " ".join(f"{c}{i}" for i in range(50)) for c in "abcde"}  # made up for the test
    rows = [
        (None, words["a"]), (None, words["b"] + "  "), (1, words["b"]), (None, words["c"]), (2, words["c"]),
        (3, words["d"]), (3, words["d"]), (3, words["e"]), (None, None), (None, ""),
    ]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, _metadata int")
    docs.repartition(3).write.parquet(f"{scratch_dir}/docs")
    for table in (docs, spark.read.parquet(f"{scratch_dir}/docs")):
        exact = exact_dedup.keep_first_copies(table, exact_dedup.new_index(spark))
        near = simhash.keep_one_per_group(table)
        assert exact.columns == near.columns == docs.columns
        for kept, b in ((exact, (None, words["b"] + "  ")), (near, (1, words["b"]))):
            found = Counter((r["doc_id"], r["text"] or "") for r in kept.collect())
            assert found == Counter([(None, words["a"]), b, (2, words["c"]), (3, words["d"]), (3, words["e"]), (None, "")])


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).where("doc_id < 0")
    assert exact_dedup.dedup_texts(docs, exact_dedup.new_index(spark)).count() == 0
    assert line_dedup.dedup_lines(docs, line_dedup.new_runs(spark)).count() == 0
    assert simhash.near_groups(docs).count() == 0


def test_equal_documents_match_their_sql(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/sf0.01/documents.parquet')")
    expected = sorted(con.execute(queries.EQUAL_DOCUMENTS_SQL).fetchall())
    assert sorted(map(tuple, queries.equal_documents(spark, f"{data_root}/sf0.01").collect())) == expected
