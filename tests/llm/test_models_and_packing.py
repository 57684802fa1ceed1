"""Toxicity, packing, tokens, sharding, neighbours, page text and licences on small rows."""

import os
import random
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark import TaskContext
from tokenizers import Tokenizer

from cinesift.llm import licences, main_text, neighbours, packing, pieces, sharding, toxicity

# made up for the tests
ODD_TEXTS = [None, "", " ", "a  b ", "\n \nx", "don't   stop\t now", "é中文 <s> \0 x", "x<|endoftext|> y", "word " * 4000, "x" * 700, "x" * 700]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    plain = [f"w{i}" for i in range(300)]

    def text(toxic):
        words = rng.choices(plain, k=60)
        return " ".join(words[:30] + (["you", "Rotten,", "fool"] if toxic else []) + words[30:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", None)], "doc_id long, text string, label int")
    model = toxicity.learn(docs, docs.where("doc_id % 3 <> 1").select("doc_id", "label"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert all((scored[i] >= 0.7) == bool(label) for i, _, label in rows if i % 3 == 1)
    assert scored[1000] == scored[1001] and 0 <= scored[1000] <= 0.5
    assert len(model.ids) < 200


def test_toxicity_without_labels(spark):
    docs = frame(spark, ["a", None])
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r["score"] for r in toxicity.score(docs, model).collect()] == [0.5, 0.5]


def test_packing_is_a_round_trip(spark, vocabularies):
    file = f"{vocabularies}/byte_bpe_50k.json"
    texts = ODD_TEXTS + [" ".join(f"w{i}" for i in range(n)) for n in range(60)]
    rows = packing.pack(frame(spark, texts).repartition(3), file, 2, size=64, most_open=4).collect()
    tokens, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: r["piece"]):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] <= 64 and row["start"] == len(tokens[row["doc_id"]])
        assert row["piece"] == 0 or row["length"] == 64
        tokens[row["doc_id"]] += ids
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    tokenizer = Tokenizer.from_file(file)
    assert tokens == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.1 * sum(map(len, tokens.values())) / 64 + 1


def test_word_ids_match_the_library(vocabularies):
    with open(f"{vocabularies}/byte_bpe_50k.json", encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    parts = ["a", "don't", "'s", ".", "12", "½", "é", "中文", "\0", "<|endoftext|>", " ", " ", " ", "  ", *"\n\t\r\v\f\x1c\x85\xa0\u2003\u2028\u200b\u3000"]
    rng = random.Random(5)
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(20000))]
    found = encoder.encode(pa.array(texts, pa.large_string())).to_pylist()
    assert found == [np.array(one.ids, "<u4").tobytes() for one in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(pa.array([], pa.large_string())).to_pylist() == []


@pytest.mark.parametrize("gap", [" ", "  "])
def test_packing_tokenizes_a_repeated_word_once(vocabularies, monkeypatch, gap):
    seen = []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **how):
            seen.append(sum(map(len, texts)))
            return self.tokenizer.encode_batch_fast(texts, **how)

    monkeypatch.setattr(packing, "Tokenizer", SimpleNamespace(from_str=lambda text: Counting(Tokenizer.from_str(text))))
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    with open(f"{vocabularies}/byte_bpe_50k.json", encoding="utf-8") as file:
        run = packing._place(file.read(), 2, 1024, 16)
    text = gap.join(f"w{i}" for i in range(300_000))
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [text]}) for i in range(3)]
    rows = pa.Table.from_batches(run(iter(batches))).select(["doc_id", "piece", "ids"]).to_pylist()
    ids = [b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == i) for i in range(3)]
    assert ids[0] == ids[1] == ids[2] and sum(seen) < 1.1 * len(text)


def test_chunks_keep_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(packing, "TEXT_CHUNK", 1000)
    rng = random.Random(6)
    texts = [rng.choice([None, "", "x" * rng.randrange(300), "x" * 2500]) for _ in range(400)]
    table = pa.table({"doc_id": range(400), "text": pa.array(texts, pa.string())})
    chunks = list(packing._chunks(iter([pa.RecordBatch.from_pylist([], table.schema), *table.to_batches(max_chunksize=7)])))
    assert pa.concat_tables(chunks).equals(table)
    assert all(sum(len(t or "") for t in chunk["text"].to_pylist()[:-1]) < 1000 for chunk in chunks)


def test_open_sequences_take_the_tightest_fit_and_close_the_fullest():
    open_sequences = packing.OpenSequences(10, 2)
    assert open_sequences.add("a", 6) == []
    assert open_sequences.add("b", 7) == []
    assert open_sequences.add("c", 3) == [[("b", 0), ("c", 7)]]
    assert open_sequences.add("d", 8) == []
    assert open_sequences.add("e", 9) == [[("d", 0)]]
    assert open_sequences.rest() == [[("e", 0)], [("a", 0)]]


def test_pieces_match_the_library(spark, vocabularies):
    file = f"{vocabularies}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("aeinrst  thequ\n.,é中▁0()", k=rng.randrange(90))) for _ in range(2000)]
    rows = pieces.encode(frame(spark, texts), file).select("*", pieces.decode("ids", file).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == model.encode(text)
        assert row["back"] == text.replace("▁", " ") and row["round_trip"] == ("▁" not in text)


def test_unigram_pieces_by_total_score():
    names = ["▁", "a", "b", "ab", "▁a", "b▁"]
    scores = [-2.5, -2.0, -2.0, -3.5, -3.0, -1.0]

    class Model:
        get_piece_size = staticmethod(lambda: len(names))
        id_to_piece, get_score = staticmethod(names.__getitem__), staticmethod(scores.__getitem__)
        is_control = is_unknown = is_byte = is_unused = staticmethod(lambda i: False)
        unk_id = staticmethod(lambda: 9)

    found = pieces.load(Model)
    piece, start = pieces.split_words(["▁ab", "▁aa"], found)
    assert not found.merges
    assert [found.ids[piece[3, i]] for i in range(2)] == [2, 1] and start[3].tolist() == [2, 2]
    assert found.ids[piece[2, 0]] == 4


@pytest.mark.parametrize("shards", [1, 8])
def test_shards_are_even_and_keep_copies_together(spark, shards):
    rng = random.Random(2)
    texts = [None, "", *("x" * rng.randrange(200) + str(i) for i in range(1500)), *["a much repeated text"] * 900, *["twin"] * 3]
    rows = sharding.shard_by_size(frame(spark, texts), shards).collect()
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text.encode()))
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        groups[text].add(row["shard"])
    assert len(rows) == len(texts) and len(sizes) == shards
    assert max(sizes.values()) < 1.03 * sum(sizes.values()) / shards
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(groups["twin"]) == 1
    assert sharding.shard_by_size(frame(spark, texts).where("doc_id < 0")).count() == 0


def test_neighbours_reach_the_recall_and_break_ties(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 16))
    points[700:740] = points[3]  # more copies than can be among the nearest
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] + [1.0] * 15, 0), (2003, [None] + [1.0] * 15, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part int")
    how = neighbours.Index(sample=600, parts=8, block=100)
    found = defaultdict(list)
    for row in neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), 10, how).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row)
    hits = 0
    for query, near in found.items():
        exact = np.einsum("ij,j->i", points, points[query])
        exact[query] = -np.inf
        best = np.lexsort((np.arange(1500), -exact))[:10]
        ids = [r["vec_id"] for r in near]
        hits += len(set(ids) & set(best.tolist()))
        assert [r["rank"] for r in near] == list(range(1, 11)) and query not in ids
        assert np.allclose([r["score"] for r in near], exact[ids], rtol=0, atol=1e-12)
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 10 * len(found)
    assert [r["vec_id"] for r in found[700]] == [3, *range(701, 710)]
    few = vectors.where("vec_id < 3 or vec_id >= 2000")
    assert neighbours.search(few, few, 10).count() == 6
    assert neighbours.search(few.where("vec_id < 0"), few, 10).count() == 0


PAGE = """<html><head><title>Site</title></head><body class="has-sidebar"><form><header><a href=/>Home</a> The site of news.</header>
<div id="sidebar"><p>Read our newest stories about the weather.</p></div><div><h2>A headline</h2>
<p>The first paragraph &amp; its <a href=/l>link</a><br>have &#233;nough   words.<div class="ad-banner">Buy this now, it is cheap.</div>
<p>Short one.<p>The last paragraph says a little more about it all.</div><div id=comments><article><p>I do not agree with this.</p></article></div>
<ul><li><a href=1>One</a><li><a href=2>Two</a></ul><script>var x = "<p>no</p>";</script><!-- <p>no</p> --></form></body></html>"""


def test_page_text_without_semantic_elements(spark):
    pages = spark.createDataFrame([(0, "u", PAGE, "x"), (1, None, None, "x"), (2, "v", "", "x"), (2, "v", "<nav>Menu</nav>", "x")],
                                  "page_id long, url string, html string, text string")
    found = main_text.extract(pages).collect()
    assert found[0]["text"].split("\n") == [
        "A headline", "The first paragraph & its link have énough words.", "Short one.", "The last paragraph says a little more about it all.",
    ]
    assert [r["text"] for r in found[1:]] == ["", "", ""]
    assert main_text.extract(pages.where("page_id < 0")).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article></div>",
        "<div class='no-sidebar'><p>{}</div>",
        "<div class='left-sidebar'><article><header>{}</header></article></div>",
        "<div class=page-widget><main>{}</main><div><article>no</article></div></div>",
        "<article aria-label='Hidden gems' data-hidden=1 title='class=ad'>{}</article>",
        "<div id=sidebar><article>no</article></div><article>{}</article>",
        "<article>{}</article><main hidden>no</main><div class=comments><article>no</article></div>",
    ],
)
def test_names_of_wrappers_do_not_drop_the_article(page):
    kinds = {b.text: b.kind for b in main_text.blocks(page.format("yes"))}
    assert kinds.pop("yes") in (main_text.CONTENT, main_text.PLAIN)
    assert set(kinds.values()) <= {main_text.BOILERPLATE}


@pytest.mark.parametrize(
    "page",
    [
        "<svg class='icon' /><article>{}</article>",
        "<nav><button>no</nav><article>{}</article>",
        "<button>no<article>{}</article>",
        "<div><select><option>no<option>no</div><p>{}",
        "<p><noscript>no</p><p>{}</p><p><noscript>no</noscript></p>",
        "<script src='a.js'/><p>{}</p><script>no</script><style>no",
        "<template><article>no</article></template><p>{}<button>no <b>no</b></button></p><svg><g><text>no</text></g></svg>",
        "<p>{}</p><button>no<button>no</button><!-- no",
    ],
)
def test_elements_without_text_end_with_what_is_around_them(page):
    assert [b.text for b in main_text.blocks(page.format("yes"))] == ["yes"]


def test_a_button_or_an_icon_does_not_part_a_line():
    assert [b.text for b in main_text.blocks("<p>one <svg><path d=x /></svg>two <button>no</button>three</p>")] == ["one two three"]


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(60):
        size = rng.randrange(1, 8)
        gains = [rng.uniform(-3, 3) for _ in range(size)]
        edges = [(i, j, rng.uniform(0, 2)) for i in range(size) for j in range(i) if rng.random() < 0.5]

        def cost(labels):
            return sum(abs(g) for g, x in zip(gains, labels) if (g > 0) != x) + sum(w for a, b, w in edges if labels[a] != labels[b])

        least = min(cost([bool(n >> i & 1) for i in range(size)]) for n in range(1 << size))
        assert cost(main_text.cut(gains, edges)) == pytest.approx(least)


def test_licences_of_files_and_directories(spark):
    rows = [
        (0, "a/LICENSE", "Released under the MIT\nLicense.\n"),
        (1, "a/b/c/code.py", "nothing here"),
        (2, "a/b/own.py", "# code\n# Licensed under the Apache License, Version 2.0.\nx = 1"),
        (3, "other/code.py", "we use a license that nobody knows"),
        (4, None, None),
        (5, "a/b/copying.txt", "This work is licensed under the GNU General Public License, version 3."),
        (6, "a/code.py", ""),
        (6, "a/code.py", ""),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, licence string")
    found = [(r["doc_id"], r["licence"], r["declared_in"]) for r in licences.scan(files).orderBy("doc_id").collect()]
    assert found == [
        (0, "MIT", "a/LICENSE"), (1, "GPL-3.0", "a/b/copying.txt"), (2, "Apache-2.0", "a/b/own.py"), (3, None, None),
        (4, None, None), (5, "GPL-3.0", "a/b/copying.txt"), (6, "MIT", "a/LICENSE"), (6, "MIT", "a/LICENSE"),
    ]
    assert licences.scan(files.where("doc_id < 0")).count() == 0


# The headers that these licences ask for, in invented files.
HEADERS = {
    "GPL-3.0": """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */""",
    "LGPL-2.1": """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""",
    "BSD-2-Clause": """Copyright (c) 2001, Ann Example
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Zlib": "// SPDX-License-Identifier: Zlib",
    "(MIT OR Apache-2.0)": "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */ int x;",
    "LicenseRef-All-Rights-Reserved": "Copyright 2001 Ann Example, all rights\nreserved.",
    "Apache-2.0": "many other words stand here " * 20 + "and end. Licensed under the Apache License, Version 2.0. " + "More words follow it " * 20,
}
HEADERS["BSD-3-Clause"] = HEADERS["BSD-2-Clause"] + """
3. Neither the name of Example Works nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission."""


def test_standard_headers_tags_and_sentences_name_the_licence(spark):
    plain = [(f"plain/{i}", "the words of this and that text are not a notice, or so it is in all of them") for i in range(200)]
    files = [(f"{i}/code", text) for i, text in enumerate(HEADERS.values())]
    found = {r["path"]: r["licence"] for r in licences.own_licences(spark.createDataFrame(files + plain, "path string, text string")).collect()}
    assert found == {path: licence for (path, _), licence in zip(files, HEADERS)}
