"""Python list texts against Python's own reader.  All texts are made up for the test."""

import ast
import random

import pytest
from pyspark.sql import functions as F

from cinesift.functions.literals import read_mappings
from cinesift.plans import catalog

KEYS = ["id", "name"]
NAMES = ["Zoyl's Films", 'a "b"', "both ' and \"", "tab\there", "line\nbreak", "back\\slash", "é\x07\x0b", "\U0001f600", "", " x ", "True", "[{'id': 1}]"]


def read(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").repartition(3)
    found = {r.n: r.e for r in rows.select("n", read_mappings(F.col("t"), KEYS).alias("e")).collect()}
    return [found[n] and [tuple(e) for e in found[n]] if found[n] is not None else None for n in range(len(texts))]


def entries(text):
    return [tuple(None if e.get(k) is None else str(e[k]) for k in KEYS) for e in ast.literal_eval(text)]


def test_random_lists_read_as_python_reads_them(spark):
    draw = random.Random(3)
    others = [None, True, False, (1, 2), (), {"id": 4}, [None], 1.5, -3, "x"]
    texts = []
    for _ in range(400):
        found = []
        for _ in range(draw.randrange(4)):
            entry = {"id": draw.choice([0, 7, -12, 10**12, None, "tt1"]), "name": draw.choice([*NAMES, None])}
            entry |= {f"k{i}": draw.choice(others) for i in range(draw.randrange(3))}
            found.append(dict(draw.sample(sorted(entry.items()), draw.randint(0, len(entry)))))
        text = (ascii if draw.random() < 0.3 else repr)(found)
        texts.append(text.replace("}]", "}, ]") if draw.random() < 0.2 else text)
    assert read(spark, texts) == [entries(t) for t in texts]


@pytest.mark.parametrize("text", [r"[{'name': '\U0001f600\a\v\101\x41\'\d'}]", "[{'id': 1, 'id': 2}]", "[{'name': 'a' 'b',},]", " [ ] ", "[{}]"])
def test_rarer_forms(spark, text):
    assert read(spark, [text]) == [entries(text.strip())]


def test_other_texts_are_not_read(spark):
    texts = ["", "[", "[{'id': 1}", "({'id': 1},)", "{'id': 1}", "[1]", "[None]", "[{'id': 007}]", "[{'id': null}]", "[{'id': 1}] x", "[{'name': 'a\nb'}]", "[{'name': [1]}]", "[{'id': 1.5}]", "[" * 5000, None]
    assert read(spark, texts) == [None] * len(texts)


def test_long_lists(spark):
    text = repr([{"id": i, "name": "n" * 20} for i in range(50_000)])
    assert read(spark, [text]) == [entries(text)]


def test_unreadable_texts_are_set_aside(spark):
    columns = ", ".join(f"{c} string" for c in catalog.LIST_CODES)
    clean = spark.createDataFrame([(5, "[{'id': 1, 'name': 'Drama', 'adult': False}]", "[{'id'", None, "[]")], f"id long, {columns}")
    found, unread = catalog.list_entries(clean)
    assert [tuple(r) for r in found.collect()] == [(5, "genres", "1", "Drama")]
    assert [tuple(r) for r in unread.collect()] == [(5, "production_companies", "[{'id'")]
