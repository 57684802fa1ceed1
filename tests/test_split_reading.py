"""Files that many tasks read at once: JSON arrays, damaged dumps and CSV with multi-line fields."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cinesift.operators import records
from cinesift.sources import readers

# made-up strings that look like structure, or break off in the middle of an escape
ODD_TEXTS = ['}', '{"a": 1}', '"', '\\', '\\"}', ']', '[{', "é}ü", "a\nb", ",", "", "x" * 300, "}\n,\n{", " ", "tab\t"]


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def odd_objects(draw, n):
    def value(depth):
        kind = draw.randint(0, 5 if depth < 3 else 2)
        if kind < 3:
            return draw.choice(ODD_TEXTS)
        if kind == 3:
            return [value(depth + 1) for _ in range(draw.randint(0, 3))]
        return {draw.choice(ODD_TEXTS) + str(i): value(depth + 1) for i in range(draw.randint(0, 3))}

    return [{f"k{i}": value(0) for i in range(draw.randint(0, 4))} for _ in range(n)]


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_arrays_in_any_layout(spark, scratch_dir, small_blocks):
    draw = random.Random(4)
    expected = []
    for i, (comma, indent) in enumerate([(", ", None), (",\n", None), (",", 2), (" ,\r\n\r\n", None)]):
        bodies = [json.dumps(o, ensure_ascii=i % 2 == 0, indent=indent) for o in odd_objects(draw, 15)]
        write(f"{scratch_dir}/part-{i}.json", " [" + comma.join(bodies) + "\n]\n")
        expected += bodies
    write(f"{scratch_dir}/part-5.json", "[ ]")
    write(f"{scratch_dir}/part-6.json", "")
    found = readers.read_json_records(spark, scratch_dir).orderBy("record_no").collect()
    assert [r.record_no for r in found] == list(range(1, 61))
    assert [r.body for r in found] == expected


@pytest.mark.parametrize(
    "text, place",
    [
        ('[{"a": 1}, {"b": 2}', 9),
        ('[{"a": 1}, {"b": 2', 9),
        ('[{"a": 1}, {"b": "x', 9),
        ('[{"a": 1}, {"b": tru}, {"c": 3}]', 9),
        ('[{"a": 1}, {"b": 2, {"c": 3}]', 9),
        ('[{"a": 1} {"b": 2}]', 9),
        ('[{"a": 1}, 7, {"b": 2}]', 9),
        ('[{"a": 1}]]', 9),
        ('{"a": 1}', 0),
        ("not JSON", 0),
    ],
)
def test_damage_is_refused_with_its_place(spark, scratch_dir, text, place):
    with pytest.raises(readers.DamagedInput, match=f"after byte {place}$"):
        readers.read_json_records(spark, write(f"{scratch_dir}/dump.json", text))


def test_repeated_keys_take_their_last_value(spark, scratch_dir):
    path = write(f"{scratch_dir}/dump.json", '[{"a": 1, "b": 5, "a": [2], "a": "three"}, {"a": null}]')
    recs = records.parse_records(readers.read_json_records(spark, path)).orderBy("record_no")
    assert [r[0] for r in recs.select(F.transform_values("rec", lambda k, v: F.to_json(v))).collect()] == [
        {"a": '"three"', "b": "5"}, {"a": "null"},
    ]


def test_recovery_of_a_damaged_dump(spark, scratch_dir, small_blocks):
    draw = random.Random(5)
    bodies = [json.dumps(o, ensure_ascii=False) for o in odd_objects(draw, 40)] + ['{"a": 1, "a": 2}']
    broken = {3: lambda b: b[:-1], 4: lambda b: b + "}", 9: lambda b: b + "]", 10: lambda b: b + ", " + b, 17: lambda b: "", 20: lambda b: "7"}
    lines = [broken.get(i, lambda b: b)(b) for i, b in enumerate(bodies)]
    lines[17] = '{"cut": "in a str'
    path = write(f"{scratch_dir}/dump.json", "[\n" + ",\n".join(lines) + "\n]")
    found = readers.recover_json_records(spark, path).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, len(bodies) + 1))
    assert [r.body for r in found] == [None if i in broken else b for i, b in enumerate(bodies)]
    data = open(path, "rb").read()
    assert all(data[r.byte_offset :].startswith(line.encode()) for r, line in zip(found, lines))


def test_csv_rows_are_those_of_the_whole_file_reader(spark, scratch_dir, small_blocks):
    draw = random.Random(4)
    fields = ["plain", 'say "hi"', "two\nlines", "a,b", "", "NaN", ' "', "\n\n", "é", "x" * 90, " spaced ", '""', "None", "\\", "-"]

    def line(values):
        return ",".join('"' + v.replace('"', '""') + '"' if draw.random() < 0.5 or set(v) & set('",\n') else v for v in values)

    for i, end in enumerate(["\n", "\r\n"]):
        rows = [["id", "a.b", "note"]] + [[str(n), draw.choice(fields), draw.choice(fields)] for n in range(80)]
        write(f"{scratch_dir}/part-{i}.csv", end.join(map(line, rows)) + end * (1 - i))
    whole = spark.read.options(header=True, multiLine=True, escape='"').csv(scratch_dir)
    expected = [tuple(None if v in readers.MISSING_TOKENS else v for v in r) for r in whole.collect()]
    found = readers.read_catalog_csv(spark, scratch_dir)
    assert found.columns == whole.columns
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 2
