"""The whole movie pipeline from original-format files, and the stored-table writers.

The inputs are small invented files: a JSON array of infobox records, a
catalog CSV export and a ratings CSV, worked through by hand.
"""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinesift.plans import catalog, movies, ratings, wiki
from cinesift.sources import readers
from cinesift.sources.sinks import Target, append_in_batches, read_stored, write_replace
from cinesift.streaming import ratings as stream

CATALOG_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id", "original_language",
    "original_title", "overview", "popularity", "poster_path", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "status", "tagline", "title", "video",
    "vote_average", "vote_count",
]


def film(no: int, **fields):
    rec = {"Directed by": f"Director {no}", "imdb_link": f"https://imdb.example.com/title/tt000000{no}/"}
    rec.update(fields)
    return rec


def write_inputs(root: str):
    first = film(
        1, url="https://wiki.example.org/One", title="One", Language="English",
        **{"Production company(s)": "Studio", "Country": "United States", "Distributed by": "Dist",
           "Producer": ["P1", "P2"], "Starring": ["S1", "S2"], "Cinematography": "C", "Edited by": "E",
           "Written by": "W", "Music by": "M", "Based on": ["Novel", "by Author"],
           "Budget": "$10–12 million", "Box office": ["$30 million", "(US)"],
           "Release date": "July 11, 1990", "Running time": "1h 48m"},
    )
    records = [
        first,
        film(1, **{"Budget": "$99 million", "Release date": "1990"}),
        film(2, **{"Box office": "$1,234,567", "Running time": "95 min"}),
        film(3, **{"Release date": "March 15, 2006"}),
        film(4, **{"No. of episodes": "12"}),
        film(5, **{"Release date": "1999"}),
    ]
    os.makedirs(f"{root}/wiki")
    with open(f"{root}/wiki/part-0.json", "w") as f:
        json.dump(records[:3], f)
    with open(f"{root}/wiki/part-1.json", "w") as f:
        json.dump(records[3:], f)

    base = {c: None for c in CATALOG_COLUMNS}
    lines = [
        dict(base, id="1", imdb_id="tt0000001", adult="False", budget="0", revenue="0", runtime="0",
             release_date="1990-07-11", popularity="1.5", title="One", video="False", original_language="en"),
        dict(base, id="2", imdb_id="tt0000002", adult="False", budget="0", revenue="500",
             release_date="1950-01-01", popularity="2e-05", title="Two, the \"sequel\"", video="True",
             overview="line one\nline two"),
        dict(base, id="3", imdb_id="tt0000003", adult="False", budget="1", revenue="1", runtime="1",
             release_date="1953-08-28", popularity="1", title="Three"),
        dict(base, id="4", imdb_id="tt0000004", adult="False", budget="1", revenue="1", runtime="1",
             release_date="2000-01-01", popularity="1", title="Four"),
        dict(base, id="5", imdb_id="tt0000005", adult="True", budget="1", revenue="1", runtime="1",
             release_date="1999-01-01", popularity="1", title="Five"),
        # A malformed line, made up for the test: fields slid over into the wrong columns.
        dict(base, id="junk", adult="junk", budget="junk"),
    ]
    os.makedirs(f"{root}/catalog")
    pd.DataFrame(lines, columns=CATALOG_COLUMNS).to_csv(f"{root}/catalog/movies.csv", index=False)

    os.makedirs(f"{root}/ratings")
    pd.DataFrame(
        [(1, 1, 4.0, 1000), (2, 1, 4.0, 1001), (3, 1, 0.5, 1002), (1, 9, 5.0, 1003)],
        columns=["userId", "movieId", "rating", "timestamp"],
    ).to_csv(f"{root}/ratings/ratings.csv", index=False)


def test_golden_pipeline(spark, scratch_dir):
    write_inputs(scratch_dir)
    raw_wiki = readers.read_json_records(spark, f"{scratch_dir}/wiki")
    assert [r.record_no for r in raw_wiki.orderBy("record_no").collect()] == [1, 2, 3, 4, 5, 6]

    raw_catalog = readers.read_catalog_csv(spark, f"{scratch_dir}/catalog")
    assert raw_catalog.count() == 6
    two = raw_catalog.filter(F.col("id") == "2").first()
    assert two.title == 'Two, the "sequel"' and two.overview == "line one\nline two" and two.runtime is None

    ratings = readers.read_ratings_csv(spark, f"{scratch_dir}/ratings")

    clean = wiki.clean_wiki(raw_wiki)
    assert clean.count() == 4
    first = clean.filter(F.col("record_no") == 1).first()
    assert (first.budget, first.box_office, first.running_time) == (12_000_000.0, 30_000_000.0, 108.0)
    assert first.producers == ["P1", "P2"] and first.writers == ["W"] and first.composers == ["M"]
    stored_keys = set(first.rec)
    assert {"Writer(s)", "Producer(s)", "Composer(s)", "Distributor", "Editor(s)"} <= stored_keys
    assert not stored_keys & {"Written by", "Producer", "Music by", "Distributed by", "Edited by", "Directed by"}

    cat, quarantine = catalog.clean_catalog(raw_catalog)
    assert quarantine.count() == 0
    built = movies.build_movies(movies.joined_sources(clean, cat))
    assert built.columns == movies.MOVIE_COLUMNS
    final = movies.with_rating_counts(built, ratings)
    got = {
        r.kaggle_id: (r.runtime, r.budget, r.revenue, r["rating_0.5"], r["rating_4.0"], r["rating_5.0"])
        for r in final.collect()
    }
    assert got == {1: (108.0, 12_000_000.0, 30_000_000.0, 1, 2, 0), 2: (None, None, 500.0, 0, 0, 0)}
    one = final.filter(F.col("kaggle_id") == 1).first()
    assert one.country == ["United States"] and one.based_on == ["Novel", "by Author"]
    assert one.wikipedia_url == "https://wiki.example.org/One" and one.title == "One"


def test_pruned_required_key_fails(spark, scratch_dir):
    records = [{"Director": "D", "imdb_link": f"/title/tt{i:07d}/", "title": f"T{i}"} for i in range(1, 11)]
    records[0]["url"] = "only one"
    path = f"{scratch_dir}/wiki.json"
    with open(path, "w") as f:
        json.dump(records, f)
    raw = readers.read_json_records(spark, path)
    try:
        wiki.clean_wiki(raw, required=["url"]).count()
    except ValueError as e:
        assert "url" in str(e)
    else:
        raise AssertionError("a required key that is 90% null must fail the job")


def test_write_replace_and_batched_append(spark, scratch_dir):
    src = f"{scratch_dir}/a source"
    rows = [(u, u % 4, float(u % 10) / 2, 1000 + u) for u in range(30)]
    spark.createDataFrame(rows[:13], readers.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame(rows[13:], readers.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    target = Target.files(f"{scratch_dir}/stored")
    progress = f"{scratch_dir}/progress"
    source = spark.read.parquet(f"{src}/*/*.parquet")
    report = append_in_batches(source, target, progress, batch_rows=7, at_once=2)
    report = report.orderBy("batch_no").collect()
    assert [(r.batch_no, r.rows_in_batch, r.rows_total) for r in report] == [
        (1, 7, 7), (2, 7, 14), (3, 7, 21), (4, 7, 28), (5, 2, 30)
    ]
    assert all(a.elapsed_seconds <= b.elapsed_seconds for a, b in zip(report, report[1:]))
    stored = read_stored(spark, target)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(rows)
    second = append_in_batches(source, target, progress, batch_rows=7)
    assert second.count() == 5
    assert read_stored(spark, target).count() == 60

    replaced = Target.files(f"{scratch_dir}/replaced")
    assert write_replace(stored.limit(5), replaced) == 5
    assert write_replace(stored.limit(3), replaced) == 3
    assert read_stored(spark, replaced).count() == 3
    with pytest.raises(Exception, match="made to fail"):
        write_replace(stored.select(F.raise_error(F.lit("made to fail")).alias("x")), replaced)
    assert read_stored(spark, replaced).count() == 3


def test_stream_restarts_store_each_row_once(spark, scratch_dir):
    src = f"{scratch_dir}/incoming"
    schema = readers.RATINGS_SCHEMA
    batch1 = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 11, None, 101)]
    batch2 = [(3, 10, 4.0, 102), (4, None, 3.0, 103)]
    spark.createDataFrame(batch1, schema).coalesce(1).write.parquet(f"{src}/1")
    spark.createDataFrame(batch2[:1], schema).coalesce(1).write.parquet(f"{src}/2")
    stored, counts = f"{scratch_dir}/stored", f"{scratch_dir}/counts"

    def run_once():
        s = stream.read_rating_stream(spark, f"{src}/*")
        stream.stream_load(s, stored, f"{scratch_dir}/ck-load")
        s = stream.read_rating_stream(spark, f"{src}/*")
        stream.stream_counts(s, ["movieId", "rating"], counts, f"{scratch_dir}/ck-counts")

    run_once()
    assert spark.read.parquet(stored).count() == 4
    spark.createDataFrame(batch2[1:], schema).coalesce(1).write.parquet(f"{src}/3")
    run_once()
    run_once()
    def order(r):
        return tuple((x is None, x or 0) for x in r)

    got = sorted((tuple(r) for r in spark.read.schema(schema).parquet(stored).collect()), key=order)
    assert got == sorted(batch1 + batch2, key=order)
    latest = {(r.movieId, r.rating): r.n for r in stream.latest_counts(spark, counts, ["movieId", "rating"]).collect()}
    assert latest == {(10, 4.0): 3}


def test_json_lines_positions(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/lines")
    expected = []
    n = 0
    for f in range(3):
        with open(f"{scratch_dir}/lines/part-{f}.jsonl", "w") as out:
            for i in range(40 + f):
                n += 1
                body = json.dumps({"n": n, "pad": "x" * (i % 7)})
                out.write(body + "\n")
                if i % 10 == 0:
                    out.write("\n")
                expected.append((n, body))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = readers.read_json_lines(spark, f"{scratch_dir}/lines")
        assert sorted(tuple(r) for r in got.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_command_line_runs_a_job(spark, sf001, scratch_dir):
    from cinesift.__main__ import main

    main(["catalog_adult_value_counts", sf001, "--show", "0", "--out", f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").count() > 0


def test_late_arrivals_across_files(spark, scratch_dir):
    from cinesift.plans import ratings as ratings_plan

    folder = f"{scratch_dir}/ratings.parquet"
    first = [(1, 10, 4.0, 100), (1, 11, 4.0, 300), (2, 10, 3.0, 50)]
    second = [(1, 12, 2.0, 200), (2, 13, 1.0, 40), (3, 10, 5.0, 10), (1, 14, None, None)]
    spark.createDataFrame(first, readers.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part=a")
    spark.createDataFrame(second, readers.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part=b")
    got = sorted(
        (r.arrival_no, r.userId, r.timestamp, r.newest_before, r.seconds_late)
        for r in ratings_plan.ratings_late_arrivals(spark, scratch_dir).collect()
    )
    assert got == [(3, 1, 200, 300, 100), (4, 2, 40, 50, 10)]


def test_stream_append_to_files(spark, scratch_dir):
    src = f"{scratch_dir}/incoming"
    rows = [(1, 10, 4.0, 100), (2, 11, 3.5, 101)]
    spark.createDataFrame(rows, readers.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{src}/1")
    target = Target.files(f"{scratch_dir}/stored")
    for _ in range(2):
        stream.stream_append(stream.read_rating_stream(spark, f"{src}/*"), target, f"{scratch_dir}/ck")
    assert sorted(tuple(r) for r in read_stored(spark, target).collect()) == rows


def test_load_metrics(spark, scratch_dir):
    from cinesift.sources.sinks import load_metrics

    target = Target.files(f"{scratch_dir}/loaded")
    df = spark.range(12).selectExpr("id AS userId")
    first = load_metrics(df, target).first()
    assert first.rows_loaded == 12 and first.elapsed_seconds >= 0
    assert load_metrics(df, target, mode="replace").first().rows_loaded == 12
    assert read_stored(spark, target).count() == 12


def test_stream_counts_of_an_empty_log(spark, scratch_dir):
    src, counts = f"{scratch_dir}/incoming", f"{scratch_dir}/counts"
    spark.createDataFrame([], readers.RATINGS_SCHEMA).write.parquet(f"{src}/1")
    stream.stream_counts(stream.read_rating_stream(spark, f"{src}/*"), ["movieId", "rating"], counts, f"{scratch_dir}/ck")
    assert stream.latest_counts(spark, counts, ["movieId", "rating"]).collect() == []


def test_list_texts(spark):
    texts = ["""[{'name': "Zoyl's Films", 'id': 7}, {'id': None}]""", r"""[{'id': 1, 'name': 'a \'b\' \\ "c" \xe9 None, x: None}'}]""", "[]",
             "", "{'id': 1}", "[1]", "[{'id': 1}", "[{'id': 1} x]", "open('x')", None]
    clean = spark.createDataFrame([(i, t, "[]", None, None) for i, t in enumerate(texts)],
                                  "id long, genres string, production_companies string, production_countries string, spoken_languages string")
    found, unread = catalog.list_entries(clean)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (0, "genres", "7", "Zoyl's Films"), (0, "genres", None, None), (1, "genres", "1", "a 'b' \\ \"c\" é None, x: None}"),
    ]
    assert sorted(r["kaggle_id"] for r in unread.collect()) == [3, 4, 5, 6, 7, 8]


def test_genre_ratings_count_current_ratings_once(spark):
    log = [(1, 10, 4.0, 0), (1, 10, 5.0, 86400 * 366), (1, 10, 5.0, 86400 * 366), (2, 10, 1.0, None), (2, 10, 3.0, 86400 * 370),
           (3, 10, 2.0, None), (3, 11, None, 5), (3, None, 2.0, 5), (4, 11, 2.0, -1)]
    current = ratings.current_ratings(spark.createDataFrame(log, readers.RATINGS_SCHEMA))
    assert sorted(tuple(r) for r in current.where("timestamp is not null").collect()) == [
        (1, 10, 5.0, 86400 * 366), (2, 10, 3.0, 86400 * 370), (4, 11, 2.0, -1),
    ]
    entries = [(10, "genres", "1", "Drama"), (10, "genres", "2", "Drama"), (11, "genres", "3", None), (11, "genres", "1", "Drama"),
               (10, "spoken_languages", "en", "English")]
    found = movies.genre_ratings(spark.createDataFrame(entries, "kaggle_id long, field string, code string, name string"), current)
    assert sorted(tuple(r) for r in found.collect()) == [("Drama", 1969, 1, 1, 2.0), ("Drama", 1971, 1, 2, 4.0)]


def test_converted_logs_are_cut_for_batches(spark, scratch_dir, monkeypatch):
    from cinesift.plans import ratings as ratings_plan

    log = spark.range(25).selectExpr("id userId", "id movieId", "4.0D rating", "id timestamp")
    log.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/ratings.csv")
    monkeypatch.setattr(ratings_plan, "BATCH_ROWS", 10)
    spark.conf.set(readers.FORMAT_CONF, "original")
    try:
        found = ratings_plan.loadable(spark, scratch_dir).selectExpr("_metadata.file_path file", "userId").collect()
    finally:
        spark.conf.unset(readers.FORMAT_CONF)
    files = sorted({r.file for r in found})
    assert [sorted(r.userId for r in found if r.file == f) for f in files] == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
