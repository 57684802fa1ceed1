"""Every job against an independent statement of its result, on the given tables.

Jobs with an SQL statement of their result are compared with DuckDB over the same Parquet files;
the others with the row-by-row Python versions in ``brute``.  Each runs on the
sf0.01 tables and on the small ``odd`` tables (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import pytest

from pyspark.sql import functions as F

import brute
from cinesift.plans import catalog, movies, ratings, wiki
from cinesift.settings import store_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df):
    return bag([tuple(r) for r in df.collect()])


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["wiki_records", "movie_catalog", "ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


SQL_JOBS = [
    (catalog.catalog_adult_out_of_domain, catalog.ADULT_OUT_OF_DOMAIN_SQL),
    (catalog.catalog_adult_value_counts, catalog.ADULT_VALUE_COUNTS_SQL),
    (catalog.catalog_video_value_counts, catalog.VIDEO_VALUE_COUNTS_SQL),
    (catalog.catalog_duplicate_ids, catalog.DUPLICATE_IDS_SQL),
    (catalog.catalog_null_profile, catalog.NULL_PROFILE_SQL),
    (ratings.rating_histogram, ratings.HISTOGRAM_SQL),
    (ratings.ratings_null_profile, ratings.NULL_PROFILE_SQL),
    (ratings.ratings_repeated_rows, ratings.REPEATED_ROWS_SQL),
    (ratings.rating_counts_by_movie_value, ratings.COUNTS_BY_MOVIE_VALUE_SQL),
    (ratings.rating_describe, ratings.DESCRIBE_SQL),
    (ratings.ratings_typed, ratings.TYPED_SQL),
    (ratings.ratings_unknown_movies, ratings.UNKNOWN_MOVIES_SQL),
    (ratings.ratings_current, ratings.CURRENT_SQL),
    (wiki.wiki_records_head, wiki.HEAD_SQL),
    (wiki.wiki_records_tail, wiki.TAIL_SQL),
    (wiki.wiki_records_slice, wiki.SLICE_SQL),
    (wiki.wiki_film_filter, wiki.FILM_FILTER_SQL),
    (wiki.wiki_imdb_id_extract, wiki.IMDB_ID_EXTRACT_SQL),
    (wiki.wiki_dedupe_imdb, wiki.DEDUPE_IMDB_SQL),
    (wiki.wiki_stage_row_counts, wiki.STAGE_ROW_COUNTS_SQL),
    (wiki.wiki_key_type_census, wiki.KEY_TYPE_CENSUS_SQL),
    (wiki.wiki_null_profile, wiki.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_expected_sql(spark, data_dir, job, sql):
    assert spark_bag(job(spark, data_dir)) == bag(duck(data_dir, sql))


# --- wiki ----------------------------------------------------------------------

def test_record_fields(spark, data_dir):
    expected = []
    for no, m in brute.dump(data_dir):
        for k, v in m.items():
            kind = {str: "string", list: "list", dict: "object", bool: "boolean", type(None): "null"}.get(type(v), "number")
            expected.append((no, k, kind, json.dumps(v, sort_keys=True)))
    got = [(r.record_no, r.key, r.kind, json.dumps(json.loads(r.value_json), sort_keys=True))
           for r in wiki.wiki_record_fields(spark, data_dir).collect()]
    assert bag(got) == bag(expected)


def test_alt_titles(spark, data_dir):
    expected = []
    for no, m in brute.dump(data_dir):
        if brute.is_film(m):
            alt = {k: m[k] for k in brute.ALT if k in m}
            if alt:
                expected.append((no, alt))
    got = [(r.record_no, {k: json.loads(v) for k, v in r.alt_titles.items()})
           for r in wiki.wiki_alt_titles(spark, data_dir).collect()]
    assert bag(got) == bag(expected)


def test_synonym_merge(spark, data_dir):
    targets = set(brute.FIELD_SOURCES)
    expected = []
    for no, m in brute.dump(data_dir):
        if brute.is_film(m):
            r = brute.fields(m)
            expected += [(no, k, json.dumps(v)) for k, v in r.items() if k in targets]
    got = [(r.record_no, r.field, json.dumps(json.loads(r.value_json)))
           for r in wiki.wiki_synonym_merge(spark, data_dir).collect()]
    assert bag(got) == bag(expected)


def test_sparse_keys(spark, data_dir):
    kept = brute.kept(data_dir)
    n = len(kept)
    keys = {k for _, _, m in kept for k in m} | {"imdb_id"}
    expected = []
    for k in keys:
        if k == "imdb_id":
            nulls = sum(1 for _, i, _ in kept if i is None)
        else:
            nulls = sum(1 for _, _, m in kept if m.get(k) is None)
        expected.append((k, nulls, n, nulls < 0.9 * n))
    assert spark_bag(wiki.wiki_sparse_keys(spark, data_dir)) == bag(expected)


@pytest.mark.parametrize("job,key,fn", [
    (wiki.wiki_box_office_parse, "Box office", brute.money),
    (wiki.wiki_budget_parse, "Budget", lambda t: brute.money(t, citations=True)),
    (wiki.wiki_release_date_parse, "Release date", brute.date),
    (wiki.wiki_running_time_parse, "Running time", brute.duration),
])
def test_field_parse(spark, data_dir, job, key, fn):
    expected = [(no, i, fn(brute.join_text(m[key]))) for no, i, m in brute.kept(data_dir) if m.get(key) is not None]
    assert spark_bag(job(spark, data_dir)) == bag(expected)


@pytest.mark.parametrize("job,key,fn", [
    (wiki.wiki_box_office_unparsed, "Box office", brute.money_unparsed),
    (wiki.wiki_budget_unparsed, "Budget", lambda t: brute.money_unparsed(t, citations=True)),
])
def test_money_unparsed(spark, data_dir, job, key, fn):
    expected = []
    for no, _, m in brute.kept(data_dir):
        t = brute.join_text(m.get(key))
        if t is not None and fn(t) is not None:
            expected.append((no, fn(t)))
    assert spark_bag(job(spark, data_dir)) == bag(expected)


def test_release_date_unparsed(spark, data_dir):
    import re

    pattern = f"{brute.D1}|{brute.D2}|{brute.D3}|{brute.D4}"
    expected = []
    for no, _, m in brute.kept(data_dir):
        t = brute.join_text(m.get("Release date"))
        if t is not None and not re.search(pattern, t):
            expected.append((no, t))
    assert spark_bag(wiki.wiki_release_date_unparsed(spark, data_dir)) == bag(expected)


def test_running_time_texts(spark, data_dir):
    import re

    texts = [(no, brute.join_text(m.get("Running time"))) for no, _, m in brute.kept(data_dir)]
    texts = [(no, t) for no, t in texts if t is not None]
    loose = [(no, t) for no, t in texts if re.search(r"^[0-9]*\s*m", t, re.I)]
    strict = [t for _, t in texts if re.search(r"^[0-9]*\s*minutes$", t, re.I)]
    unparsed = [(no, t) for no, t in texts if not re.search(r"^[0-9]*\s*m", t, re.I)]
    cov = wiki.wiki_running_time_coverage(spark, data_dir).first()
    assert (cov.texts, cov.strict, cov.loose) == (len(texts), len(strict), len(loose))
    assert spark_bag(wiki.wiki_running_time_unparsed(spark, data_dir)) == bag(unparsed)


def test_language_counts(spark, data_dir):
    c = Counter()
    for _, _, m in brute.kept(data_dir):
        v = m.get("Language")
        c[None if v is None else json.dumps(v)] += 1
    got = [(None if r.value_json is None else json.dumps(json.loads(r.value_json)), r.records)
           for r in wiki.wiki_language_value_counts(spark, data_dir).collect()]
    assert bag(got) == bag(list(c.items()))


def test_non_string_values(spark, data_dir):
    expected = []
    for no, m in brute.dump(data_dir):
        if not brute.is_film(m):
            continue
        r = brute.fields(m)
        for k in ["Box office", "Budget", "Release date", "Running time"]:
            v = r.get(k)
            if k in r and v is not None and not isinstance(v, str):
                kind = {list: "list", dict: "object", bool: "boolean"}.get(type(v), "number")
                expected.append((no, k, kind, json.dumps(v)))
    got = [(r.record_no, r.field, r.kind, json.dumps(json.loads(r.value_json)))
           for r in wiki.wiki_non_string_values(spark, data_dir).collect()]
    assert bag(got) == bag(expected)


def test_movies_clean(spark, data_dir):
    expected = [tuple(r[c] for c in wiki.CLEAN_COLUMNS) for r in brute.clean_wiki(data_dir)]
    assert spark_bag(wiki.wiki_movies_clean(spark, data_dir)) == bag(expected)


def test_records_wide(spark, data_dir):
    wide = wiki.wiki_records_wide(spark, data_dir)
    recs = dict(brute.dump(data_dir))
    keys = []
    for _, m in sorted(recs.items()):
        keys += [k for k in m if k not in keys]
    assert [c.split("#")[0] for c in wide.columns[1:]] == keys
    cells = [F.to_json(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(wide.columns[1:])]
    got = {r[0]: [v and json.loads(v) for v in r[1:]] for r in wide.select("record_no", *cells).collect()}
    assert got == {no: [m.get(k) for k in keys] for no, m in recs.items()}


# --- catalog -------------------------------------------------------------------

def test_catalog_clean_and_quarantine(spark, data_dir):
    clean, quarantine = brute.clean_catalog(data_dir)
    expected = [tuple(r[c] for c in catalog.CLEAN_COLUMNS) for r in clean]
    got = catalog.catalog_clean(spark, data_dir)
    assert got.columns == catalog.CLEAN_COLUMNS
    assert spark_bag(got) == bag(expected)
    assert spark_bag(catalog.catalog_cast_quarantine(spark, data_dir)) == bag(quarantine)


def test_catalog_missing_titles(spark, data_dir):
    clean, _ = brute.clean_catalog(data_dir)
    expected = [(r["id"], r["imdb_id"]) for r in clean if r["title"] in (None, "")]
    assert spark_bag(catalog.catalog_missing_titles(spark, data_dir)) == bag(expected)


def test_catalog_null_profile(spark, data_dir):
    rows = brute.catalog_rows(data_dir)
    cols = list(rows[0].keys())
    expected = [(c, sum(r[c] is None for r in rows), sum(r[c] is not None for r in rows)) for c in cols]
    assert spark_bag(catalog.catalog_null_profile(spark, data_dir)) == bag(expected)


def test_catalog_duplicate_ids(spark, data_dir):
    rows = brute.catalog_rows(data_dir)
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(tuple(r.values()))
    expected = [(i, len(v), len(set(v))) for i, v in by_id.items() if len(v) >= 2]
    assert spark_bag(catalog.catalog_duplicate_ids(spark, data_dir)) == bag(expected)


# --- ratings -------------------------------------------------------------------

def rating_values(data_dir):
    r = brute.load(data_dir, "ratings")
    return sorted(float(v) for v in r.rating.dropna())


def test_rating_histogram(spark, data_dir):
    vals = rating_values(data_dir)
    lo, hi = vals[0], vals[-1]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 10
    edges = [lo + i * w for i in range(11)]
    counts = [0] * 10
    for v in vals:
        b = next((i for i in range(10) if edges[i] <= v < edges[i + 1]), 9)
        counts[b] += 1
    expected = [(i + 1, edges[i], edges[i + 1], counts[i]) for i in range(10)]
    assert spark_bag(ratings.rating_histogram(spark, data_dir)) == bag(expected)


def test_rating_quantiles_rank_error(spark, data_dir):
    vals = rating_values(data_dir)
    n = len(vals)
    q = ratings.rating_quantiles_approx(spark, data_dir).first()
    for p, v in [(0.25, q.q25), (0.5, q.q50), (0.75, q.q75)]:
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n
    assert q.q25 <= q.q50 <= q.q75


def test_late_arrivals(spark, data_dir):
    r = brute.load(data_dir, "ratings")
    newest, expected = {}, []
    for pos, (u, m, rt, ts) in enumerate(zip(r.userId, r.movieId, r.rating, r.timestamp)):
        if pd_isna(ts):
            continue
        ts = int(ts)
        if u in newest and ts < newest[u]:
            expected.append((pos, int(u), ts, newest[u]))
        newest[u] = max(newest.get(u, ts), ts)
    got = [(x.arrival_no, x.userId, x.timestamp, x.newest_before)
           for x in ratings.ratings_late_arrivals(spark, data_dir).collect()]
    assert bag(got) == bag(expected)


def pd_isna(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def ratings_bag(data_dir):
    r = brute.load(data_dir, "ratings")
    return bag([tuple(brute.none_if_nan(x) for x in row) for row in r[["userId", "movieId", "rating", "timestamp"]]
                .astype(object).itertuples(index=False)])


def test_stream_load_exactly_once(spark, data_dir):
    first = ratings.ratings_stream_load(spark, data_dir)
    assert spark_bag(first) == ratings_bag(data_dir)
    again = ratings.ratings_stream_load(spark, data_dir)
    assert again.count() == first.count()


def test_stream_counts_equal_batch_counts(spark, data_dir):
    expected = spark_bag(ratings.rating_counts_by_movie_value(spark, data_dir))
    assert spark_bag(ratings.ratings_stream_counts(spark, data_dir)) == expected
    assert spark_bag(ratings.ratings_stream_counts(spark, data_dir)) == expected


# --- join and movies -------------------------------------------------------------

def pair_rows(data_dir):
    return brute.pairs(data_dir)


def test_sources_join(spark, data_dir):
    expected = [(w["imdb_id"], w["record_no"], c["id"], w["title"], c["title"], w["running_time"], c["runtime"],
                 w["budget"], c["budget"], w["box_office"], c["revenue"], w["release_date"], c["release_date"])
                for w, c in pair_rows(data_dir)]
    assert spark_bag(movies.sources_join(spark, data_dir)) == bag(expected)


def test_pair_views(spark, data_dir):
    p = pair_rows(data_dir)
    title = [(w["record_no"], c["id"], w["title"], c["title"]) for w, c in p
             if not (w["title"] is not None and c["title"] is not None and w["title"] == c["title"])]
    assert spark_bag(movies.title_mismatches(spark, data_dir)) == bag(title)
    false = [(w["record_no"], c["id"], w["imdb_id"], w["release_date"], c["release_date"]) for w, c in p
             if brute.false_match(w, c)]
    assert spark_bag(movies.false_match_rows(spark, data_dir)) == bag(false)

    def z(v):
        return 0.0 if v is None else float(v)

    for job, xs, ys in [(movies.compare_runtime_pairs, "running_time", "runtime"),
                        (movies.compare_budget_pairs, "budget", "budget"),
                        (movies.compare_revenue_pairs, "box_office", "revenue")]:
        c = Counter((z(w[xs]), z(k[ys])) for w, k in p)
        assert spark_bag(job(spark, data_dir)) == bag([(x, y, n) for (x, y), n in c.items()])
    dates = Counter((w["release_date"], c["release_date"]) for w, c in p
                    if w["release_date"] is not None and c["release_date"] is not None)
    assert spark_bag(movies.compare_release_dates(spark, data_dir)) == bag([(a, b, n) for (a, b), n in dates.items()])
    langs = Counter(c["original_language"] for _, c in p)
    assert spark_bag(movies.movies_original_language_counts(spark, data_dir)) == bag(list(langs.items()))
    missing = []
    for w, c in p:
        a, b = w["release_date"] is None, c["release_date"] is None
        if a or b:
            missing.append((w["record_no"], c["id"], w["imdb_id"], "both" if a and b else "wiki" if a else "catalog"))
    assert spark_bag(movies.movies_missing_release_dates(spark, data_dir)) == bag(missing)


def test_movies_build_and_constant_columns(spark, data_dir):
    expected = brute.movies(data_dir)
    got = movies.movies_build(spark, data_dir)
    assert got.columns == movies.MOVIE_COLUMNS
    assert spark_bag(got) == bag([tuple(r[c] for c in movies.MOVIE_COLUMNS) for r in expected])
    constant = []
    for c in movies.MOVIE_COLUMNS:
        values = {json.dumps(norm(r[c])) for r in expected}
        if expected and len(values) == 1:
            constant.append((c,))
    assert spark_bag(movies.movies_constant_columns(spark, data_dir)) == bag(constant)


def test_bulk_load_adds_every_row(spark, data_dir):
    path = store_path(spark, data_dir, "ratings")
    log = spark.read.parquet(f"{data_dir}/ratings.parquet")
    report = ratings.ratings_bulk_load(spark, data_dir).collect()
    before = spark_bag(spark.read.parquet(path))
    assert [(r.batch_no, r.rows_in_batch, r.rows_total) for r in report] == [(1, log.count(), log.count())]
    ratings.ratings_bulk_load(spark, data_dir)
    assert spark_bag(spark.read.parquet(path)) - before == spark_bag(log)


def test_rating_counts_of_movies(spark, data_dir):
    log = brute.load(data_dir, "ratings").dropna(subset=["movieId", "rating"])
    counts = Counter(zip(log.movieId.astype(int), log.rating))
    values = sorted(set(log.rating))
    found = movies.movies_with_ratings(spark, data_dir)
    assert found.columns[31:] == [f"rating_{v}" for v in values]
    for row in found.collect():
        assert [row[f"rating_{v}"] for v in values] == [counts[row.kaggle_id, v] for v in values]


def test_stage_key_counts(spark, data_dir):
    recs = brute.dump(data_dir)
    films = [m for _, m in recs if brute.is_film(m)]
    normalized = [brute.normalized(m) for m in films]
    kept = brute.kept(data_dir)
    keyed = {k for _, _, m in kept for k in m} | {"imdb_id"}
    n = len(kept)

    def nulls(k):
        if k == "imdb_id":
            return sum(1 for _, i, _ in kept if i is None)
        return sum(1 for _, _, m in kept if m.get(k) is None)

    expected = [
        ("raw", len({k for _, m in recs for k in m})),
        ("films", len({k for m in films for k in m})),
        ("normalized", len({k for m in normalized for k in m})),
        ("keyed", len(keyed)),
        ("kept", sum(1 for k in keyed if nulls(k) < 0.9 * n)),
    ]
    assert spark_bag(wiki.wiki_stage_key_counts(spark, data_dir)) == bag(expected)


def test_movies_video_counts(spark, data_dir):
    c = Counter(k["video"] for w, k in brute.pairs(data_dir) if not brute.false_match(w, k))
    assert spark_bag(movies.movies_video_value_counts(spark, data_dir)) == bag(list(c.items()))
