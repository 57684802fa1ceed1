"""Table operators: null logic, reconciliation, profiles, pivot and row views."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinesift.functions.literals import read_mappings
from cinesift.operators import cleaning, profiling, reconcile, reshape, rows


def test_out_of_domain_counts_null_as_outside(spark):
    # "junk" and "false" are made-up malformed flag values.
    df = spark.createDataFrame([("True",), ("junk",), (None,), ("False",), ("false",)], "a string")
    got = [r.a for r in cleaning.find_out_of_domain(df, "a", ["True", "False"]).collect()]
    assert sorted(got, key=str) == sorted(["junk", None, "false"], key=str)


def test_mismatches_two_valued(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", None), (None, None)], "x string, y string")
    got = [(r.x, r.y) for r in reconcile.find_mismatches(df, "x", "y").collect()]
    assert got == [("a", "b"), ("a", None), (None, None)]


def test_drop_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "k int, v int")
    got = [r.k for r in cleaning.drop_where(df, F.col("v") > 2).collect()]
    assert got == [2, 3]


def test_join_matches_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([(None, "l1", 1), ("a", "l2", 2)], "k string, title string, x int")
    right = spark.createDataFrame([(None, "r1"), ("a", "r2"), ("a", "r3")], "k string, title string")
    out = reconcile.join_sources(left, right, "k", ("_wiki", "_kaggle"))
    assert out.columns == ["k", "title_wiki", "x", "title_kaggle"]
    got = sorted((r.k or "", r.title_wiki, r.title_kaggle) for r in out.collect())
    assert got == [("", "l1", "r1"), ("a", "l2", "r2"), ("a", "l2", "r3")]


def test_fill_zero_from(spark):
    df = spark.createDataFrame([(0.0, 5.0), (7.0, 5.0), (None, 5.0), (0.0, None)], "p double, f double")
    got = [r.p for r in reconcile.fill_zero_from(df, "p", "f").collect()]
    assert got == [5.0, 7.0, None, None]


def test_constant_columns(spark):
    df = spark.createDataFrame([("x", None, "x", [1, 2]), ("x", None, None, [1, 2])],
                               "a string, b string, c string, d array<int>")
    assert sorted(r[0] for r in profiling.constant_columns(df).collect()) == ["a", "b", "d"]
    assert profiling.constant_columns(df.limit(0)).count() == 0


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = profiling.describe_column(df, "v").first()
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    single = profiling.describe_column(df.limit(1), "v").first()
    assert single["count"] == 1 and single["std"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "v double")
    h = {r.bin: r for r in profiling.histogram(df, "v", 10).collect()}
    assert [h[i].rows for i in range(1, 11)] == [1] * 9 + [2]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    hs = profiling.histogram(same, "v", 10).collect()
    assert sum(r.rows for r in hs) == 2 and hs[0].lower == 2.5 and hs[-1].upper == pytest.approx(3.5)
    assert profiling.histogram(same.limit(0), "v", 10).count() == 0


def test_pivot_counts_match_grouped_counts(spark):
    data = [(1, 4.0, 10), (1, 4.0, 11), (1, 0.5, 12), (9, 5.0, 13), (None, 4.0, 14), (2, None, 15)]
    df = spark.createDataFrame(data, "movieId bigint, rating double, userId bigint")
    p = reshape.pivot_counts(df, "movieId", "rating", "userId", prefix="rating_")
    assert p.columns == ["movieId", "rating_0.5", "rating_4.0", "rating_5.0"]
    got = {r.movieId: tuple(r[1:]) for r in p.collect()}
    assert got == {1: (1, 2, 0), 9: (0, 0, 1)}


def test_pivot_plans_one_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("m"), (F.col("id") % 3).cast("double").alias("r"),
                                 F.col("id").alias("u"))
    p = reshape.pivot_counts(df, "m", "r", "u", values=[0.0, 1.0, 2.0])
    plan = p._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from([0.5, 1.0, 3.5, 5.0])), min_size=0, max_size=40))
def test_pivot_cells_sum_to_input(spark, pairs):
    df = spark.createDataFrame([(m, r, i) for i, (m, r) in enumerate(pairs)], "movieId bigint, rating double, userId bigint")
    p = reshape.pivot_counts(df, "movieId", "rating", "userId", values=[0.5, 1.0, 3.5, 5.0])
    total = sum(sum(r[1:]) for r in p.collect())
    assert total == len(pairs)


def test_repeated_rows_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3), (2, 4)], "a int, b int")
    got = [(r.a, r.b, r.copies) for r in rows.repeated_rows(df).collect()]
    assert got == [(1, None, 2)]


def test_head_tail_slice(spark):
    df = spark.range(20).select(F.col("id").alias("n")).repartition(4)
    assert [r.n for r in rows.head_rows(df, "n", 3).collect()] == [0, 1, 2]
    assert [r.n for r in rows.tail_rows(df, "n", 3).collect()] == [17, 18, 19]
    assert [r.n for r in rows.slice_rows(df, "n", 5, 8).collect()] == [5, 6, 7]
    assert rows.slice_rows(df, "n", 30, 35).count() == 0


def brute_late(data):
    newest, out = {}, []
    for pos, (user, ts) in enumerate(data):
        if ts is None:
            continue
        if user in newest and ts < newest[user]:
            out.append((pos, newest[user]))
        newest[user] = max(newest.get(user, ts), ts)
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 30))), max_size=60),
       st.integers(1, 7))
def test_late_arrivals_matches_brute_force(spark, data, block):
    df = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(data)], "pos bigint, user bigint, ts bigint")
    blocks = [F.floor(F.col("pos") / block)]
    got = sorted((r.pos, r.newest_before) for r in rows.late_arrivals(df, "user", "ts", ["pos"], blocks).collect())
    assert got == brute_late(data)


def test_null_profile_orders(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b string")
    p = profiling.null_profile(df)
    assert p.columns == ["column_name", "null_count", "non_null_count"]
    assert {r.column_name: (r.null_count, r.non_null_count) for r in p.collect()} == {"a": (1, 1), "b": (2, 0)}
    q = profiling.null_profile(df, null_first=False)
    assert q.columns == ["column_name", "non_null_count", "null_count"]


def test_prune_sparse_columns(spark):
    data = [(i, "x" if i < 2 else None, "y" if i < 1 else None) for i in range(10)]
    df = spark.createDataFrame(data, "a int, b string, c string")
    assert cleaning.prune_sparse_columns(df).columns == ["a", "b"]
    with pytest.raises(ValueError):
        cleaning.prune_sparse_columns(df, required=["c"])


def test_row_counts_and_schema(spark):
    df = spark.range(10)
    out = {r.stage: r.records for r in profiling.row_counts({"all": df, "even": df.filter("id % 2 = 0")}).collect()}
    assert out == {"all": 10, "even": 5}
    assert [tuple(r) for r in profiling.schema_profile(df).collect()] == [("id", "bigint")]


def test_describe_many_values_matches(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = profiling.describe_column(df, "v", many_values=True).first()
    assert (r["count"], r.q25, r.q50, r.q75) == (4, 1.75, 2.5, 4.75)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
       st.integers(1, 5))
def test_exact_quantiles_match_sorting(spark, values, parts):
    import numpy as np

    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = profiling.exact_quantiles(df, "v", probs, partitions=parts)
    want = [float(np.percentile(values, p * 100, method="linear")) for p in probs]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_lists_with_other_keys_and_constants_are_read(spark):
    texts = ["[{'id': 1, 'adult': False, 'name': 'True None'}]", "[{'name': \"It's False\", 'x': True, 'id': None}]", "[{'id': Nope}]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(read_mappings(F.col("t"), ["id", "name"]).alias("v")).collect()
    assert [[(e.id, e.name) for e in r.v] if r.v else None for r in rows] == [[("1", "True None")], [(None, "It's False")], None]
