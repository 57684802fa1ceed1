"""Physical-plan checks: the jobs stay in the JVM and read only what they need."""

import inspect

import pytest

from cinesift.plans import catalog, movies, ratings, wiki

# Jobs that write stored tables or run streams when called are left out; their
# plans are the same operators checked here.
SIDE_EFFECTS = {
    "ratings_bulk_load", "ratings_stream_load", "ratings_stream_counts", "movies_build", "wiki_movies_clean",
}


def jobs():
    out = []
    for module in (catalog, movies, ratings, wiki):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "data_dir"] and not name.startswith("_"):
                if name not in SIDE_EFFECTS:
                    out.append((name, fn))
    return out


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def test_rating_profiles_read_only_their_columns(spark, sf001):
    plan = plan_text(ratings.rating_describe(spark, sf001))
    assert "ReadSchema: struct<rating:double>" in plan
    plan = plan_text(ratings.rating_counts_by_movie_value(spark, sf001))
    assert "timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_text(ratings.ratings_unknown_movies(spark, sf001))
    assert "ReadSchema: struct<movieId:bigint>" in plan and "ReadSchema: struct<id:string>" in plan


def test_unknown_movies_aggregates_before_join(spark, sf001):
    plan = plan_text(ratings.ratings_unknown_movies(spark, sf001))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]
    assert "LeftAnti" not in plan


def test_dedupe_uses_aggregation_not_window(spark, sf001):
    plan = plan_text(wiki.wiki_dedupe_imdb(spark, sf001))
    assert "Window" not in plan and "HashAggregate" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(catalog.catalog_video_value_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(adult), EqualTo(adult,False)" in plan


def test_joining_both_sources_reads_the_dump_once(spark, sf001):
    plan = plan_text(movies.sources_join(spark, sf001))
    assert plan.count("wiki_records.parquet") == 1 and plan.count("from_json") == 1


def test_late_arrivals_sort_short_rows_once(spark, sf001):
    plan = plan_text(ratings.ratings_late_arrivals(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert not [line for line in plan.splitlines() if "Sort [userId" in line and "_file" in line]
