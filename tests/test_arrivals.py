"""Late and repeated arrivals against SQL over the whole log, however the stream is cut."""

from collections import Counter

import duckdb
import pytest

from cinesift.plans import ratings
from cinesift.streaming import arrivals


def expected(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rating_arrivals AS SELECT * FROM read_parquet('{path}')")
    return Counter(con.execute(ratings.ARRIVALS_CHECKED_SQL).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_the_given_arrivals_in_one_run(spark, data_root, folder):
    found = Counter(map(tuple, ratings.rating_arrivals_checked(spark, f"{data_root}/{folder}").collect()))
    assert found == expected(f"{data_root}/{folder}/rating_arrivals.parquet")
    assert {kind for *_, kind, _, _ in found} == {"late", "repeated"}


def test_arrivals_over_several_runs(spark, data_root, scratch_dir):
    log = spark.read.parquet(f"{data_root}/odd/rating_arrivals.parquet")
    incoming = f"{scratch_dir}/incoming"
    spark.createDataFrame([], arrivals.SCHEMA).write.parquet(f"{incoming}/start")
    assert arrivals.follow(spark, f"{incoming}/*", f"{scratch_dir}/store", rewrite_every=2).count() == 0
    edges = [0, 9_000, 9_001, 10**9]
    for low, high in zip(edges, edges[1:]):
        log.where(f"arrival_no > {low} AND arrival_no <= {high}").coalesce(1).write.parquet(f"{incoming}/{low}")
        found = arrivals.follow(spark, f"{incoming}/*", f"{scratch_dir}/store", rewrite_every=2)
    assert Counter(map(tuple, found.collect())) == expected(f"{data_root}/odd/rating_arrivals.parquet")
