"""The movies table that follows its inputs, against one built from all of them at once."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinesift.plans import catalog, movies, wiki
from cinesift.streaming import movies as refresh
from cinesift.streaming.epochs import EpochTables


def rows(df):
    return Counter(map(str, df.select(*movies.MOVIE_COLUMNS).collect()))


def built(spark, records, lines):
    return rows(movies.build_movies(movies.joined_sources(wiki.typed_films(records), catalog.clean_catalog(lines)[0])))


@pytest.mark.parametrize("seed, files_at_once, rewrite_every", [(1, 1, 2), (2, None, 20)])
def test_any_order_of_arrival_gives_the_same_table(spark, data_root, scratch_dir, seed, files_at_once, rewrite_every):
    draw = random.Random(seed)
    inputs = {name: spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("wiki_records", "movie_catalog")}
    # every record also arrives again in an older version, so that kept records are replaced later
    older = inputs["wiki_records"].select((-F.col("record_no") - 1).alias("record_no"), F.replace("body", F.lit("199"), F.lit("198")).alias("body"))
    inputs["wiki_records"] = inputs["wiki_records"].unionByName(older)
    arrivals = []
    for name, table in inputs.items():
        table.withColumn("_n", F.pmod(F.hash(*table.columns, F.lit(seed)), F.lit(2))).createOrReplaceTempView("arriving")
        arrivals += [(name, spark.table("arriving").where(f"_n = {n}").drop("_n")) for n in range(2)]
    draw.shuffle(arrivals)
    for name in inputs:
        inputs[name].where("false").write.parquet(f"{scratch_dir}/{name}/start")
    place = [f"{scratch_dir}/{name}/*" for name in inputs]
    seen = {name: table.where("false") for name, table in inputs.items()}
    for i, (name, table) in enumerate(arrivals):
        table.coalesce(2).write.parquet(f"{scratch_dir}/{name}/{i}")
        seen[name] = seen[name].unionByName(table)
        if i % 2:
            found = refresh.follow(spark, *place, f"{scratch_dir}/store", files_at_once, rewrite_every)
            assert rows(found) == built(spark, *seen.values())
    assert sum(rows(found).values()) > 0
    tables = EpochTables(spark, f"{scratch_dir}/store/tables")
    before = tables.folders()
    assert rows(refresh.follow(spark, *place, f"{scratch_dir}/store", files_at_once, rewrite_every)) == rows(found)
    assert tables.folders() == before
    assert tables.read("quarantine").count() == catalog.clean_catalog(inputs["movie_catalog"])[1].count()


def test_an_epoch_that_stopped_halfway_is_done_again(spark, data_root, scratch_dir, monkeypatch):
    paths = [f"{data_root}/odd/{name}.parquet" for name in ("wiki_records", "movie_catalog")]
    store, stop = EpochTables.store, RuntimeError("made to stop")

    def fail(*args):
        raise stop

    monkeypatch.setattr(EpochTables, "store", fail)
    with pytest.raises(Exception, match="made to stop"):
        refresh.follow(spark, *paths, f"{scratch_dir}/store")
    monkeypatch.setattr(EpochTables, "store", store)
    found = rows(refresh.follow(spark, *paths, f"{scratch_dir}/store"))
    assert found == built(spark, *map(spark.read.parquet, paths))


def test_no_input_gives_an_empty_table(spark, scratch_dir):
    for name, schema in (("a", "record_no long, body string"), ("b", "id string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}/x")
    found = refresh.follow(spark, f"{scratch_dir}/a/*", f"{scratch_dir}/b/*", f"{scratch_dir}/store")
    assert found.columns == movies.MOVIE_COLUMNS and found.count() == 0
