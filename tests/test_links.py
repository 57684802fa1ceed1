"""Films linked without a shared imdb id, against row-by-row versions."""

import json
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinesift.functions.titles import title_key
from cinesift.operators.components import smallest_linked
from cinesift.plans import catalog, links


def plain(title):
    if not isinstance(title, str):
        return None
    return "".join(c for c in unicodedata.normalize("NFD", title) if not unicodedata.combining(c)).lower().strip() or None


def film_rows(spark, folder):
    """``record_no -> (imdb_id, title, year, url)``."""
    found = {}
    for row in spark.read.parquet(f"{folder}/wiki_records.parquet").collect():
        body = json.loads(row.body)
        if not {"Director", "Directed by"} & set(body) or "No. of episodes" in body:
            continue
        link = re.search("tt[0-9]{7}", body["imdb_link"]) if isinstance(body.get("imdb_link"), str) else None
        year = body.get("year")
        year = year if isinstance(year, (int, float)) and not isinstance(year, bool) else None
        url = body.get("url") if isinstance(body.get("url"), str) else None
        found[row.record_no] = (link and link[0], plain(body.get("title")), year, url or None)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_left_over_films_meet_by_title_and_year(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    films = film_rows(spark, folder)
    lines = catalog.clean_catalog(spark.read.parquet(f"{folder}/movie_catalog.parquet"))[0].collect()
    wiki_ids, catalog_ids = {f[0] for f in films.values()}, {r.imdb_id for r in lines}
    free = defaultdict(set)
    for r in lines:
        if (r.imdb_id is None or r.imdb_id not in wiki_ids) and r.release_date:
            free[plain(r.title), r.release_date.year].add(r.id)
    expected = set()
    for number, (imdb_id, title, year, _) in films.items():
        if title and (imdb_id is None or imdb_id not in catalog_ids):
            expected |= {(number, k, len(free[title, year])) for k in free[title, year]}
    found = Counter(map(tuple, links.unmatched_films_relink(spark, folder).collect()))
    assert found == Counter(expected) and found


def linked(members):
    groups = defaultdict(set)
    for node, key in members:
        groups[key].add(node)
    smallest = {node: node for node, _ in members}
    changed = True
    while changed:
        changed = False
        for nodes in groups.values():
            least = min(smallest[n] for n in nodes)
            changed |= any(smallest[n] != least for n in nodes)
            smallest |= dict.fromkeys(nodes, least)
    return smallest


def test_scraped_twice_on_the_given_records(spark, data_root):
    folder = f"{data_root}/odd"
    films = film_rows(spark, folder)
    members = [(n, ("own", n)) for n in films]
    for n, (imdb_id, title, year, url) in films.items():
        members += [(n, k) for k in [("id", imdb_id), (year, "title", title), (year, "url", url)] if None not in k]
    smallest = linked(members)
    sizes = Counter(smallest.values())
    expected = Counter((n, s, sizes[s]) for n, s in smallest.items())
    assert Counter(map(tuple, links.films_scraped_twice(spark, folder).collect())) == expected
    assert max(sizes.values()) > 1


def test_long_chains_are_one_group(spark):
    draw = random.Random(1)
    order = draw.sample(range(300), 300)
    members = [(a, i) for i, pair in enumerate(zip(order, order[1:])) for a in pair]
    members += [(1000 + i, 5000 + i // 7) for i in range(40)] + [(2000, 1), (3000, 9999)]
    found = smallest_linked(spark.createDataFrame(members, "node long, key long"))
    assert {r.node: r.smallest for r in found.collect()} == {n: s for n, s in linked(members).items() if n != 3000}


def test_title_keys(spark):
    titles = ["Amélie ", "AMÉLIE", " Amélie", " Tab\t", "", " ", None, "ÅNGSTRÖM", "한글", "한글", "́"]
    found = spark.createDataFrame([(t,) for t in titles], "t string").select(title_key(F.col("t"))).collect()
    assert [r[0] for r in found] == [plain(t) for t in titles]
