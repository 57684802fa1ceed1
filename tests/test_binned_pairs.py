"""The grids that compare both sources, against bins counted value by value."""

from collections import Counter

import pytest

from cinesift.plans import movies


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_grids_are_those_of_the_joined_pairs(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    pairs = movies.sources_join(spark, folder).collect()
    measures = {"runtime": ("running_time", "runtime"), "budget": ("budget_wiki", "budget_kaggle"), "revenue": ("box_office", "revenue")}
    values = {name: [(float(r[x] or 0), float(r[y] or 0)) for r in pairs] for name, (x, y) in measures.items()}
    dates = [(r.release_date_wiki, r.release_date_kaggle) for r in pairs]
    values["release_year"] = [(float(a.year), float(b.year)) for a, b in dates if a and b]
    expected = Counter()
    for name, rows in values.items():
        bins, ends = [], []
        for side in zip(*rows):
            known = sorted(v for v in side if v)
            place = {v: 1 + 10 * sum(o < v for o in known) // len(known) if v else 0 for v in set(side)}
            bins.append(place)
            ends.append({b: (min(v for v in place if place[v] == b), max(v for v in place if place[v] == b)) for b in place.values()})
        for (x, y), n in Counter((bins[0][a], bins[1][b]) for a, b in rows).items():
            expected[name, x, y, n, *ends[0][x], *ends[1][y]] += 1
    assert Counter(map(tuple, movies.compare_sources_binned(spark, folder).collect())) == expected
