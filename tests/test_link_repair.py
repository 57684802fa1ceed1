"""One-to-one film links against all choices of small groups."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from test_links import film_rows, plain

from cinesift.plans import catalog, link_repair


def best_of_all(pairs):
    """The best choice among all, by trying each."""
    pairs = sorted(pairs)
    choices = [c for n in range(len(pairs) + 1) for c in combinations(pairs, n)
               if len({r for r, _, _ in c}) == len({k for _, k, _ in c}) == n]
    return list(max(choices, key=lambda c: (sum(s for _, _, s in c), [p in c for p in pairs])))


def test_small_groups_against_all_choices():
    draw = random.Random(5)
    for _ in range(600):
        cells = [(r, k) for r in range(draw.randint(1, 4)) for k in range(draw.randint(1, 4))]
        pairs = [(r, k, draw.randint(1, 2)) for r, k in draw.sample(cells, draw.randint(0, min(len(cells), 9)))]
        assert sorted(link_repair.best_pairs(pairs)) == best_of_all(pairs), pairs


def test_a_group_of_many_films():
    pairs = [(r, k, 1 + (r == k)) for r in range(40) for k in range(40) if (r + k) % 3 or r == k]
    assert link_repair.best_pairs(pairs) == [(n, n, 2) for n in range(40)]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_links_of_the_given_tables(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    films, seen = defaultdict(dict), set()
    for number, (imdb_id, title, year, _) in sorted(film_rows(spark, folder).items()):
        key = (imdb_id, title, year) if title and year is not None else number
        if imdb_id and key not in seen:
            films[imdb_id][number] = (title, year)
        seen.add(key)
    scores = defaultdict(lambda: [0, 0])
    for line in catalog.clean_catalog(spark.read.parquet(f"{folder}/movie_catalog.parquet"))[0].collect():
        for number, (title, year) in films.get(line.imdb_id, {}).items():
            score = scores[line.imdb_id, number, line.id]
            score[0] |= title is not None and title == plain(line.title)
            score[1] |= year is not None and line.release_date is not None and year == line.release_date.year
    groups = defaultdict(list)
    for (imdb_id, number, kaggle_id), score in scores.items():
        if sum(score):
            groups[imdb_id].append((number, kaggle_id, sum(score)))
    expected = Counter((imdb_id, *pair) for imdb_id, pairs in groups.items() for pair in best_of_all(pairs))
    assert Counter(map(tuple, link_repair.film_links_repaired(spark, folder).collect())) == expected
    assert any(len(pairs) > 1 for pairs in groups.values())
