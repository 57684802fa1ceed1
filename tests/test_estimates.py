"""Revenue estimates against a fit of each fold with numpy."""

import math
import random

import numpy as np
import pytest

from cinesift.plans import estimates

SCHEMA = "kaggle_id long, revenue double, budget double"


def expected(films):
    found = {}
    for film in films:
        others = [f for f in films if films[f][0] and f % 5 != film % 5]
        pairs = [(math.log(films[f][1]), math.log(films[f][0])) for f in others if films[f][1]]
        if not others:
            found[film] = None
        elif films[film][1] and len({x for x, _ in pairs}) > 1:
            slope, intercept = np.polyfit(*zip(*pairs), 1)
            found[film] = math.exp(intercept + slope * math.log(films[film][1]))
        else:
            found[film] = math.exp(np.mean([math.log(films[f][0]) for f in others]))
    return found


def test_estimates(spark):
    draw = random.Random(2)
    films = {n: (draw.choice([None, draw.lognormvariate(15, 2)]), draw.choice([None, draw.lognormvariate(14, 2)])) for n in range(-20, 200)}
    rows = [(n, *pair) for n, pair in films.items()] + [(3, 0.0, math.nan), (4, None, -5.0), (4, None, None), (None, 1.0, 1.0)]
    found = {r.kaggle_id: (r.revenue, r.estimate) for r in estimates.estimated(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {n: r for n, (r, _) in found.items()} == {n: r for n, (r, _) in films.items()}
    assert {n: e for n, (_, e) in found.items()} == pytest.approx(expected(films), rel=1e-6)


def test_few_films(spark):
    def run(rows):
        return {r.kaggle_id: r.estimate for r in estimates.estimated(spark.createDataFrame(rows, SCHEMA)).collect()}

    assert run([]) == {}
    assert run([(1, 50.0, 5.0), (6, None, 5.0)]) == {1: None, 6: None}
    assert run([(1, 50.0, 5.0), (2, None, 7.0), (7, None, None)]) == pytest.approx({1: None, 2: 50.0, 7: 50.0})
