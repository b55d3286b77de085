"""Incidents on lots, advice to buyers and model tests against plain Python."""

import math
import random

import numpy as np
import pytest

from blockscore.operators import comparables, outlines, skyline, validation
from blockscore.plans import jobs, reports
from tests.conftest import data_dir


def _inside(ring, x, y):
    odd = False
    for (ax, ay), (bx, by) in zip(ring, [*ring[1:], ring[0]]):
        if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) \
                and min(ay, by) <= y <= max(ay, by):
            return True
        if (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay):
            odd = not odd
    return odd


def test_outlines_hold_positions_inside_and_on_their_edges(spark):
    rings = {"square": [(0, 0), (4, 0), (4, 4), (0, 4)], "closed": [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)],
             "bow": [(0, 0), (4, 4), (4, 0), (0, 4)], "flat": [(1, 1), (3, 1), (2, 1)], "dot": [(2, 2)],
             "star": [(0, 3), (4, 3), (1, 0), (2, 5), (3, 0)], "far": [(-90, -40), (5000, -40), (90, 80)],
             "small": [(2, 2), (2.0001, 2), (2, 2.0001)], "west": [(-4, -4), (-1, -4), (-1, -1)]}
    lots = spark.createDataFrame(
        [(name, k, [*map(lambda v: tuple(map(float, v)), ring)]) for k, (name, ring) in enumerate(rings.items())],
        "bbl string, block int, ring array<struct<lon: double, lat: double>>")
    points = [(x / 2, y / 2) for x in range(-10, 11) for y in range(-10, 11)]
    table = spark.createDataFrame([*points, *points], "lon double, lat double")
    got = [(r.bbl, r.lon, r.lat) for r in outlines.lots_at(table, lots).collect()]
    want = {(name, x, y) for name, ring in rings.items() for x, y in points if _inside(ring, x, y)}
    assert len(got) == len(set(got)) and set(got) == want
    assert outlines.lots_at(table, lots.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_complaints_lie_on_the_lots_that_hold_them(spark, folder):
    d = data_dir(folder)
    lots = [(r.bbl, r.block, [tuple(v) for v in r.ring]) for r in jobs.distinct_lots(spark, d).collect()]
    incidents = jobs.weight_incidents(spark, d).collect()
    at = {p: [(b, k) for b, k, ring in lots if _inside(ring, *p)] for p in {(r.lon, r.lat) for r in incidents}}
    want = sorted((r.cmplnt_num, r.year, r.weight, b, k) for r in incidents for b, k in at[r.lon, r.lat])
    assert sorted(map(tuple, reports.complaints_on_lots(spark, d).collect())) == want


def _beats(a, b):
    return all(x >= y for x, y in zip(a, b)) and a != b


def test_skyline_equals_the_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    # Near a plane most rows are beaten by none; elsewhere by many. Some are repeated.
    rows = [(k, k % 3, *(pick.randint(0, 9) for _ in range(3)), pick.randint(0, 9)) for k in range(300)]
    rows += [(1000 + k, 7, a := pick.randint(0, 900), b := pick.randint(0, 900), 1800 - a - b, k % 2)
             for k in range(300)]
    rows += [(2000, 8, 5, 5, 5, 5), (2001, 8, 5, 5, 5, 5), (2002, 8, None, 9, 9, 9)]
    table = spark.createDataFrame(rows, "id int, part int, a int, b int, c int, d int")
    got = {r.id for r in skyline.skyline(table, "part", ["a", "b", "c", "d"]).collect()}
    assert got == {r[0] for r in rows if None not in r
                   and not any(_beats(o[2:], r[2:]) for o in rows if o[1] == r[1] and None not in o)}
    assert skyline.skyline(table.limit(0), "part", ["a", "b"]).count() == 0


def _nearest(rows, k):
    return {key: [o for _, o in sorted((math.dist(place, p), o) for o, g, p in rows
                                       if g == group and o != key)][:k] for key, group, place in rows}


def test_nearest_rows_equal_brute_force_with_ties_and_small_groups(spark):
    pick = random.Random(4)
    rows = [(k, 1, tuple(pick.choice([0, 5, 6, 7, 100, 9999]) for _ in range(3))) for k in range(150)]
    rows += [(200 + k, 2, (3, 3, 3)) for k in range(40)] + [(300 + k, 3, (-k, k * k, 1)) for k in range(4)]
    rows += [(400, 4, (1, 2, 3))]
    rows += [(500 + k, 5, tuple(int(pick.gauss(5000, 900)) for _ in range(3))) for k in range(250)]
    table = spark.createDataFrame([(k, g, *p) for k, g, p in rows], "id int, part int, x int, y int, z int")
    got = comparables.nearest_rows(table, "id", "part", ["x", "y", "z"], k=6)
    assert {r.id: r.near for r in got.collect()} == _nearest(rows, 6)
    assert comparables.nearest_rows(table.limit(0), "id", "part", ["x", "y", "z"], k=6).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_advice_follows_from_the_scores(spark, folder):
    d = data_dir(folder)
    steps = lambda x: math.floor(x * 10_000 + 0.5)
    rows = {r.block: (r.borough, *map(steps, r.features[:3]), steps(r.label))
            for r in jobs.model_training_rows(spark, d).collect()}
    got = {r.block: tuple(r)[1:] for r in reports.recommend_blocks(spark, d).collect()}
    sign = lambda r: (*r[1:4], -r[4])
    assert got == {b: (r[0], *(x / 10_000 for x in r[1:])) for b, r in rows.items()
                   if not any(_beats(sign(o), sign(r)) for o in rows.values() if o[0] == r[0])}
    value = {r.block: r.value for r in jobs.value_per_area(spark, d).collect()}
    near = _nearest([(b, r[0], r[1:4]) for b, r in rows.items()], 10)
    found = {r.block: r for r in reports.appraise_blocks(spark, d).collect()}
    assert {b: r.comparables for b, r in found.items()} == near
    for b, r in found.items():
        mean = sum(value[o] for o in near[b]) / len(near[b]) if near[b] else None
        assert r.value == pytest.approx(value[b]) and r.estimate == pytest.approx(mean)
        assert r.ratio == (pytest.approx(value[b] / mean) if mean else None)


def _descend(x, y, reg):
    """A lasso by plain coordinate descent on the rows themselves."""
    w = np.zeros(x.shape[1])
    for _ in range(20_000):
        before = w.copy()
        for j in range(len(w)):
            rho = x[:, j] @ (y - x @ w + x[:, j] * w[j]) / len(y)
            w[j] = np.sign(rho) * max(abs(rho) - reg, 0) / (x[:, j] @ x[:, j] / len(y))
        if abs(w - before).max() < 1e-13:
            break
    return w


def _plain_comparison(rows):
    errors = {m: [] for m in validation.MODELS}
    for fold in range(5):
        fit = [r for r in rows if r.block % 5 != fold]
        if not fit:
            continue
        x, y = np.array([r.features for r in fit]), np.array([r.label for r in fit])
        ridge = np.linalg.solve(x.T @ x / len(y) + 0.01 * np.eye(4), x.T @ y / len(y))
        common = {"linear": np.linalg.lstsq(x, y)[0], "ridge": ridge, "lasso": _descend(x, y, 0.01)}
        for r in (r for r in rows if r.block % 5 == fold):
            own = [k for k, o in enumerate(fit) if o.borough == r.borough]
            guesses = {m: w @ r.features for m, w in common.items()} | {"mean": y.mean()}
            if own:
                guesses["per_borough"] = np.linalg.lstsq(x[own], y[own])[0] @ r.features
            for m, guess in guesses.items():
                errors[m].append(guess - r.label)
    return {m: np.array(e) for m, e in errors.items()}


def test_models_are_compared_on_blocks_they_were_not_fitted_on(spark):
    d = data_dir("sf0.01")
    want = _plain_comparison(jobs.model_training_rows(spark, d).collect())
    got = {r.model: r for r in reports.compare_value_models(spark, d).collect()}
    assert [*got] and got.keys() == want.keys()
    for model, errors in want.items():
        assert got[model].blocks == len(errors)
        assert got[model].rmse == pytest.approx(math.sqrt((errors ** 2).mean()), rel=1e-6)
        assert got[model].mae == pytest.approx(abs(errors).mean(), rel=1e-6)


def test_model_comparison_without_rows_to_fit(spark):
    one = spark.createDataFrame([(100005, 1, [0.5, 0.5, 0.5, 1.0], 0.4)],
                                "block int, borough int, features array<double>, label double")
    for table in (one, one.limit(0)):
        rows = validation.compare_models(table).collect()
        assert {tuple(r) for r in rows} == {(m, 0, None, None) for m in validation.MODELS}


def test_least_lasso_shares_weight_between_equal_columns():
    x = np.array([[1.0, 1, 0, 2], [2, 2, 1, 0], [3, 3, 0, 1]])
    y = np.array([2.0, 3, 5])
    w = validation.least_lasso(x.T @ x, x.T @ y, 3, 0.01)
    assert w[0] == pytest.approx(w[1]) and w[0] > 0
    assert x @ w == pytest.approx(x @ _descend(x, y, 0.01))
