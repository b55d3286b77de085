"""Scores, models, ranks and approximate aggregates against brute force."""

import math

import numpy as np
import pytest

from blockscore.plans import jobs
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def factors(spark):
    d = data_dir(FOLDER)
    return {name: {r[0]: r[1] for r in getattr(jobs, name)(spark, d).collect()}
            for name in ["crime_factor", "metro_distance", "air_factor", "value_per_area"]}


def _decay(x, m):
    u = 2 * x / m
    return math.exp(-u) * (u + 1)


def _sigmoid(x, m):
    return 2 / (1 + math.exp(-x / m)) - 1


def test_score_blocks_by_definition(spark, factors):
    means = {k: sum(v.values()) / len(v) for k, v in factors.items()}
    common = set.intersection(*(set(v) for v in factors.values()))
    got = {r["block"]: r for r in jobs.score_blocks(spark, data_dir(FOLDER)).collect()}
    assert set(got) == common
    for b in common:
        r = got[b]
        assert r["crime_score"] == pytest.approx(_decay(factors["crime_factor"][b], means["crime_factor"]))
        assert r["metro_score"] == pytest.approx(_decay(factors["metro_distance"][b], means["metro_distance"]))
        assert r["air_score"] == pytest.approx(_decay(factors["air_factor"][b], means["air_factor"]))
        assert r["value_score"] == pytest.approx(_sigmoid(factors["value_per_area"][b], means["value_per_area"]))


def test_curve_worked_values():
    assert [round(_decay(x, 1.0), 6) for x in (0, 1, 2)] == [1.0, 0.406006, 0.091578]
    assert [round(_sigmoid(x, 1.0), 6) for x in (0, 1, 2)] == [0.0, 0.462117, 0.761594]


@pytest.fixture(scope="module")
def training(spark):
    rows = jobs.model_training_rows(spark, data_dir(FOLDER)).collect()
    blocks = [r["block"] for r in rows]
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    assert all(r["features"][3] == int(str(r["block"])[0]) for r in rows)
    return blocks, x, y


def _check_predictions(df, blocks, pred):
    got = {r["block"]: r for r in df.collect()}
    assert set(got) == set(blocks)
    for b, p in zip(blocks, pred):
        assert got[b]["prediction"] == pytest.approx(p, rel=1e-6, abs=1e-9)


def test_least_squares_matches_numpy(spark, training):
    blocks, x, y = training
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    df = jobs.train_value_model(spark, data_dir(FOLDER))
    _check_predictions(df, blocks, x @ w)
    for r in df.collect():
        p, lbl = r["prediction"], r["value_score"]
        assert r["error"] == pytest.approx((p - lbl) ** 2 / p)


def test_ridge_matches_closed_form(spark, training):
    blocks, x, y = training
    n = len(y)
    w = np.linalg.solve(x.T @ x / n + 0.01 * np.eye(4), x.T @ y / n)
    _check_predictions(jobs.ridge_value_model(spark, data_dir(FOLDER)), blocks, x @ w)


def test_lasso_satisfies_optimality(spark, training):
    blocks, x, y = training
    n = len(y)
    from blockscore.operators.models import solve_lasso
    w = solve_lasso(x.T @ x, x.T @ y, n, 0.01)
    grad = x.T @ (y - x @ w) / n
    for j in range(4):
        if abs(w[j]) > 1e-10:
            assert grad[j] == pytest.approx(0.01 * np.sign(w[j]), abs=1e-8)
        else:
            assert abs(grad[j]) <= 0.01 + 1e-8
    _check_predictions(jobs.lasso_value_model(spark, data_dir(FOLDER)), blocks, x @ w)


def test_per_borough_models(spark, training):
    blocks, x, y = training
    pred = np.zeros(len(y))
    for b in set(x[:, 3]):
        m = x[:, 3] == b
        w, *_ = np.linalg.lstsq(x[m], y[m], rcond=None)
        pred[m] = x[m] @ w
    _check_predictions(jobs.per_borough_models(spark, data_dir(FOLDER)), blocks, pred)


def test_gradient_descent_moves_toward_least_squares(spark, training):
    blocks, x, y = training
    got = {r["block"]: r["prediction"] for r in
           jobs.fit_value_model_sgd(spark, data_dir(FOLDER)).collect()}
    pred = np.array([got[b] for b in blocks])
    assert np.mean((pred - y) ** 2) < np.mean(y ** 2)


def test_error_scores(spark):
    model = jobs.train_value_model(spark, data_dir(FOLDER)).collect()
    errs = [r["error"] for r in model if r["error"] is not None]
    m = sum(errs) / len(errs)
    got = {r["block"]: r["score"] for r in jobs.score_errors(spark, data_dir(FOLDER)).collect()}
    for r in model:
        want = None if r["error"] is None else _sigmoid(r["error"], m)
        assert got[r["block"]] == pytest.approx(want)


def test_rank_and_correlations(spark, training):
    scores = jobs.score_blocks(spark, data_dir(FOLDER)).collect()
    ranked = {r["block"]: r for r in jobs.block_score_rank(spark, data_dir(FOLDER)).collect()}
    for s in scores:
        bor = int(str(s["block"])[0])
        same = [t for t in scores if int(str(t["block"])[0]) == bor]
        assert ranked[s["block"]]["rank"] == 1 + sum(t["value_score"] > s["value_score"] for t in same)
        assert ranked[s["block"]]["blocks"] == len(same)
    blocks, x, y = training
    corr = {(r["borough"], r["factor"]): r for r in
            jobs.score_correlations(spark, data_dir(FOLDER)).collect()}
    for b in set(x[:, 3]):
        m = x[:, 3] == b
        for i, f in enumerate(["crime", "metro", "air"]):
            r = corr[(int(b), f)]
            assert r["n"] == m.sum()
            if m.sum() >= 2:
                assert r["r"] == pytest.approx(np.corrcoef(x[m, i], y[m])[0, 1], abs=1e-9)


def test_top_blocks_and_rounded_tables(spark):
    d = data_dir(FOLDER)
    crime = {r["block"]: r["crime"] for r in jobs.crime_factor(spark, d).collect()}
    top = jobs.top_crime_blocks_by_borough(spark, d).collect()
    for bor in {int(str(b)[0]) for b in crime}:
        want = sorted((b for b in crime if int(str(b)[0]) == bor), key=lambda b: (-crime[b], b))[:10]
        assert [r["block"] for r in sorted(top, key=lambda r: r["rank"]) if r["borough"] == bor] == want
    rounded = jobs.rounded_score_tables(spark, d).collect()
    assert {r["factor"] for r in rounded} == {"crime", "metro", "air", "value", "error"}
    for r in rounded:
        assert round(r["score"] * 1e4) == pytest.approx(r["score"] * 1e4, abs=1e-6)


def test_approximate_aggregates_within_allowed_error(spark):
    d = data_dir(FOLDER)
    values = {r["block"]: r["value"] for r in jobs.value_per_area(spark, d).collect()}
    for r in jobs.approx_value_quantiles(spark, d).collect():
        vals = sorted(v for b, v in values.items() if int(str(b)[0]) == r["borough"])
        n = len(vals)
        assert r["blocks"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
    import duckdb
    exact = dict(duckdb.sql(f"""SELECT coalesce(trim(addr_pct_cd), ''), count(DISTINCT cmplnt_num)
        FROM '{d}/complaints.parquet' GROUP BY 1""").fetchall())
    for r in jobs.approx_distinct_complaints_per_precinct(spark, d).collect():
        assert abs(r["complaints"] - exact[r["precinct"]]) <= 0.05 * exact[r["precinct"]]


def test_block_summary_keeps_every_block(spark):
    d = data_dir(FOLDER)
    blocks = {r["block"] for r in jobs.merge_blocks(spark, d).collect()}
    summary = jobs.block_summary(spark, d).collect()
    assert {r["block"] for r in summary} == blocks
    scores = {r["block"]: r for r in jobs.score_blocks(spark, d).collect()}
    for r in summary:
        if r["block"] in scores:
            assert r["value_score"] == pytest.approx(scores[r["block"]]["value_score"])
        else:
            assert r["value_score"] is None


def test_value_residuals(spark):
    d = data_dir(FOLDER)
    model = {r["block"]: r for r in jobs.train_value_model(spark, d).collect()}
    blocks = {r["block"]: r for r in jobs.merge_blocks(spark, d).collect()}
    got = jobs.value_residual_by_block(spark, d).collect()
    assert {r["block"] for r in got} == set(model)
    for r in got:
        m = model[r["block"]]
        assert r["residual"] == pytest.approx(m["value_score"] - m["prediction"])
        assert r["lon"] == blocks[r["block"]]["lon"]
