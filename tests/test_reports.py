"""The reports and the map reader against plain Python over the jobs they build on."""

import math

import numpy as np
import pytest

from blockscore.plans import jobs, pipeline, reports
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_joins_the_series_and_compares_calendar_years(spark, folder):
    d = data_dir(folder)
    crime = {(r.block, r.year): r.total for r in jobs.crime_by_block_year(spark, d).collect()}
    air = {(r.block, r.year): r.aqi for r in jobs.air_by_block_year(spark, d).collect()}
    got = reports.block_history(spark, d).collect()
    rows = {(r.block, r.year): r for r in got}
    assert len(rows) == len(got) and rows.keys() >= crime.keys() | air.keys()
    for (block, year), r in rows.items():
        assert r.crime == crime.get((block, year))
        assert r.air == pytest.approx(air.get((block, year)))
        before = rows.get((block, year - 1))
        for name in ("crime", "air", "value"):
            known = before and before[name] and r[name] is not None
            assert r[f"{name}_ratio"] == (pytest.approx(r[name] / before[name]) if known else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_air_requests_are_all_days_without_an_answer(spark, folder):
    d = data_dir(folder)
    zips = {r.zip for r in jobs.block_zip_list(spark, d).collect()}
    replies = [r for r in jobs.pm25_from_responses(spark, d).collect()
               if r.zip in zips and "2010-01-01" <= (r.obs_date or "") <= "2017-12-31"]
    answered = {(r.zip, r.obs_date) for r in replies if r.aqi != -1.0}
    tries = {}
    for r in replies:
        tries.setdefault((f"{r.zip:05d}", f"{r.obs_date}T00-0000"), set()).add(r.received_at)
    got = {(r.zip, r.date): r.tries for r in reports.plan_air_requests(spark, d).collect()}
    assert len(got) + len(answered) == len(zips) * 2922
    assert {k: n for k, n in got.items() if n} == {k: len(t) for k, t in tries.items() if k in got}


def test_lot_estimates_undo_the_value_score(spark):
    d = data_dir("sf0.01")
    values = [r.value for r in jobs.value_per_area(spark, d).collect()]
    model = {r.block: r.prediction for r in jobs.train_value_model(spark, d).collect()}
    got = reports.estimate_lot_values(spark, d).collect()
    assert len(got) == jobs.distinct_lots(spark, d).count()
    modelled = [r for r in got if r.block in model]
    assert modelled and any(r.valued is not None for r in got)
    for r in modelled:
        u = r.per_sqft / (sum(values) / len(values))
        assert 2 / (1 + math.exp(-u)) - 1 == pytest.approx(model[r.block])
        assert r.estimate == pytest.approx(r.per_sqft * r.area)


def test_value_drivers_equal_a_plain_regression(spark):
    d = data_dir("sf0.01")
    groups = {}
    for r in jobs.model_training_rows(spark, d).collect():
        groups.setdefault(r.borough, []).append([1.0, *r.features[:3], r.label])
    got = {(r.borough, r.factor): r for r in reports.rank_value_drivers(spark, d).collect()}
    assert len(got) == 3 * len(groups)
    for borough, rows in groups.items():
        x, y = np.array(rows)[:, :4], np.array(rows)[:, 4]
        if len(rows) < 5 or np.linalg.matrix_rank(x) < 4:
            continue
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        variance = ((y - x @ b) ** 2).sum() / max(len(y) - 4, 1)
        errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
        for k, factor in enumerate(reports.FACTORS, 1):
            r = got[borough, factor]
            assert (r.n, r.coefficient, r.std_error) == (
                len(y), pytest.approx(b[k], rel=1e-6), pytest.approx(errors[k], rel=1e-6))
            assert r.effect == pytest.approx(b[k] * x[:, k].std() / y.std(), rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_a_written_map_reads_back_as_exported(spark, folder):
    d = data_dir(folder)
    scores = ["crime_score", "metro_score", "air_score", "property_value", "error"]
    want = {r.cartodb_id: r for r in pipeline.export_score_map(spark, d).collect()}
    got = pipeline.read_score_map(spark, d).collect()
    assert len(got) == len(want) > 0
    for r in got:
        lot = want[r.cartodb_id]
        assert r.block == lot.block
        assert [r[c] for c in scores] == [f"{lot[c]:.4f}" for c in scores]
        assert [tuple(v) for v in r.ring] == [
            tuple(map(float, v.split(","))) for v in lot.coordinates.split(" ")]
