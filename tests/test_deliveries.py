"""Files that jobs deliver, read back, and results that must not depend on odd input."""

import math
import random
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from blockscore.functions.hull import with_hull_arrow
from blockscore.operators import air, clean, crime, spatial
from blockscore.operators.models import solve_lasso
from blockscore.plans import deliveries, jobs, pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("job,name", [("clean_complaints", "cleaned_complaints"),
                                      ("clean_valuations", "cleaned_valuations")])
def test_cleaned_values_are_written_unchanged(spark, tmp_path, job, name):
    rows = getattr(jobs, job)(spark, data_dir("odd"), out_dir=str(tmp_path))
    schema = ", ".join(f"{c} string" for c in rows.columns)
    back = (spark.read.schema(schema).option("escape", '"').option("multiLine", True)
            .csv(str(tmp_path / name)))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_deliveries_return_their_jobs_rows(spark):
    folder = data_dir("sf0.001")
    for name in ("aqi_gaps", "quarantine_complaints", "latest_complaints", "block_factors",
                 "merge_blocks", "block_zip_list", "malformed_lot_rows", "profile_inputs"):
        got, want = (getattr(m, name)(spark, folder) for m in (deliveries, jobs))
        key = want.columns[0]
        assert got.select(key).exceptAll(want.select(key)).isEmpty()
        assert got.count() == want.count()


def test_latest_crime_counts_each_complaint_once(spark):
    folder = data_dir("odd")
    latest = {}
    for r in spark.read.parquet(f"{folder}/complaints.parquet").collect():
        if r.cmplnt_num not in latest or r.received_at > latest[r.cmplnt_num].received_at:
            latest[r.cmplnt_num] = r
    columns = spark.read.parquet(f"{folder}/complaints.parquet").schema
    incidents = clean.incidents_from_raw(spark.createDataFrame(list(latest.values()), columns))
    want = crime.crime_by_block_year(incidents, jobs.merge_blocks(spark, folder))
    got = jobs.crime_by_block_year_latest(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


def test_map_holds_the_scores_with_four_decimals(spark, tmp_path):
    rows = pipeline.export_score_map(spark, data_dir("sf0.001"), out_dir=str(tmp_path)).collect()
    parts = sorted((tmp_path / "scores_visualization").glob("part-*"))
    root = ET.fromstring("".join(p.read_text() for p in parts))
    tag = "{http://www.opengis.net/kml/2.2}"
    marks = [{d.get("name"): d.text for d in m.iter(f"{tag}SimpleData")}
             for m in root.iter(f"{tag}Placemark")]
    assert [int(m["cartodb_id"]) for m in marks] == [*range(1, len(rows) + 1)]
    of = {r.cartodb_id: r for r in rows}
    for m in marks:
        assert m["crimeScore"] == f"{of[int(m['cartodb_id'])].crime_score:.4f}"
        assert m["error"] == f"{of[int(m['cartodb_id'])].error:.4f}"


def test_hull_keeps_corners_that_differ_in_late_decimals(spark):
    corners = [(0.0, 0.0), (1e-9, -1e-10), (2e-9, 0.0), (2e-9, 1e-9), (0.0, 1e-9)]
    points = [{"lon": x, "lat": y} for x, y in [*corners, (1e-9, 5e-10), (2e-9, 5e-10)]]
    df = spark.createDataFrame([(points,)], "p array<struct<lon: double, lat: double>>")
    assert {tuple(c) for c in with_hull_arrow(df, "p", "hull").first().hull} == set(corners)


def test_nearest_breaks_ties_by_longitude_and_ignores_outliers(spark):
    origins = spark.createDataFrame([(1, 40.7, -74.0)], "block int, lat double, lon double")
    targets = spark.createDataFrame([(40.8, -74.0), (40.6, -74.0), (0.0, 0.0)],
                                    "lat double, lon double")
    got = spatial.nearest(origins, targets, "block").first()
    assert got.t_lon == -74.0 and got.t_lat in (40.6, 40.8)


@pytest.mark.parametrize("metric", ["flat", "sphere"])
def test_every_finite_position_has_its_nearest_target(spark, metric):
    rng = random.Random(5)
    near_by = lambda n: [(rng.gauss(40.7, 0.1), rng.gauss(-74, 0.1)) for _ in range(n)]
    odd = [(0.0, 5000.0), (90.0, 0.0), (-90.0, 10.0), (89.999, 180.0), (0.0, -180.0), (0.0, 179.9),
           (1e6, -1e6)]
    targets, places = near_by(600) + odd, near_by(60) + odd + [(10.0, 10.0), (-40.0, 4000.0)]
    origins = spark.createDataFrame([(k, *p) for k, p in enumerate(places)] +
                                    [(-1, None, 1.0), (-2, 1.0, math.inf)],
                                    "block int, lat double, lon double")
    t = spark.createDataFrame(targets + [(None, 1.0), (math.nan, 1.0)], "lat double, lon double")

    def distance(o, p):
        if metric == "flat":
            return math.hypot((p[0] - o[0]) * 68.6864,
                              (p[1] - o[1]) * 69.1710 * math.cos(math.radians(o[0])))
        (a, x), (b, y) = (map(math.radians, q) for q in (o, p))
        h = (math.sin((b - a) / 2) ** 2
             + math.cos(a) * math.cos(b) * math.sin((y - x) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))
    got = {r.block: r.distance
           for r in spatial.nearest(origins, t, "block", metric=metric, per_cell=2).collect()}
    assert got.pop(-1) is None and got.pop(-2) is None
    assert got == pytest.approx({k: min(distance(o, p) for p in targets)
                                 for k, o in enumerate(places)}, rel=1e-9, abs=1e-6)


def test_text_behind_a_reply_makes_it_invalid(spark):
    good = '[{"ParameterName": "PM2.5", "AQI": 41}]'
    rows = [(k, "2015-01-01", body, None) for k, body in
            enumerate([good, f" {good}\n", good + " oops", good + ", 1", good + "]", None])]
    df = spark.createDataFrame(rows, "zip int, obs_date string, body string, received_at timestamp")
    got = {r.zip: r.aqi for r in air.pm25_from_responses(df).collect()}
    assert got == {0: 41.0, 1: 41.0, 2: -1.0, 3: -1.0, 4: -1.0, 5: -1.0}


def test_lasso_says_when_it_does_not_converge():
    import numpy as np
    g = np.array([[2.0, 1.9], [1.9, 2.0]])
    with pytest.raises(ArithmeticError):
        solve_lasso(g, np.array([1.0, 0.5]), 1, 0.0, max_sweeps=2)


def test_restart_with_another_radius_equals_a_fresh_run(spark, tmp_path):
    folder = data_dir("sf0.001")
    pipeline.run_block_scoring(spark, folder, str(tmp_path / "used"), 0.5)
    again, fresh = (sorted(map(str, pipeline.run_block_scoring(spark, folder, str(tmp_path / d), 2.0)
                               .select("block", F.round("crime_score", 9)).collect()))
                    for d in ("used", "fresh"))
    assert again == fresh
