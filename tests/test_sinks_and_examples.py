"""Worked examples on hand-made rows, sink round trips, the KML map and the
restartable pipeline. All rows built here are made up for the tests."""

import datetime
import glob
import os
import re
import tempfile
import xml.dom.minidom

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blockscore.operators import air as A
from blockscore.operators import clean as C
from blockscore.operators import crime as K
from blockscore.operators import lots as L
from blockscore.operators import profile as P
from blockscore.operators import spatial as S
from blockscore.operators import value as V
from blockscore.plans import jobs, pipeline
from blockscore.sources import text as io
from tests.conftest import data_dir


def test_air_worked_example(spark):
    readings = spark.createDataFrame(
        [(10001, 2015, 1, 10), (10001, 2015, 2, 10), (10001, 2015, 3, 40), (10001, 2015, 4, -1),
         (10002, 2015, 1, -1), (10002, 2016, 1, 30), (10002, 2016, 2, None)],
        "zip int, year int, reading_no int, aqi int")
    zy = A.aqi_by_zip_year(readings)
    assert sorted(map(tuple, zy.collect())) == [(10001, 2015, 25.0), (10002, 2015, -1.0),
                                                 (10002, 2016, 30.0)]
    assert [tuple(r) for r in A.aqi_gaps(zy).collect()] == [(10002, 2015)]
    assert sorted(map(tuple, A.aqi_year_means(zy).collect())) == [(2015, 12.0), (2016, 30.0)]
    blocks = spark.createDataFrame([(1, [10001, 10002]), (2, [10001]), (3, []), (4, [99999])],
                                   "block int, zips array<int>")
    got = {(r[0], r[1]): r[2] for r in A.air_by_block_year(zy, blocks).collect()}
    assert got == {(1, 2015): 18.5, (1, 2016): 30.0, (2, 2015): 25.0, (3, 2015): 12.0,
                   (3, 2016): 30.0, (4, 2015): 12.0, (4, 2016): 30.0}
    factor = {r[0]: r[1] for r in A.air_factor(A.air_by_block_year(zy, blocks)).collect()}
    assert factor == {1: 24.25, 2: 25.0, 3: 21.0, 4: 21.0}
    filled = {(r[0], r[1]): r[2] for r in
              A.impute_aqi(zy, A.aqi_year_means(zy, exclude_missing=True)).collect()}
    assert filled[(10002, 2015)] == 25.0


def test_crime_worked_example(spark):
    blocks = spark.createDataFrame([(100001, 40.7, -74.0)], "block int, lat double, lon double")
    incidents = spark.createDataFrame(
        [("a", 2015, 3, 40.707, -73.991), ("b", 2015, 2, 40.7, -74.0),
         ("c", 2015, 3, 40.708, -74.0), ("d", 2017, 1, 40.7, -74.009)],
        "cmplnt_num string, year int, weight int, lat double, lon double")
    totals = sorted(map(tuple, K.crime_by_block_year(incidents, blocks).collect()))
    assert totals == [(100001, 2015, 5), (100001, 2017, 1)]
    assert K.crime_factor(K.crime_by_block_year(incidents, blocks)).first()["crime"] == 3.0


def test_nearest_worked_example(spark):
    blocks = spark.createDataFrame([(100001, 40.7, -74.0)], "block int, lat double, lon double")
    ents = spark.createDataFrame([("1", 40.71, -74.0), ("2", 40.7, -73.99)],
                                 "entrance_id string, lat double, lon double")
    r = S.nearest(blocks, ents, "block", target_cols=("entrance_id",)).first()
    assert r["t_entrance_id"] == "2" and r["distance"] == pytest.approx(0.524409, abs=1e-6)
    none = S.nearest(blocks, ents.where("false"), "block").first()
    assert none["distance"] is None


def test_great_circle_worked_example(spark):
    blocks = spark.createDataFrame([(1, 38.4770, -77.6685)], "block int, lat double, lon double")
    pts = spark.createDataFrame([(38.6316, -77.2620)], "lat double, lon double")
    near = S.nearest(blocks, pts, "block", metric="sphere").first()
    assert round(near["distance"], 1) == 39.3
    assert K.count_within_km(pts, blocks, 43.0).first()["n"] == 1
    assert K.count_within_km(pts, blocks, 39.0).first()["n"] == 0


def test_value_worked_example(spark):
    lots = spark.createDataFrame([("1000010001", 100), ("1000010002", 50)], "bbl string, area bigint")
    vals = spark.createDataFrame([("1000010001", 1000.0, 0.0), ("1000010001", 3000.0, 200.0),
                                  ("1000010002", 500.0, 50.0)],
                                 "bble string, value double, varea double")
    assert V.value_per_area(vals, lots).first()["value"] == pytest.approx(4500 / 350)
    twice = lots.unionByName(lots.where("bbl = '1000010001'"))
    assert V.value_per_area(vals, twice).first()["value"] == pytest.approx(8500 / 650)
    pairs = V.lot_value_pairs(vals, twice)
    assert pairs.count() == 5
    assert pairs.agg(F.sum("value") / F.sum("area")).first()[0] == pytest.approx(8500 / 650)


def test_cleaning_worked_examples(spark):
    ents = spark.createDataFrame(
        [("1", "POINT (-73.99 40.7)"), ("2", "POINT(-73.99 40.7)"), ("3", "POINT (1 2)x"),
         ("4", "POINT (1.2.3 4)"), (" ", "POINT (1 2)"), ("6", "  POINT (5 6) ")],
        "objectid string, the_geom string")
    assert sorted(map(tuple, C.clean_entrances(ents).collect())) == [
        ("1", -73.99, 40.7), ("6", 5.0, 6.0)]
    rows = spark.createDataFrame([("a", "x"), ("b", ""), ("c", None), ("d", " ")], "k string, v string")
    assert sorted(r[0] for r in C.select_complete(rows, ["k", "v"]).collect()) == ["a", "d"]
    # Made-up service replies: three items, an empty array and broken JSON.
    replies = spark.createDataFrame(
        [(1, "2015-01-01", '[{"ParameterName":"OZONE","AQI":3},{"ParameterName":"PM2.5","AQI":41},'
                           '{"ParameterName":"PM2.5","AQI":9}]', None),
         (2, "2015-01-01", "[]", None), (3, "2015-01-01", '[{"ParameterName":"PM2.5","AQ', None),
         (4, "2015-01-01", None, None),
         (5, "2015-01-01", '[{"ParameterName":"PM2.5","AQI":"7"},{"ParameterName":"PM2.5","AQI":8}]', None)],
        "zip int, obs_date string, body string, received_at timestamp")
    got = {r["zip"]: r["aqi"] for r in A.pm25_from_responses(replies).collect()}
    assert got == {1: 41.0, 2: -1.0, 3: -1.0, 4: -1.0, 5: 8.0}


def test_profile_worked_example(spark):
    df = spark.createDataFrame(
        [(1, "1", "9.5", "ab", None), (2, "9.5", "1", "", ""), (3, "7", "7", "c", None)],
        "t int, a string, b string, c string, d string")
    got = {r["column_name"]: r for r in P.profile_columns(df, "t", ["t"]).collect()}
    assert (got["a"]["kind"], got["a"]["min"], got["a"]["max"]) == ("int", 1.0, 7.0)
    assert (got["b"]["kind"], got["b"]["min"], got["b"]["max"]) == ("double", 1.0, 9.5)
    assert (got["c"]["kind"], got["c"]["max_length"], got["c"]["n_distinct"]) == ("text", 2, 3)
    assert got["c"]["values"] == ["", "ab", "c"]
    assert got["d"]["kind"] == "empty" and got["d"]["min"] is None


def test_profile_of_an_empty_table_and_of_odd_numbers(spark):
    df = spark.createDataFrame([(1, "7", "x"), (2, "2.5", None), (3, "99999999999", "x")],
                               "t int, a string, b string")
    a, b = sorted(P.profile_columns(df, "t", ["t"]).collect())
    assert a[1:] == ("a", "int", 7.0, 7.0, None, None, None)
    assert b[1:] == ("b", "text", None, None, 1, 2, ["", "x"])
    none = sorted(P.profile_columns(df.where("false"), "t", ["t"]).collect())
    assert [r[1:] for r in none] == [(c, "empty", *[None] * 5) for c in "ab"]


def test_profiles_match_plain_counts(spark):
    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    got = {r[:2]: r[2:] for r in jobs.profile_inputs(spark, data_dir("sf0.001")).collect()}
    seen = 0
    for table in ("complaints", "valuations"):
        rows = pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet").to_pylist()
        for c in (c for c, v in rows[0].items() if c != "received_at"):
            values = [r[c] or "" for r in rows]
            filled = [(r["received_at"], r[next(iter(r))], r[c]) for r in rows if r[c]]
            first = min(filled)[2].strip() if filled else ""
            numbers = [float(v) for v in values if number.fullmatch(v.strip())]
            whole = [float(v) for v in values if re.fullmatch(r"[+-]?[0-9]+", v.strip())
                     and abs(int(v)) < 2 ** 31]
            kind, of = (("empty", []) if not filled else
                        ("int", whole) if re.fullmatch(r"[+-]?[0-9]+", first) and abs(int(first)) < 2 ** 31
                        else ("double", numbers) if number.fullmatch(first) else ("text", []))
            want = (kind, min(of, default=None), max(of, default=None))
            want += ((max(map(len, values)), len(set(values))) if kind == "text" else (None, None))
            assert got[table, c][:5] == want, (table, c)
            seen += 1
    assert seen == len(got)


def test_service_stream_replaces_replies_across_a_restart(spark, tmp_path):
    from blockscore.streaming import changelog, service
    body = lambda aqi: f'[{{"ParameterName": "PM2.5", "AQI": {aqi}}}]'
    at = lambda day: datetime.datetime(2016, 1, day)
    files = [[(1, "2015-01-01", body(10), at(2)), (1, "2015-01-02", body(30), at(2)),
              (None, "2015-01-01", body(5), None), (2, "never", "[]", at(1))],
             [(1, "2015-01-01", body(50), at(3)), (1, "2015-01-02", body(99), at(1)),
              (None, "2015-01-01", body(6), None), (2, None, body(7), at(1))]]
    schema = "zip int, obs_date string, body string, received_at timestamp"
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/feed/{k}")
        feed = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                .parquet(f"{tmp_path}/feed"))
        service.stream_service_pm25(feed, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    got = changelog.read_current(spark, f"{tmp_path}/out/years", ["zip", "year"])
    everything = spark.createDataFrame(sum(files, []), schema)
    want = A.service_aqi_by_zip_year(A.pm25_from_responses(everything))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert (1, 2015, 40.0, 2) in set(map(tuple, got.collect()))


def test_profile_inputs_sample_is_bounded(spark):
    rows = jobs.profile_inputs(spark, data_dir("sf0.001")).collect()
    for r in rows:
        if r["kind"] == "text":
            assert len(r["values"]) == min(10, r["n_distinct"])
            assert r["values"] == sorted(set(r["values"]))


def test_block_and_score_tables_round_trip(spark):
    out = tempfile.mkdtemp(prefix="blockscore-io-")
    blocks = jobs.merge_blocks(spark, data_dir("odd"))
    io.write_block_table(blocks, f"{out}/blocks")
    back = io.read_block_table(spark, f"{out}/blocks")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, blocks.collect()))
    # 0.03125 is exact in binary, so half up gives 0.0313; 0.12344 gives 0.1234.
    scores = spark.createDataFrame([(1, 0.03125), (2, 0.12344), (3, None)], "block int, score double")
    io.write_score_table(scores, f"{out}/scores")
    lines = sorted(open(f).read() for f in glob.glob(f"{out}/scores/part-*"))
    text = "".join(lines)
    assert "1,0.0313" in text and "2,0.1234" in text and "3," not in text
    assert sorted(map(tuple, io.read_score_table(spark, f"{out}/scores").collect())) == [
        (1, 0.0313), (2, 0.1234)]


def test_pipeline_restarts_to_the_same_outputs(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="blockscore-run-")
    whole = sorted(map(tuple, pipeline.run_block_scoring(spark, d, f"{out}/whole").collect()))
    run = pipeline.BlockScoring(spark, d, f"{out}/stopped")
    assert run.run(stop_after="crime") is None
    assert not os.path.exists(f"{out}/stopped/scores_agg_csv")
    resumed = sorted(map(tuple, pipeline.run_block_scoring(spark, d, f"{out}/stopped").collect()))
    assert resumed == whole
    assert run.stage([run.p("blocks"), run.w("blocks")], lambda: 1 / 0) is False
    model = {r["block"]: r for r in jobs.train_value_model(spark, d).collect()}
    assert {r[0] for r in whole} == set(model)
    for name in ["cleaned_complaints", "blocks", "aqi_gaps", "scores_crime", "scores_error",
                 "data_agg_csv", "scores_agg_csv", "scores_error_csv", "scores_visualization"]:
        assert os.path.exists(f"{out}/whole/{name}/_SUCCESS"), name
    header = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/whole/scores_agg_csv/part-*")))
    assert header.startswith("block,crimeScore,metroScore,airScore,valueScore")
    doc = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/whole/scores_visualization/part-*")))
    marks = xml.dom.minidom.parseString(doc).getElementsByTagName("Placemark")
    lots = spark.read.parquet(f"{d}/tax_lots.parquet").where(L.ring_is_valid("ring")).count()
    assert len(marks) == lots


def test_score_map_numbering(spark):
    lots = pipeline.export_score_map(spark, data_dir("odd")).collect()
    ids = sorted(r["cartodb_id"] for r in lots)
    assert ids == list(range(1, len(lots) + 1))
    ordered = sorted(lots, key=lambda r: r["cartodb_id"])
    keys = [r["bbl"] for r in ordered]
    assert keys == sorted(keys)
    for r in lots:
        assert r["coordinates"].count(" ") + 1 == r["coordinates"].count(",")


def test_clean_raw_inputs_writes_and_counts(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="blockscore-clean-")
    first = {r[0]: tuple(r[1:]) for r in jobs.clean_raw_inputs(spark, d, out).collect()}
    again = {r[0]: tuple(r[1:]) for r in jobs.clean_raw_inputs(spark, d, out).collect()}
    assert first == again
    assert first["cleaned_complaints"][1] == jobs.clean_complaints(spark, d).count()
    assert first["cleaned_entrances"][1] == jobs.clean_entrances(spark, d).count()
    assert first["cleaned_valuations"][0] == spark.read.parquet(f"{d}/valuations.parquet").count()


def test_quarantine_and_incidents_partition_the_input(spark):
    d = data_dir("odd")
    total = spark.read.parquet(f"{d}/complaints.parquet").count()
    assert jobs.weight_incidents(spark, d).count() + jobs.quarantine_complaints(spark, d).count() == total
    lots = spark.read.parquet(f"{d}/tax_lots.parquet").count()
    assert jobs.parse_lots(spark, d).count() + jobs.malformed_lot_rows(spark, d).count() == lots


def test_grid_join_does_not_plan_a_nested_loop(spark):
    plan = jobs.crime_by_block_year(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_current_table_merges_batches_idempotently(spark):
    from blockscore.sources import current_table
    d = data_dir("odd")
    rows = spark.read.parquet(f"{d}/complaints.parquet")
    cols = ["rpt_dt", "ky_cd", "law_cat_cd", "boro_nm", "addr_pct_cd", "latitude", "longitude"]
    path = tempfile.mkdtemp(prefix="blockscore-current-") + "/current"
    early = rows.where("received_at < '2014-01-01'")
    late = rows.where("received_at >= '2014-01-01'")
    current_table.merge_batch(spark, path, late, ["cmplnt_num"], cols)
    current_table.merge_batch(spark, path, early, ["cmplnt_num"], cols)
    merged = current_table.merge_batch(spark, path, late, ["cmplnt_num"], cols)
    want = jobs.latest_complaints(spark, d)
    got = merged.select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert current_table.latest_version(spark, path) == 3


def test_current_valuations_keep_null_years(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="blockscore-current-")
    got = jobs.latest_valuations(spark, d, out)
    again = jobs.latest_valuations(spark, d, out)
    want = jobs.latest_valuations(spark, d)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_pipeline_on_odd_rows_is_stable_on_rerun(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="blockscore-run-") + "/odd"
    first = sorted(map(tuple, pipeline.run_block_scoring(spark, d, out).collect()))
    again = sorted(map(tuple, pipeline.run_block_scoring(spark, d, out).collect()))
    assert first == again
    model = {r["block"]: r["prediction"] for r in jobs.train_value_model(spark, d).collect()}
    assert {r[0] for r in first} == set(model)
    for r in first:
        assert r[5] == pytest.approx(model[r[0]])
