"""Crime totals of crowded cells, of a stream's batches, and blocks that are worked out once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockscore.functions import hull as H
from blockscore.functions import text as X
from blockscore.functions.areas import sums_in_areas
from blockscore.functions.geo import flat_miles_between
from blockscore.operators import clean as C
from blockscore.operators import crime as K
from blockscore.operators import lots as L
from blockscore.sources.tables import SCHEMAS
from tests.helpers import normalized

BLOCKS = [(100001, 40.7, -74.0), (100002, 40.702, -74.004)]


@pytest.fixture(scope="module")
def blocks(spark):
    return spark.createDataFrame(BLOCKS, "block int, lat double, lon double")


@pytest.fixture(scope="module")
def incidents(spark):
    return spark.range(60).select(
        F.col("id").cast("string").alias("cmplnt_num"), (2015 + F.col("id") % 2).cast("int").alias("year"),
        (1 + F.col("id") % 3).cast("int").alias("weight"), (40.7 + F.col("id") % 5 / 1000).alias("lat"),
        F.lit(-74.0).alias("lon"))


@pytest.mark.parametrize("op", [K.crime_by_block_year, K.crime_radius_sweep, K.count_within_km,
                                K.complaint_block_pairs])
def test_slices_of_a_crowded_cell_add_up(monkeypatch, blocks, incidents, op):
    whole = normalized(op(incidents, blocks).collect())
    assert whole
    monkeypatch.setattr(K, "SLICE", 4)
    assert normalized(op(incidents, blocks).collect()) == whole


def test_incidents_are_not_shuffled_to_count_the_slices(spark, blocks, incidents):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = K.crime_by_block_year(incidents, blocks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _boxes_by_hand(lat, lon, area):
    return np.maximum(np.abs(lat - area["b_lat"]) - 0.01, np.abs(lon - area["b_lon"]) - 0.02)


def _circles_by_hand(lat, lon, area):
    return flat_miles_between(lat, lon, area["b_lat"], area["b_lon"]) - 0.7


@pytest.mark.parametrize("excess, per_degree", [(_boxes_by_hand, 1.0), (_circles_by_hand, 104.0)])
def test_sums_look_at_few_of_the_points_around(excess, per_degree):
    rng = np.random.default_rng(5)
    lat, lon = 40 + rng.random(40_000).round(3) / 20, -74 + rng.random(40_000).round(3) / 20
    n, group = rng.integers(1, 4, 40_000), rng.integers(0, 70, 40_000)
    areas = {"b_lat": 40 + rng.random(30) / 20, "b_lon": -74 + rng.random(30) / 20}
    tested = []

    def counted(*args):
        out = excess(*args)
        tested.append(out.size)
        return out
    sums = sums_in_areas(lat, lon, n, group, 70, areas, counted, per_degree)
    for i in range(30):
        held = excess(lat, lon, {k: v[i] for k, v in areas.items()}) <= 0
        assert (sums[i] == np.bincount(group[held], n[held], 70)).all()
    assert sum(tested) < 30 * 40_000 / 4


def test_centroids_are_not_worked_out_again_where_they_are_used(spark):
    lots = spark.createDataFrame([("1000010001", "1", 5, 10001, "(0,0)(2,0)(2,2)(0,2)")],
                                 SCHEMAS["tax_lots"])
    made = L.merge_blocks(lots)
    used = made.where("lat > 0 and lon > 0").select(F.sqrt("lat") * F.col("lat"), F.col("lon") + F.col("lat"))
    sums = [df._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") for df in (made, used)]
    assert sums[0] == sums[1] > 0
    assert made.select("lon", "lat").first() == (1.0, 1.0)


def test_few_points_wait_for_the_hull_of_the_block(monkeypatch, spark):
    corners = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (1.0, 1.0)]
    points = spark.createDataFrame([(corners,), (corners[:4] + [(1.0, 0.5)] * 2,)],
                                   "p array<struct<lon:double,lat:double>>")
    sizes = H.with_hull_arrow(points, "p", "hull", above=5).select(F.size("p"), F.size("hull")).collect()
    assert sorted(map(tuple, sizes)) == [(5, 5), (6, 4)]
    lots = spark.createDataFrame(
        [(f"100001{lot:04d}", "1", 5, 10001, f"({lot % 7},{lot % 5})({lot % 7 + 1},{lot % 5})({lot % 7},{lot % 5 + 2})")
         for lot in range(0, 900, 30)], SCHEMAS["tax_lots"])
    merged = normalized(L.merge_blocks(lots).collect())
    monkeypatch.setattr(L, "FEW_POINTS", 0)
    assert normalized(L.merge_blocks(lots).collect()) == merged


def test_usual_numbers_are_read_without_a_pattern(spark):
    texts = ["2015", "40.7", "-74.05", "-.5", "5.", "1e5", "0x1p3", "-0X1p3", "5d", "NaN", " 5", "5\x01", "+5", "1/2",
             "1.5.5", "-", "", None, "2147483648"]
    c = F.col("c")
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(
        c, X.read_int(c).alias("i"), F.when(c.rlike(X.INT_PATTERN), c.try_cast("int")).alias("int"),
        X.read_double(c).alias("d"), F.when(c.rlike(X.DECIMAL_PATTERN), c.try_cast("double")).alias("double"),
        X._bare(c, "-", "xX").alias("bare")).collect()
    assert [(r.i, r.d) for r in rows] == [(r.int, r.double) for r in rows]
    assert all(r.bare for r in rows[:4]) and not any(r.bare for r in rows[6:12])


def _complaint(number, category):
    # A complaint made up for these tests.
    return dict.fromkeys(SCHEMAS["complaints"].names) | {
        "cmplnt_num": number, "rpt_dt": "01/02/2015", "ky_cd": "101", "law_cat_cd": category,
        "boro_nm": "BRONX", "addr_pct_cd": "40", "latitude": "40.7", "longitude": "-74.0"}


def test_texts_of_incidents_are_read_once(spark):
    raw = spark.createDataFrame([_complaint("1", "FELONY")], SCHEMAS["complaints"])
    made = C.incidents_from_raw(raw)
    used = made.select(F.floor(F.col("lat") * F.col("lat")), F.col("lat") + F.col("lon"))
    reads = [df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") for df in (made, used)]
    assert reads == [3, 3]
    assert [tuple(r) for r in made.collect()] == [("1", 2015, 3, 40.7, -74.0)]
