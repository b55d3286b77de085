"""Crime around blocks: incidents within a box or circle around block centroids.

The box of radius r around a block centroid is inclusive and its width uses
the block's latitude: abs(dlat) <= r/68.6864 and
abs(dlon) <= r/(69.1710*cos(lat_b)). An incident counts for every block
whose box holds it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscore.functions.areas import Excess, sums_in_areas
from blockscore.functions.geo import (EARTH_RADIUS_KM, MILES_PER_DEG_LAT, MILES_PER_DEG_LON,
                                      box_half_height, box_half_width,
                                      cap_half_height_deg, cap_half_width_deg, flat_miles_between,
                                      haversine_km_between)
from blockscore.functions.text import borough_of_block, strip
from blockscore.operators import spatial as S

DEFAULT_RADIUS_MILES = 0.5
# Incidents of a grid cell that are compared with its boxes in one task.
SLICE = 200_000
CATEGORY_NAMES = {1: "MISDEMEANOR", 2: "VIOLATION", 3: "FELONY"}


def _block_origins(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon")) \
        .where(F.col("b_lat").isNotNull() & F.col("b_lon").isNotNull())


def box_cells(blocks: DataFrame, radius: float) -> tuple[DataFrame, float]:
    """The grid cells that each block's box of ``radius`` touches, and their size."""
    half_h = box_half_height(radius)
    cells = S.cover_cells(_block_origins(blocks), F.lit(half_h),
                          box_half_width(radius, F.col("b_lat")), 2.0 * half_h,
                          lat="b_lat", lon="b_lon")
    return cells, 2.0 * half_h


def _meet(points: DataFrame, boxes: DataFrame, cell: float,
          wrap_cells: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Place points, and boxes of ``half_h`` and ``half_w``, in the grid cells where they meet.

    A cell with more than ``SLICE`` points is cut into slices, each with all of the cell's
    boxes, so that no task gets a crowded cell or coordinate whole."""
    placed = S.point_cells(points, cell, wrap_cells=wrap_cells)
    # One row for every SLICE points at most, so that no point is shuffled to learn its slice.
    crowded = F.broadcast(placed.groupBy("cy", "cx")
                          .agg(F.ceil(F.count(F.lit(1)) / SLICE).alias("slices"))
                          .where(F.col("slices") > 1))
    number = F.when(F.col("slices") > 1, F.pmod(F.xxhash64(*points.columns), F.col("slices")))
    cells = S.cover_cells(boxes, F.col("half_h"), F.col("half_w"), cell, lat="b_lat", lon="b_lon",
                          wrap_cells=wrap_cells)
    zero = F.lit(0).cast("bigint")
    numbers = F.sequence(zero, F.coalesce(F.col("slices") - 1, zero))
    return (placed.join(crowded, ["cy", "cx"], "left")
            .withColumn("slice", F.coalesce(number, zero)).drop("slices"),
            cells.join(crowded, ["cy", "cx"], "left")
            .withColumn("slice", F.explode(numbers)).drop("slices"))


def _boxes(blocks: DataFrame, radii: tuple[float, ...]) -> DataFrame:
    """A box around every block for each of ``radii``, with half its height and width."""
    radius = F.col("radius")
    return (_block_origins(blocks)
            .withColumn("radius", F.explode(F.array(*[F.lit(float(r)) for r in radii])))
            .withColumn("half_h", radius / F.lit(MILES_PER_DEG_LAT))
            .withColumn("half_w", box_half_width(radius, F.col("b_lat"))))


def _out_of_box(lat: np.ndarray, lon: np.ndarray, box: dict[str, np.ndarray]) -> np.ndarray:
    return np.maximum(np.abs(lat - box["b_lat"]) - box["half_h"],
                      np.abs(lon - box["b_lon"]) - box["half_w"])


def _sums_within(points: DataFrame, boxes: DataFrame, cell: float, keys: list[str],
                 by: list[str], excess: Excess = _out_of_box, per_degree: float = 1.0,
                 wrap_cells: int | None = None) -> DataFrame:
    """Sum of the points' ``n`` for ``keys`` of the boxes and ``by`` of the points in them.

    Where boxes and points meet in a grid cell of size ``cell``, whole parts of the cell are
    added at once (see ``functions.areas``), so that pairs never become rows and the work
    doesn't grow with their number. ``excess`` and ``per_degree`` describe other shapes that
    lie in the boxes."""
    placed, copies = _meet(points, boxes, cell, wrap_cells)
    cut = placed.select("cy", "cx", "slice", "lat", "lon", *by, "n")

    def sums(held: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if held.empty or around.empty:
            return pd.DataFrame(columns=[*keys, *by, "n"])
        groups = held[by].drop_duplicates()
        code = (held.groupby(by, sort=False).ngroup().to_numpy() if by
                else np.zeros(len(held), dtype=int))
        areas = {c: around[c].to_numpy() for c in ("b_lat", "b_lon", "half_h", "half_w")}
        totals = sums_in_areas(*(held[c].to_numpy() for c in ("lat", "lon", "n")), code,
                               len(groups) if by else 1, areas, excess, per_degree)
        row, group = totals.nonzero()
        out = around[keys].iloc[row].reset_index(drop=True)
        for c in by:
            out[c] = groups[c].to_numpy()[group]
        return out.assign(n=totals[row, group].astype("int64"))

    schema = T.StructType([*[boxes.schema[k] for k in keys], *[points.schema[c] for c in by],
                           T.StructField("n", T.LongType())])
    parts = (cut.groupBy("cy", "cx", "slice").cogroup(copies.groupBy("cy", "cx", "slice"))
             .applyInPandas(sums, schema))
    return parts.groupBy(*keys, *by).agg(F.sum("n").alias("n"))


def _sums_by_block(incidents: DataFrame, blocks: DataFrame, radius: float, by: list[str],
                   n: Column, excess: Excess = _out_of_box, per_degree: float = 1.0) -> DataFrame:
    """Sum of ``n`` over the incidents within the box of each block, per ``by``."""
    return _sums_within(incidents.withColumn("n", n), _boxes(blocks, (radius,)),
                        2.0 * box_half_height(radius), ["block"], by, excess, per_degree)


def complaint_block_pairs(incidents: DataFrame, blocks: DataFrame,
                          radius: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Every (incident row, block) whose box holds the incident: block, cmplnt_num, year, weight."""
    # With a quarter of the box's height as cell size, most candidates are in the box.
    placed, copies = _meet(incidents.select("cmplnt_num", "year", "weight", "lat", "lon"),
                           _boxes(blocks, (radius,)), box_half_height(radius) / 2)
    return (placed.join(copies, ["cy", "cx", "slice"])
            .where((F.abs(F.col("lat") - F.col("b_lat")) <= F.col("half_h"))
                   & (F.abs(F.col("lon") - F.col("b_lon")) <= F.col("half_w")))
            .select("block", "cmplnt_num", "year", "weight"))


def crime_by_block_category(incidents: DataFrame, blocks: DataFrame,
                            radius: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Incident count and weight per (block, year, category) within the box."""
    counts = _sums_by_block(incidents, blocks, radius, ["year", "weight"], F.lit(1))
    names = F.create_map(*[x for k, v in CATEGORY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return counts.select("block", "year", F.element_at(names, F.col("weight")).alias("category"),
                         F.col("n").alias("incidents"), (F.col("n") * F.col("weight")).alias("total"))


def crime_by_block_year(incidents: DataFrame, blocks: DataFrame,
                        radius: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Sum of incident weights per (block, year) within the box around each block."""
    return (_sums_by_block(incidents, blocks, radius, ["year"], F.col("weight"))
            .withColumnRenamed("n", "total"))


def crime_by_block_hour(incidents: DataFrame, blocks: DataFrame,
                        radius: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Incident count and weight per (block, hour of occurrence) within the box.

    ``incidents`` carry an ``hour`` column (0-23)."""
    counts = _sums_by_block(incidents.where(F.col("hour").isNotNull()), blocks, radius,
                            ["hour", "weight"], F.lit(1))
    return (counts.groupBy("block", "hour")
            .agg(F.sum("n").alias("incidents"),
                 F.sum(F.col("weight") * F.col("n")).cast("bigint").alias("total")))


def crime_radius_sweep(incidents: DataFrame, blocks: DataFrame,
                       radii: tuple[float, ...] = (0.25, 0.5, 1.0)) -> DataFrame:
    """crime_by_block_year for several radii from one pass over the incidents."""
    sums = _sums_within(incidents.withColumn("n", F.col("weight")), _boxes(blocks, radii),
                        2.0 * box_half_height(max(radii)), ["radius", "block"], ["year"])
    return sums.withColumnRenamed("n", "total")


def crime_within_circle(incidents: DataFrame, blocks: DataFrame,
                        radius: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Weights per (block, year) of incidents within ``radius`` flat miles of the centroid."""
    def excess(lat, lon, box):
        return flat_miles_between(lat, lon, box["b_lat"], box["b_lon"]) - radius
    # A degree is longest along the equator; the diagonal of a square is less than 1.5 sides.
    return (_sums_by_block(incidents, blocks, radius, ["year"], F.col("weight"), excess,
                           1.5 * MILES_PER_DEG_LON)
            .withColumnRenamed("n", "total"))


def count_within_km(points: DataFrame, blocks: DataFrame, km: float = 1.0) -> DataFrame:
    """Points at great-circle distance <= km of each block centroid; 0 if none.

    The search box spans the spherical cap (wider in longitude away from the
    equator) and wraps at +-180 degrees."""
    def excess(lat, lon, box):
        return haversine_km_between(box["b_lat"], box["b_lon"], lat, lon) - km
    half_h = cap_half_height_deg(km)
    cell, n_wrap = S.wrap_cell_count(max(2.0 * half_h, 1e-6))
    boxes = (_block_origins(blocks).withColumn("half_h", F.lit(half_h))
             .withColumn("half_w", cap_half_width_deg(km, F.col("b_lat"))))
    counts = _sums_within(points.withColumn("n", F.lit(1)), boxes, cell, ["block"], [], excess,
                          1.5 * math.radians(EARTH_RADIUS_KM), wrap_cells=n_wrap)
    return (blocks.select("block").join(counts, "block", "left")
            .select("block", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def mean_over_years(series: DataFrame, value: str, out: str) -> DataFrame:
    """Unweighted mean per block over the years present for it."""
    return series.groupBy("block").agg(F.avg(value).alias(out))


def crime_factor(by_block_year: DataFrame) -> DataFrame:
    return mean_over_years(by_block_year, "total", "crime")


def crime_trend(by_block_year: DataFrame) -> DataFrame:
    """Least-squares slope of each block's yearly totals over the years present
    (total per year); NULL with fewer than two years. years = years present."""
    return (by_block_year.groupBy("block")
            .agg(F.count(F.lit(1)).alias("years"),
                 F.regr_slope(F.col("total").cast("double"), F.col("year").cast("double"))
                 .alias("slope")))


def crime_by_precinct_year(incidents: DataFrame) -> DataFrame:
    """Incident count and weight per (trimmed precinct, year); incidents carry addr_pct_cd."""
    return (incidents.groupBy(strip("addr_pct_cd").alias("precinct"), "year")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.sum("weight").cast("bigint").alias("total")))


def top_blocks_by_borough(factor: DataFrame, value: str, k: int = 10) -> DataFrame:
    """The k blocks with the highest ``value`` per borough, ties by block ascending.

    The filter on row_number lets Spark keep only k rows per borough and task
    before the shuffle, so no task ever holds a whole borough."""
    w = Window.partitionBy("borough").orderBy(F.col(value).desc(), F.col("block").asc())
    return (factor.withColumn("borough", borough_of_block("block"))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("borough", F.col("rank").cast("int").alias("rank"), "block", value))
