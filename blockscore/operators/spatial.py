"""Spatial joins on a grid of cells: box and radius joins, and nearest neighbours.

Spark plans a join on an inequality as a nested loop. These operators turn
it into an equi-join: every point falls in exactly one grid cell, every
origin is expanded to the cells its search box touches, the two meet on the
cell, and the exact predicate is applied to the candidates. Each pair then
appears exactly once.

Spark chooses between a broadcast and a shuffle by the measured bytes of each side.
Callers count or spread what shares one coordinate before the join, at every size.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscore.functions.geo import (EARTH_RADIUS_KM, MILES_PER_DEG_LAT, MILES_PER_DEG_LON,
                                      flat_miles, haversine_km)
from blockscore.session import materialize

# Small slack added around every search box so rounding cannot lose a cell.
PAD = 1e-9


def point_cells(points: DataFrame, cell: float, lat: str = "lat", lon: str = "lon",
                wrap_cells: int | None = None) -> DataFrame:
    """Add the grid cell (cy, cx) that holds each point."""
    cx = F.floor(F.col(lon) / F.lit(cell))
    if wrap_cells:
        cx = F.pmod(F.floor((F.col(lon) + F.lit(180.0)) / F.lit(cell)), F.lit(wrap_cells))
    return points.withColumn("cy", F.floor(F.col(lat) / F.lit(cell))).withColumn("cx", cx)


def cover_cells(origins: DataFrame, half_h: Column, half_w: Column, cell: float,
                lat: str = "lat", lon: str = "lon", wrap_cells: int | None = None) -> DataFrame:
    """Expand each origin to every cell touched by its box lat +- half_h, lon +- half_w."""
    la, lo = F.col(lat), F.col(lon)
    ys = F.sequence(F.floor((la - half_h - PAD) / cell), F.floor((la + half_h + PAD) / cell))
    if wrap_cells:
        shifted = lo + F.lit(180.0)
        xs = F.sequence(F.floor((shifted - half_w - PAD) / cell),
                        F.floor((shifted + half_w + PAD) / cell))
        xs = F.array_distinct(F.transform(xs, lambda x: F.pmod(x, F.lit(wrap_cells))))
        xs = F.when(half_w >= 180.0, F.sequence(F.lit(0).cast("bigint"),
                                                 F.lit(wrap_cells - 1).cast("bigint"))).otherwise(xs)
    else:
        xs = F.sequence(F.floor((lo - half_w - PAD) / cell), F.floor((lo + half_w + PAD) / cell))
    return (origins.withColumn("cy", F.explode(ys)).withColumn("cx", F.explode(xs)))


def grid_candidates(origin_cells: DataFrame, points: DataFrame, cell: float,
                    wrap_cells: int | None = None) -> DataFrame:
    """Join points to origin cells on (cy, cx); the caller applies the exact test."""
    pts = point_cells(points, cell, wrap_cells=wrap_cells)
    return pts.join(origin_cells, ["cy", "cx"]).drop("cy", "cx")


def wrap_cell_count(cell: float) -> tuple[float, int]:
    """Adjust a cell size so that a whole number of cells spans 360 degrees."""
    n = max(1, int(round(360.0 / cell)))
    return 360.0 / n, n


# --- nearest neighbour through a pyramid of occupied cells ----------------------

# Cell sizes shrink fourfold from level to level, from this many degrees or unit spheres'
# radii; targets further out share the border cells.
_SPAN = {"flat": 360.0, "sphere": 1.0}
_LEVELS = 12
# The search starts at the finest level with about so many occupied cells, at most.
_TOP_CELLS = 32


def _finite(*cols: str) -> Column:
    return reduce(and_, [F.abs(F.col(c)) < F.lit(math.inf) for c in cols])


def _position(metric: str, lat: str, lon: str) -> Column:
    """A point as an array: in degrees for flat distances, else on the unit sphere."""
    if metric == "flat":
        return F.array(lat, lon)
    phi, lam = F.radians(lat), F.radians(lon)
    return F.array(F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))


def _length(metric: str, sides: list[Column]) -> Column:
    """Length of a line with these ``sides`` along the axes, in miles or unit spheres' radii."""
    if metric == "flat":
        east = F.cos(F.radians("lat")) * F.lit(MILES_PER_DEG_LON)
        sides = [sides[0] * F.lit(MILES_PER_DEG_LAT), sides[1] * east]
    return F.sqrt(sum((s * s for s in sides[1:]), sides[0] * sides[0]))


def _cell(metric: str, level: int) -> Column:
    """The cell of position ``t_p`` at ``level``: one whole number per axis."""
    span = _SPAN[metric]
    inside = F.transform("t_p", lambda x: F.greatest(F.least(x / span, F.lit(1.0)), F.lit(-1.0)))
    return F.transform(inside, lambda x: F.floor(x * float(4 ** level)))


def nearest(origins: DataFrame, targets: DataFrame, key: str, metric: str = "flat",
            per_cell: int = 8, target_cols: tuple[str, ...] = ()) -> DataFrame:
    """Nearest target of every origin, with no distance cut-off.

    origins: ``key``, lat, lon. targets: lat, lon and ``target_cols``.
    metric 'flat' gives miles (longitude scaled at the origin's latitude),
    'sphere' gives great-circle kilometres. The targets' occupied cells form a
    pyramid; each cell knows the box around its targets and one of them. From coarse
    to fine, an origin keeps the cells whose box isn't further away than the nearest
    known target, and only the targets in the last ones are measured. Finest cells
    hold about ``per_cell`` targets. The minimum is taken over (distance,
    *target_cols, lon, lat), so ties are broken by the smallest target columns.
    Returns ``key``, distance, the chosen target's columns, lat and lon prefixed with
    ``t_``: one row per distinct origin, with NULLs when there are no targets or the
    origin has no finite position. Targets without a finite position are left out.
    """
    tcols = [*target_cols, "lon", "lat"]
    t = (targets.select(*[F.col(c).alias(f"t_{c}") for c in tcols])
         .where(_finite("t_lat", "t_lon")).distinct()
         .withColumn("t_p", _position(metric, "t_lat", "t_lon"))
         .persist(StorageLevel.MEMORY_AND_DISK))
    # A small table sizes the pyramid: how many cells of each level are in use.
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), _cell(metric, k).alias("cell"))
                               for k in range(_LEVELS)])).alias("at")
    used = dict(t.select(each).groupBy("at.level").agg(F.approx_count_distinct("at.cell")).collect())
    n = t.count()
    base = origins.select(key, "lat", "lon").distinct()
    located = _finite("lat", "lon") if n else F.lit(False)
    nothing = [F.lit(None).cast("double").alias("distance"),
               *[F.lit(None).cast(t.schema[f"t_{c}"].dataType).alias(f"t_{c}") for c in tcols]]
    lost = base.where(~F.coalesce(located, F.lit(False))).select(key, *nothing)
    if not n:
        t.unpersist()
        return lost

    base.persist(StorageLevel.MEMORY_AND_DISK)
    leaf = next((k for k in range(_LEVELS) if n <= per_cell * used[k]), _LEVELS - 1)
    levels = [leaf]
    while levels[0] > 0 and used[levels[0]] > _TOP_CELLS:
        levels.insert(0, levels[0] - 1)
    axes = range(2 if metric == "flat" else 3)

    def cells(level: int) -> DataFrame:
        return t.groupBy(_cell(metric, level).alias("cell")).agg(
            F.array(*[F.min(F.col("t_p")[i]) for i in axes]).alias("low"),
            F.array(*[F.max(F.col("t_p")[i]) for i in axes]).alias("high"),
            F.min("t_p").alias("one"))

    def near(candidates: DataFrame) -> DataFrame:
        """Origins with the cells that can hold their nearest target."""
        o = F.col("p")
        gap = _length(metric, [F.greatest(F.col("low")[i] - o[i], o[i] - F.col("high")[i], F.lit(0.0))
                               for i in axes])
        known = _length(metric, [F.col("one")[i] - o[i] for i in axes])
        reach = F.min(known).over(Window.partitionBy(key, "lat", "lon"))
        return (candidates.select(key, "lat", "lon", "p", "cell", gap.alias("gap"),
                                  reach.alias("reach"))
                .where(F.col("gap") <= F.col("reach") * (1 + PAD) + PAD)
                .select(key, "lat", "lon", "p", "cell"))

    # The few cells at the top travel as one array, so that no origin is shuffled for them.
    top = cells(levels[0]).select(F.collect_list(F.struct("cell", "low", "high", "one"))).scalar()
    found = near(base.where(located).withColumn("p", _position(metric, "lat", "lon"))
                 .withColumn("top", F.explode(top)).select("*", "top.*"))
    for level in levels[1:]:
        finer = cells(level).withColumn("above", F.transform("cell", lambda x: F.floor(x / 4)))
        found = near(found.withColumnRenamed("cell", "above").join(finer, "above"))
    distance = (flat_miles(F.col("t_lat"), F.col("t_lon"), F.col("lat"), F.col("lon"))
                if metric == "flat" else
                haversine_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon")))
    best = (found.join(t.withColumn("cell", _cell(metric, leaf)), "cell")
            .groupBy(key, "lat", "lon")
            .agg(F.min(F.struct(distance.alias("distance"), *[f"t_{c}" for c in tcols]))
                 .alias("best")))
    result = materialize(best.select(key, "best.*").unionByName(lost))
    base.unpersist()
    t.unpersist()
    return result
