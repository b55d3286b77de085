"""Convex hulls by monotone chain, and polygon areas and centroids as array expressions.

Spark does all grouping; the chain runs per row over Arrow batches. Turn tests use
whole numbers (``scale`` units per degree), so collinear points are recognised exactly
and corners that differ in the twelfth decimal are told apart.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCALE = 10 ** 12


def _shoelace_terms(hull: Column):
    """Per edge i -> i+1 (wrapping), relative to the first corner."""
    n = F.size(hull)
    o = F.element_at(hull, 1)

    def rel(i):
        p = F.element_at(hull, i)
        return p["lon"] - o["lon"], p["lat"] - o["lat"]

    def term(i):
        j = F.when(i == n, F.lit(1)).otherwise(i + 1)
        xi, yi = rel(i)
        xj, yj = rel(j)
        return xi, yi, xj, yj, xi * yj - xj * yi
    return n, o, term


def polygon_area(hull: Column) -> Column:
    """Area of a simple polygon given as array<struct<lon,lat>> (0 below 3 corners)."""
    n, _, term = _shoelace_terms(hull)
    twice = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0.0),
                        lambda acc, i: acc + term(i)[4])
    return F.when(n < 3, F.lit(0.0)).otherwise(F.abs(twice) / 2.0)


def polygon_centroid(hull: Column) -> Column:
    """Area-weighted centroid struct<lon,lat> of a polygon.

    Coordinates are taken relative to the first corner before the shoelace
    sums so that the cancellation of large products loses no digits. Below
    three corners (zero area) the mean of the corners is used."""
    n, o, term = _shoelace_terms(hull)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    init = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def add(acc, i):
        xi, yi, xj, yj, c = term(i)
        return F.struct((acc["a"] + c).alias("a"),
                        (acc["cx"] + (xi + xj) * c).alias("cx"),
                        (acc["cy"] + (yi + yj) * c).alias("cy"))
    s = F.aggregate(idx, init, add)
    mean_lon = F.aggregate(hull, F.lit(0.0), lambda acc, p: acc + p["lon"]) / n
    mean_lat = F.aggregate(hull, F.lit(0.0), lambda acc, p: acc + p["lat"]) / n

    def centre(s):
        flat = (n < 3) | (s["a"] == 0)
        return F.struct(
            F.when(flat, mean_lon).otherwise(o["lon"] + s["cx"] / (F.lit(3.0) * s["a"])).alias("lon"),
            F.when(flat, mean_lat).otherwise(o["lat"] + s["cy"] / (F.lit(3.0) * s["a"])).alias("lat"))
    # As a lambda's argument the sums are worked out once, not at each use.
    return F.transform(F.array(s), centre)[0]


def _hull_corners(lons, lats, scale: int):
    # Plain numbers: single elements of NumPy arrays are many times slower.
    units = [map(round, (a * scale).tolist()) for a in (lons, lats)]
    pts = sorted(set(zip(*units, lons.tolist(), lats.tolist())))
    if len(pts) <= 1:
        return pts

    def chain(seq):
        out = []
        for p in seq:
            while len(out) >= 2 and ((out[-1][0] - out[-2][0]) * (p[1] - out[-2][1])
                                     - (out[-1][1] - out[-2][1]) * (p[0] - out[-2][0])) <= 0:
                out.pop()
            out.append(p)
        return out
    lower, upper = chain(pts), chain(reversed(pts))
    return lower[:-1] + upper[:-1]


def hull_udf(scale: int = DEFAULT_SCALE):
    """pandas UDF (lon array, lat array) -> array of the hull's corners."""
    @F.pandas_udf("array<struct<lon:double,lat:double>>")
    def hull(lon: pd.Series, lat: pd.Series) -> pd.Series:
        return pd.Series([None if xs is None or ys is None else
                          [{"lon": c[2], "lat": c[3]} for c in _hull_corners(xs, ys, scale)]
                          for xs, ys in zip(lon, lat)], dtype=object)
    return hull


def with_hull_arrow(df, points: str, out: str, scale: int = DEFAULT_SCALE, above: int = 0):
    """Add column ``out`` (array<struct<lon,lat>>) with the hull of ``points``.

    Up to ``above`` points are kept as they are, for partial hulls that are merged later."""
    many = F.when(F.size(points) > above, F.col(points)) if above else F.col(points)
    hull = hull_udf(scale)(many["lon"], many["lat"])
    return df.withColumn(out, F.coalesce(hull, F.col(points)) if above else hull)
