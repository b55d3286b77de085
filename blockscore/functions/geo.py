"""Distance expressions over (lat, lon) columns in decimal degrees."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Miles per degree of latitude, and per degree of longitude at the equator,
# as the flat local approximation of the scoring model uses them.
MILES_PER_DEG_LAT = 68.6864
MILES_PER_DEG_LON = 69.1710
# Mean Earth radius in kilometres for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def flat_miles(lat_p: Column, lon_p: Column, lat_o: Column, lon_o: Column) -> Column:
    """Flat distance in miles, the longitude scale taken at the origin's latitude."""
    dlat = (lat_p - lat_o) * F.lit(MILES_PER_DEG_LAT)
    dlon = (lon_p - lon_o) * F.cos(F.radians(lat_o)) * F.lit(MILES_PER_DEG_LON)
    return F.sqrt(dlat * dlat + dlon * dlon)


def flat_miles_between(lat_p: np.ndarray, lon_p: np.ndarray, lat_o: np.ndarray,
                       lon_o: np.ndarray) -> np.ndarray:
    """``flat_miles`` over arrays of points and origins."""
    dlat = (lat_p - lat_o) * MILES_PER_DEG_LAT
    dlon = (lon_p - lon_o) * np.cos(np.radians(lat_o)) * MILES_PER_DEG_LON
    return np.sqrt(dlat * dlat + dlon * dlon)


def box_half_height(miles: float) -> float:
    """Half height in degrees of latitude of a box of half size ``miles``."""
    return miles / MILES_PER_DEG_LAT


def box_half_width(miles: float | Column, lat_o: Column) -> Column:
    """Half width in degrees of longitude at the origin's latitude."""
    return F.lit(miles) / (F.lit(MILES_PER_DEG_LON) * F.cos(F.radians(lat_o)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def haversine_km_between(lat_o: np.ndarray, lon_o: np.ndarray, lat_p: np.ndarray,
                         lon_p: np.ndarray, radius_km: float = EARTH_RADIUS_KM) -> np.ndarray:
    """``haversine_km`` over arrays of origins and points."""
    p1, p2 = np.radians(lat_o), np.radians(lat_p)
    dlmb = np.radians(lon_p) - np.radians(lon_o)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlmb / 2) ** 2
    return 2.0 * radius_km * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))


def cap_half_height_deg(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Degrees of latitude spanned by a spherical cap of radius ``km``."""
    return math.degrees(min(km / radius_km, math.pi))


def cap_half_width_deg(km: float, lat_o: Column,
                       radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Degrees of longitude spanned by a spherical cap around the origin.

    The widest point of the cap is at ``asin(sin(d) / cos(lat))``; when the
    cap reaches a pole every longitude is covered (180 degrees)."""
    d = km / radius_km
    ratio = F.lit(math.sin(min(d, math.pi / 2))) / F.cos(F.radians(lat_o))
    return F.when((ratio >= 1.0) | F.lit(d >= math.pi / 2), F.lit(180.0)) \
        .otherwise(F.degrees(F.asin(ratio)))
