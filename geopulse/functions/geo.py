"""Spherical geometry as Spark Column expressions (JVM-side, whole-stage codegen)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Uses ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` and ``2R·asin(√a)``. ``a`` is capped
    at 1 with ``when`` rather than ``least`` so that a NULL coordinate stays NULL.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Plain-Python twin of :func:`haversine_km`, for small helpers and tests."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi = p2 - p1
    dlmb = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlmb / 2) ** 2
    return 2.0 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))


def rounded_km(distance: Column, digits: int = 6) -> Column:
    """Distance rounded for ranking and output, so that ties are decided by ids, not ULPs."""
    return F.round(distance, digits)
