"""Distances on a spherical earth and length units.

All measures use a sphere of radius 6,371,008.8 m (the mean earth radius)
with great-circle edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8

# Metres per unit of length.
LENGTH_UNITS = {
    "m": 1.0,
    "km": 1000.0,
    "ft": 0.3048,
    "mi": 1609.344,
}
# Square metres per unit of area.
AREA_UNITS = {
    "sq m": 1.0,
    "sq km": 1.0e6,
    "sq ft": 0.3048 ** 2,
    "sq mi": 1609.344 ** 2,
}


def metres(value: float, unit: str) -> float:
    """Convert a length to metres; an unknown unit raises before any job runs."""
    try:
        return float(value) * LENGTH_UNITS[unit.lower()]
    except KeyError:
        raise ValueError(f"unknown length unit {unit!r}") from None


def unit_factor(unit: str) -> float:
    return metres(1.0, unit)


def area_factor(unit: str) -> float:
    try:
        return AREA_UNITS[unit.lower()]
    except KeyError:
        raise ValueError(f"unknown area unit {unit!r}") from None


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def radius_degrees(radius_m: float) -> float:
    """Latitude span of a distance along a meridian."""
    return math.degrees(radius_m / EARTH_RADIUS_M)


def lon_half_span_deg(lat, radius_m: float) -> Column:
    """Half the longitude span of a circle of ``radius_m`` around latitude ``lat``.

    asin(sin(r/R) / cos(lat)); 180 when the circle reaches a pole.
    """
    lat = _col(lat)
    ang = radius_m / EARTH_RADIUS_M
    ratio = F.lit(math.sin(ang)) / F.cos(F.radians(lat))
    reaches_pole = (F.abs(lat) + F.lit(math.degrees(ang)) >= F.lit(90.0)) | (ratio >= 1.0)
    return F.when(reaches_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))


# --- unit vectors and segment distances --------------------------------------

def unit_vector(lon: Column, lat: Column) -> Column:
    """struct<x, y, z> of a point on the unit sphere."""
    lmb, phi = F.radians(lon), F.radians(lat)
    return F.struct((F.cos(phi) * F.cos(lmb)).alias("x"),
                    (F.cos(phi) * F.sin(lmb)).alias("y"),
                    F.sin(phi).alias("z"))


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1],
            a[2] * b[0] - a[0] * b[2],
            a[0] * b[1] - a[1] * b[0])


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _norm(a):
    return F.sqrt(_dot(a, a))


def _angle(a, b):
    return F.atan2(_norm(_cross(a, b)), _dot(a, b))


def _vec(v):
    return (v["x"], v["y"], v["z"])


def point_arc_angle(p, a, b) -> Column:
    """Angle (radians) from unit vector p to the great-circle arc a-b.

    Each argument is a struct<x, y, z>. When the foot of the perpendicular
    falls outside the arc, the nearer endpoint decides.
    """
    p, a, b = _vec(p), _vec(a), _vec(b)
    n = _cross(a, b)
    nn = _norm(n)
    pa, pb = _angle(p, a), _angle(p, b)
    ends = F.least(pa, pb)
    # Foot of the perpendicular from p on the great circle through a and b.
    pn = _dot(p, n)
    foot = tuple(p[i] - n[i] * pn / (nn * nn) for i in range(3))
    inside = (_dot(_cross(a, foot), n) >= 0) & (_dot(_cross(foot, b), n) >= 0)
    across = F.asin(F.least(F.abs(pn) / nn, F.lit(1.0)))
    return F.when(nn < F.lit(1e-15), pa).when(inside, across).otherwise(ends)
