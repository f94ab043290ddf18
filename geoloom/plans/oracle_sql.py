"""Helpers that write DuckDB SQL text for the reference SQL of the queries.

The reference SQL states what a query returns in plain SQL over the same
tables, by a different route from the Spark plan (bit by bit bisection
instead of integer interleaving, cross products instead of cell joins), and
the tests compare the two.
"""

from __future__ import annotations

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def duck_valid(lon: str, lat: str) -> str:
    return (f"({lon} IS NOT NULL AND {lat} IS NOT NULL AND NOT isnan({lon}) "
            f"AND NOT isnan({lat}) AND {lon} BETWEEN -180 AND 180 "
            f"AND {lat} BETWEEN -90 AND 90)")


def duck_geohash(lon: str, lat: str, precision: int) -> str:
    """Geohash by bisection: bit k of an axis is floor(frac * 2^(k+1)) mod 2."""
    chars = []
    lon_k = lat_k = 0
    bits = []
    for k in range(5 * precision):
        if k % 2 == 0:
            bits.append(f"(LEAST(floor(({lon} + 180.0) / 360.0 * {2 ** (lon_k + 1)}.0), "
                        f"{2 ** (lon_k + 1) - 1})::BIGINT % 2)")
            lon_k += 1
        else:
            bits.append(f"(LEAST(floor(({lat} + 90.0) / 180.0 * {2 ** (lat_k + 1)}.0), "
                        f"{2 ** (lat_k + 1) - 1})::BIGINT % 2)")
            lat_k += 1
    for i in range(precision):
        val = " + ".join(f"{bits[5 * i + j]} * {2 ** (4 - j)}" for j in range(5))
        chars.append(f"substr('{GEOHASH_ALPHABET}', 1 + ({val})::INTEGER, 1)")
    return "(" + " || ".join(chars) + ")"


def duck_geohash_wkt(lon: str, lat: str, precision: int) -> str:
    """Closed WKT rectangle of the geohash cell, printed exactly."""
    lb, yb = (5 * precision + 1) // 2, 5 * precision // 2
    dec = 9
    w, h = 360.0 / 2 ** lb, 180.0 / 2 ** yb
    x0 = f"(-180.0 + LEAST(floor(({lon} + 180.0) / {w!r}), {2 ** lb - 1}) * {w!r})"
    y0 = f"(-90.0 + LEAST(floor(({lat} + 90.0) / {h!r}), {2 ** yb - 1}) * {h!r})"
    x1, y1 = f"({x0} + {w!r})", f"({y0} + {h!r})"
    x0, y0, x1, y1 = (f"round({v}, {dec})" for v in (x0, y0, x1, y1))
    f = f"%.{dec}f %.{dec}f"
    return (f"printf('POLYGON (({f}, {f}, {f}, {f}, {f}))', {x0}, {y0}, {x1}, {y0}, "
            f"{x1}, {y1}, {x0}, {y1}, {x0}, {y0})")


def duck_haversine_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (f"(2 * 6371008.8 * asin(sqrt(least(1.0, "
            f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
            f"cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")


LATEST_REQUESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
  FROM service_requests) WHERE rn = 1
"""
