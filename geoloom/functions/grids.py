"""Grid cell IDs and outlines as native Spark expressions.

Three grids are supported: the standard base-32 geohash, Web Mercator
quadkeys, and a pointy-top hexagon grid laid on Web Mercator. Every function
takes and returns Columns, so binning stays inside whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash alphabet: base 32 without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MERCATOR_MAX_LAT = 85.05112878
EARTH_RADIUS_MERCATOR_M = 6378137.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(text) -> Column:
    """A double from decimal text, spaces around it allowed; null for any other text.

    A cast alone would also read type suffixes and hexadecimal numbers.
    """
    text = F.trim(text)
    plain = text.rlike(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$")
    return F.when(plain, text.try_cast("double"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def valid_point(lon, lat) -> Column:
    """True when both coordinates are non-null, not NaN and in range."""
    lon, lat = _col(lon), _col(lat)
    return (lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
            & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0))


def _bisect_index(v: Column, lo: float, span: float, bits: int) -> Column:
    """Index of ``v`` among 2**bits equal intervals of [lo, lo + span].

    Equal to repeated bisection: the estimate from division is corrected
    against the exact interval edges, which are exact doubles.
    """
    n = 1 << bits
    width = span / n
    top = F.lit(n - 1).cast("long")
    est = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)),
                             F.lit(0).cast("long")), top)
    edge = F.lit(lo) + est.cast("double") * F.lit(width)
    fixed = (F.when(v < edge, est - 1)
             .when(v >= edge + F.lit(width), est + 1)
             .otherwise(est))
    return F.least(F.greatest(fixed, F.lit(0).cast("long")), top)


def _geohash_bits(precision: int) -> tuple[int, int]:
    total = 5 * precision
    return (total + 1) // 2, total // 2


# Standard base-32 digits as conv() writes them, in the order of the
# geohash alphabet above.
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _spread(i: Column) -> Column:
    """Bits of ``i`` moved to even positions: its binary digits read in base 4."""
    return F.conv(F.bin(i), 4, 10).cast("long")


def geohash(lon, lat, precision: int) -> Column:
    """Standard base-32 geohash of a point, longitude bit first.

    The cell indexes come from exact bisection; their bits are interleaved by
    reading each binary string in base 4, and the code is written in base 32.
    Null when the point is not valid.
    """
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be 1 to 12")
    lon, lat = _col(lon), _col(lat)
    lon_bits, lat_bits = _geohash_bits(precision)
    xs = _spread(_bisect_index(lon, -180.0, 360.0, lon_bits))
    ys = _spread(_bisect_index(lat, -90.0, 180.0, lat_bits))
    if lon_bits == lat_bits:
        code = F.lit(2) * xs + ys
    else:
        code = xs + F.lit(2) * ys
    text = F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0")
    return F.when(valid_point(lon, lat),
                  F.translate(text, BASE32_DIGITS, GEOHASH_ALPHABET))


def geohash_bounds(gh, precision: int) -> Column:
    """Exact rectangle of a geohash of the given precision.

    Returns struct<xmin, ymin, xmax, ymax>; null for a null ID.
    """
    gh = F.lower(_col(gh))
    lon_bits, lat_bits = _geohash_bits(precision)
    code = F.conv(F.translate(gh, GEOHASH_ALPHABET, BASE32_DIGITS), 32, 10).cast("long")
    if lon_bits != lat_bits:
        code = code * F.lit(2)
    # Each base-4 digit now holds one (longitude bit, latitude bit) pair.
    pairs = F.lpad(F.conv(code.cast("string"), 10, 4), lon_bits, "0")
    xi = F.conv(F.translate(pairs, "0123", "0011"), 2, 10).cast("long")
    ybits = F.substring(F.translate(pairs, "0123", "0101"), 1, lat_bits)
    yi = F.conv(ybits, 2, 10).cast("long")
    w = 360.0 / (1 << lon_bits)
    h = 180.0 / (1 << lat_bits)
    xmin = F.lit(-180.0) + xi.cast("double") * F.lit(w)
    ymin = F.lit(-90.0) + yi.cast("double") * F.lit(h)
    ok = gh.isNotNull() & (F.length(gh) == precision)
    return F.when(ok, F.struct(xmin.alias("xmin"), ymin.alias("ymin"),
                               (xmin + F.lit(w)).alias("xmax"),
                               (ymin + F.lit(h)).alias("ymax")))


def geohash_exact_decimals(precision: int) -> int:
    """Decimal places that print every corner of a geohash cell exactly.

    Cell widths are 45 / 2**(bits - 3) and 45 / 2**(bits - 2) degrees.
    """
    lon_bits, lat_bits = _geohash_bits(precision)
    return max(lon_bits - 3, lat_bits - 2, 1)


def geohash_bounds_any(gh) -> Column:
    """Rectangle of a geohash of any precision from 1 to 12."""
    gh = _col(gh)
    out = None
    for p in range(1, 13):
        branch = geohash_bounds(gh, p)
        out = (F.when(F.length(gh) == p, branch) if out is None
               else out.when(F.length(gh) == p, branch))
    return out


def rectangle_wkt(xmin: Column, ymin: Column, xmax: Column, ymax: Column,
                  decimals: int = 9) -> Column:
    """Closed WKT POLYGON of a rectangle, counter-clockwise from the SW corner."""
    fmt = f"%.{decimals}f %.{decimals}f"

    def pt(x, y):
        # Round first so that printing never meets a decimal tie.
        return F.format_string(fmt, F.round(x, decimals), F.round(y, decimals))
    coords = F.concat_ws(", ", pt(xmin, ymin), pt(xmax, ymin), pt(xmax, ymax),
                         pt(xmin, ymax), pt(xmin, ymin))
    return F.concat(F.lit("POLYGON (("), coords, F.lit("))"))


def bounds_wkt(bounds: Column, decimals: int = 9) -> Column:
    return F.when(bounds.isNotNull(), rectangle_wkt(
        bounds["xmin"], bounds["ymin"], bounds["xmax"], bounds["ymax"],
        decimals))


# --- Web Mercator square cells (quadkeys) ---------------------------------

def _clamped_lat_rad(lat: Column) -> Column:
    return F.radians(F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)),
                             F.lit(MERCATOR_MAX_LAT)))


def tile_xy(lon, lat, level: int) -> tuple[Column, Column]:
    """Web Mercator tile column and row at ``level``, clamped to the grid."""
    lon, lat = _col(lon), _col(lat)
    n = float(1 << level)
    phi = _clamped_lat_rad(lat)
    x = F.floor((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(n))
    y = F.floor((F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi))
                 / F.lit(math.pi)) / F.lit(2.0) * F.lit(n))
    top = F.lit(int(n) - 1).cast("long")
    zero = F.lit(0).cast("long")
    return (F.least(F.greatest(x, zero), top), F.least(F.greatest(y, zero), top))


def quadkey(lon, lat, level: int) -> Column:
    """Quadkey of a point: one digit per level, x bit + 2 * y bit, MSB first.

    The binary strings of the tile column and row, read in base 4, give the
    digit sum directly.
    """
    if not 1 <= level <= 30:
        raise ValueError("quadkey level must be 1 to 30")
    x, y = tile_xy(lon, lat, level)
    code = _spread(x) + F.lit(2) * _spread(y)
    return F.when(valid_point(lon, lat),
                  F.lpad(F.conv(code.cast("string"), 10, 4), level, "0"))


def quadkey_tile(qk, level: int) -> tuple[Column, Column]:
    qk = _col(qk)
    x = F.conv(F.translate(qk, "0123", "0101"), 2, 10).cast("long")
    y = F.conv(F.translate(qk, "0123", "0011"), 2, 10).cast("long")
    return x, y


def _tile_lat(y: Column, n: float) -> Column:
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * y / F.lit(n)))))


def quadkey_bounds(qk, level: int) -> Column:
    """struct<xmin, ymin, xmax, ymax> of a quadkey tile in degrees."""
    qk = _col(qk)
    x, y = quadkey_tile(qk, level)
    n = float(1 << level)
    xd, yd = x.cast("double"), y.cast("double")
    return F.when(qk.isNotNull() & (F.length(qk) == level), F.struct(
        (xd / F.lit(n) * F.lit(360.0) - F.lit(180.0)).alias("xmin"),
        _tile_lat(yd + F.lit(1.0), n).alias("ymin"),
        ((xd + F.lit(1.0)) / F.lit(n) * F.lit(360.0) - F.lit(180.0)).alias("xmax"),
        _tile_lat(yd, n).alias("ymax")))


# --- Web Mercator projection -----------------------------------------------

def to_mercator(lon, lat) -> tuple[Column, Column]:
    """EPSG:4326 degrees to EPSG:3857 metres; null for invalid points."""
    lon, lat = _col(lon), _col(lat)
    ok = valid_point(lon, lat)
    phi = _clamped_lat_rad(lat)
    x = F.lit(EARTH_RADIUS_MERCATOR_M) * F.radians(lon)
    y = F.lit(EARTH_RADIUS_MERCATOR_M) * F.log(
        F.tan(F.lit(math.pi / 4) + phi / F.lit(2.0)))
    return F.when(ok, x), F.when(ok, y)


def from_mercator(x, y) -> tuple[Column, Column]:
    """EPSG:3857 metres to EPSG:4326 degrees."""
    x, y = _col(x), _col(y)
    lon = F.degrees(x / F.lit(EARTH_RADIUS_MERCATOR_M))
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS_MERCATOR_M)))
                    - F.lit(math.pi / 2))
    return lon, lat


# --- Hexagons ----------------------------------------------------------------
# Pointy-top hexagons on Web Mercator. The edge at level L is
# 64 * 2**(11 - L) projected metres (level 1 to 11). An ID is "H", the level
# in two digits, then q + 500000 and r + 500000 in six digits each.

HEX_OFFSET = 500000
SQRT3 = math.sqrt(3.0)


def hex_edge_m(level: int) -> float:
    if not 1 <= level <= 11:
        raise ValueError("hexagon level must be 1 to 11")
    return 64.0 * (1 << (11 - level))


def hex_axial(lon, lat, level: int) -> tuple[Column, Column]:
    """Axial (q, r) of the hexagon holding a point, by cube rounding."""
    s = hex_edge_m(level)
    mx, my = to_mercator(lon, lat)
    qf = (F.lit(SQRT3 / 3.0) * mx - F.lit(1.0 / 3.0) * my) / F.lit(s)
    rf = (F.lit(2.0 / 3.0) * my) / F.lit(s)
    sf = -qf - rf
    q, r, s_ = F.round(qf, 0), F.round(rf, 0), F.round(sf, 0)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s_ - sf)
    q2 = F.when((dq > dr) & (dq > ds), -r - s_).otherwise(q)
    r2 = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s_).otherwise(r)
    return q2.cast("long"), r2.cast("long")


def hex_id_from_axial(q: Column, r: Column, level: int) -> Column:
    return F.concat(F.lit(f"H{level:02d}"),
                    F.lpad((q + F.lit(HEX_OFFSET)).cast("string"), 6, "0"),
                    F.lpad((r + F.lit(HEX_OFFSET)).cast("string"), 6, "0"))


def hexagon(lon, lat, level: int) -> Column:
    """Hexagon ID of a point; null for invalid points."""
    q, r = hex_axial(lon, lat, level)
    return F.when(valid_point(lon, lat), hex_id_from_axial(q, r, level))


def hex_parts(hid) -> tuple[Column, Column, Column]:
    hid = _col(hid)
    level = F.substring(hid, 2, 2).cast("int")
    q = F.substring(hid, 4, 6).cast("long") - F.lit(HEX_OFFSET)
    r = F.substring(hid, 10, 6).cast("long") - F.lit(HEX_OFFSET)
    return level, q, r


def hex_center_m(q: Column, r: Column, level: int) -> tuple[Column, Column]:
    s = hex_edge_m(level)
    x = F.lit(s * SQRT3) * (q.cast("double") + r.cast("double") / F.lit(2.0))
    y = F.lit(s * 1.5) * r.cast("double")
    return x, y


def hex_corners(q: Column, r: Column, level: int) -> Column:
    """Closed ring of the hexagon's six corners in degrees, as array<array<double>>."""
    s = hex_edge_m(level)
    cx, cy = hex_center_m(q, r, level)
    pts = []
    for i in list(range(6)) + [0]:
        ang = math.radians(30 + 60 * i)
        lon, lat = from_mercator(cx + F.lit(s * math.cos(ang)),
                                 cy + F.lit(s * math.sin(ang)))
        pts.append(F.array(lon, lat))
    return F.array(*pts)


def hex_outline_wkt(q: Column, r: Column, level: int, decimals: int = 9) -> Column:
    ring = hex_corners(q, r, level)
    coords = F.array_join(F.transform(ring, lambda p: F.concat(
        F.format_string(f"%.{decimals}f", p[0]), F.lit(" "),
        F.format_string(f"%.{decimals}f", p[1]))), ", ")
    return F.concat(F.lit("POLYGON (("), coords, F.lit("))"))
