"""Geometry values as Spark structs, with parsers, writers and measures.

A geometry is ``struct<kind, points, lines, polygons>`` where a coordinate is
``array<double>`` [x, y], a line is an array of coordinates and a polygon an
array of closed rings (shell first, then holes). Only the arrays that the
kind needs are non-empty. Text formats are parsed with Spark's own regular
expressions and JSON reader; binary WKB goes through a small Arrow-batched
decoder because Spark SQL has no function that reads a double from bytes.
"""

from __future__ import annotations

import math
import struct as _struct
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions.sphere import EARTH_RADIUS_M, haversine_m

# The Arrow-batched codecs below run in executor Python workers; shipping this
# module's functions by value means workers need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COORD = T.ArrayType(T.DoubleType())
LINE = T.ArrayType(COORD)
POLY = T.ArrayType(LINE)
GEOMETRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("points", LINE),
    T.StructField("lines", T.ArrayType(LINE)),
    T.StructField("polygons", T.ArrayType(POLY)),
])
PARSED = T.StructType([
    T.StructField("geom", GEOMETRY),
    T.StructField("error", T.BooleanType()),
])



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where Spark copies the result into a filter."""
    return F.transform(F.array(value), body)[0]


def make_geometry(kind, points=None, lines=None, polygons=None) -> Column:
    return F.struct(
        (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
        (points if points is not None else F.array().cast(LINE)).alias("points"),
        (lines if lines is not None else F.array().cast(T.ArrayType(LINE))).alias("lines"),
        (polygons if polygons is not None else F.array().cast(T.ArrayType(POLY))).alias("polygons"))


def point_geometry(lon, lat) -> Column:
    """A Point geometry from two coordinate columns."""
    return make_geometry("Point", points=F.array(F.array(_col(lon), _col(lat))))


# --- validation ------------------------------------------------------------------

def _coord_ok(p: Column) -> Column:
    return ((F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull()
            & ~F.isnan(p[0]) & ~F.isnan(p[1]))


def _line_ok(line: Column, min_points: int = 2) -> Column:
    return (F.size(line) >= min_points) & F.forall(line, _coord_ok)


def _ring_ok(ring: Column) -> Column:
    return _line_ok(ring, 4) & (ring[0] == F.element_at(ring, -1))


def _polygon_ok(poly: Column) -> Column:
    return (F.size(poly) >= 1) & F.forall(poly, _ring_ok)


def _checked(kind: Column, geom: Column, ok: Column, present: Column) -> Column:
    """struct<geom, error>: error when text is present but not a valid geometry."""
    good = present & kind.isNotNull() & F.coalesce(ok, F.lit(False))
    return F.struct(F.when(good, geom).alias("geom"),
                    (present & ~good).alias("error"))


# --- WKT ---------------------------------------------------------------------------

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _wkt_json(body: Column) -> Column:
    """The coordinates as JSON arrays, with numbers in the one form that JSON allows."""
    for pattern, plain in ((r"(?<![0-9.eE])\+", ""), (r"(?<![0-9])\.", "0."), (r"\.(?![0-9])", ".0"),
                           (r"(?<![0-9.])0+(?=[0-9])", "")):
        body = F.regexp_replace(body, pattern, plain)
    pairs = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]")
    return F.translate(pairs, "()", "[]")


def _wkt_shape(body: Column) -> Column:
    """The nesting alone: ``(p)`` for a list of positions, ``((p))`` for a list of such lists."""
    shape = F.regexp_replace(body, rf"{_NUM}\s+{_NUM}", "p")
    for repeat in (",p", ",(p)", ",((p))"):
        shape = F.replace(shape, F.lit(repeat), F.lit(""))
    return shape


def parse_wkt(text) -> Column:
    """Parse OGC WKT (keywords in any case) into struct<geom, error>."""
    text = _col(text)
    body = F.regexp_replace(F.regexp_extract(text, r"(?s)^\s*[A-Za-z]+(.*)$", 1), r"\s*([(),])\s*", "$1")
    token = F.struct(F.upper(F.regexp_extract(text, r"^\s*([A-Za-z]+)", 1)).alias("word"),
                     F.upper(body).rlike(r"^\s+EMPTY\s*$").alias("empty"),
                     _wkt_shape(body).alias("shape"), _wkt_json(body).alias("json"))
    kinds = {"POINT": "Point", "LINESTRING": "LineString", "POLYGON": "Polygon", "MULTIPOINT": "MultiPoint",
             "MULTILINESTRING": "MultiLineString", "MULTIPOLYGON": "MultiPolygon"}
    shapes = {"POINT": ["(p)"], "LINESTRING": ["(p)"], "POLYGON": ["((p))"], "MULTIPOINT": ["(p)", "((p))"],
              "MULTILINESTRING": ["((p))"], "MULTIPOLYGON": ["(((p)))"]}

    def read(t):
        word, js, filled = t["word"], t["json"], ~t["empty"]
        kind, nested = F.lit(None).cast("string"), F.lit(False)
        for name, label in kinds.items():
            kind = F.when(word == name, label).otherwise(kind)
            nested = nested | ((word == name) & t["shape"].isin(shapes[name]))
        none = make_geometry(kind)
        # MULTIPOINT is written either as ((x y), (x y)) or as (x y, x y).
        points = (F.when(filled & (word.isin("POINT", "MULTIPOINT")) & (t["shape"] == "(p)"), F.from_json(js, LINE))
                  .when(filled & (word == "MULTIPOINT"), F.flatten(F.from_json(js, T.ArrayType(LINE))))
                  .otherwise(none["points"]))
        lines = (F.when(filled & (word == "LINESTRING"), F.array(F.from_json(js, LINE)))
                 .when(filled & (word == "MULTILINESTRING"), F.from_json(js, T.ArrayType(LINE)))
                 .otherwise(none["lines"]))
        polygons = (F.when(filled & (word == "POLYGON"), F.array(F.from_json(js, POLY)))
                    .when(filled & (word == "MULTIPOLYGON"), F.from_json(js, T.ArrayType(POLY)))
                    .otherwise(none["polygons"]))

        def check(g):
            ok = (F.forall(g["points"], _coord_ok) & F.forall(g["lines"], lambda ln: _line_ok(ln))
                  & F.forall(g["polygons"], _polygon_ok) & ((word != "POINT") | (F.size(g["points"]) <= 1)))
            return _checked(g["kind"], g, ok & (t["empty"] | nested), text.isNotNull())
        return let(make_geometry(kind, points, lines, polygons), check)
    return let(token, read)


# --- GeoJSON ---------------------------------------------------------------------------

def parse_geojson(text) -> Column:
    """Parse an RFC 7946 geometry object into struct<geom, error>.

    Altitudes are left out. The members of a GeometryCollection (one level) are
    gathered in one value of that kind.
    """
    text = _col(text)
    # Read as the only element of an array, so that text after the object is an error.
    member = "type:string,coordinates:string"
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")),
                       f"array<struct<{member},geometries:array<struct<{member}>>>>")
    top = F.when(F.size(read) == 1, read[0])
    single = _geojson_member(top["type"], top["coordinates"])
    members = F.transform(top["geometries"], lambda m: _geojson_member(m["type"], m["coordinates"]))
    gathered = make_geometry("GeometryCollection", *(
        F.flatten(members["geom"][part]) for part in ("points", "lines", "polygons")))
    collection = _checked(F.lit("GeometryCollection"), gathered, F.forall(members, lambda m: ~m["error"]),
                          text.isNotNull())
    return F.when(top["type"] == "GeometryCollection", collection).otherwise(
        F.struct(single["geom"].alias("geom"), (text.isNotNull() & single["geom"].isNull()).alias("error")))


def _position(p: Column) -> Column:
    """Longitude and latitude of a position; null if it has fewer numbers or other values."""
    return F.when((F.size(p) >= 2) & F.forall(p, lambda v: v.isNotNull()), F.slice(p, 1, 2))


def _geojson_member(typ: Column, c: Column) -> Column:
    """struct<geom, error> of a geometry's type and its coordinates as JSON text."""
    def flat(line):
        return F.transform(line, _position)

    def nested(lines):
        return F.transform(lines, flat)
    pt = _position(F.from_json(c, COORD))
    line = flat(F.from_json(c, LINE))
    poly = nested(F.from_json(c, POLY))
    mline = nested(F.from_json(c, T.ArrayType(LINE)))
    mpoly = F.transform(F.from_json(c, T.ArrayType(POLY)), nested)
    kinds = ["Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon"]
    kind = F.when(typ.isin(kinds), typ)
    geom = (F.when(typ == "Point", make_geometry(kind, points=F.array(pt)))
            .when(typ == "MultiPoint", make_geometry(kind, points=line))
            .when(typ == "LineString", make_geometry(kind, lines=F.array(line)))
            .when(typ == "MultiLineString", make_geometry(kind, lines=mline))
            .when(typ == "Polygon", make_geometry(kind, polygons=F.array(poly)))
            .when(typ == "MultiPolygon", make_geometry(kind, polygons=mpoly)))
    ok = (F.when(typ == "Point", _coord_ok(pt))
          .when(typ == "MultiPoint", F.forall(line, _coord_ok))
          .when(typ == "LineString", _line_ok(line))
          .when(typ == "MultiLineString", F.forall(mline, lambda ln: _line_ok(ln)))
          .when(typ == "Polygon", _polygon_ok(poly))
          .when(typ == "MultiPolygon", F.forall(mpoly, _polygon_ok)))
    return _checked(kind, geom, ok, F.lit(True))


# --- KML ---------------------------------------------------------------------------------

def _kml_ring(coords: Column) -> Column:
    tuples = F.split(F.trim(F.regexp_replace(coords, r"\s+", " ")), " ")
    return F.transform(tuples, lambda t: F.transform(
        F.slice(F.split(t, ","), 1, 2), lambda v: v.try_cast("double")))


def _kml_tuples_ok(coords: Column) -> Column:
    tuples = F.split(F.trim(F.regexp_replace(coords, r"\s+", " ")), " ")
    return F.forall(tuples, lambda t: F.size(F.split(t, ",")).isin(2, 3))


_RING = (r"<LinearRing>\s*<coordinates>([^<]*)</coordinates>\s*</LinearRing>")


def parse_kml(text) -> Column:
    """Parse a KML Polygon, or MultiGeometry of Polygons, into struct<geom, error>."""
    text = _col(text)
    t = F.trim(text)
    root = F.regexp_extract(t, r"^<([A-Za-z]+)[\s>]", 1)
    closes = t.rlike(r"(?s)^<(Polygon|MultiGeometry)\b.*</\1>$")
    polys_txt = F.regexp_extract_all(t, F.lit(r"(?s)<Polygon>(.*?)</Polygon>"), 1)
    n_open = F.size(F.split(t, "<Polygon>")) - 1
    n_close = F.size(F.split(t, "</Polygon>")) - 1
    outer = lambda p: F.regexp_extract(p, r"(?s)<outerBoundaryIs>\s*" + _RING + r"\s*</outerBoundaryIs>", 1)
    inners = lambda p: F.regexp_extract_all(p, F.lit(r"(?s)<innerBoundaryIs>\s*" + _RING + r"\s*</innerBoundaryIs>"), 1)
    polygons = F.transform(polys_txt, lambda p: F.concat(
        F.array(_kml_ring(outer(p))), F.transform(inners(p), _kml_ring)))
    structure_ok = F.forall(polys_txt, lambda p: (outer(p) != "")
                            & (F.size(F.split(p, "<coordinates>")) - 1 == F.size(inners(p)) + 1))
    tuples_ok = F.forall(polys_txt, lambda p: _kml_tuples_ok(outer(p))
                         & F.forall(inners(p), _kml_tuples_ok))
    kind = (F.when((root == "Polygon") & (F.size(polys_txt) == 1), F.lit("Polygon"))
            .when(root == "MultiGeometry", F.lit("MultiPolygon")))
    ok = (closes & (n_open == n_close) & (n_open == F.size(polys_txt)) & (F.size(polys_txt) >= 1)
          & structure_ok & tuples_ok & F.forall(polygons, _polygon_ok))
    return _checked(kind, make_geometry(kind, polygons=polygons), ok, text.isNotNull())


# --- WKB (Arrow-batched decoder) ------------------------------------------------------

_WKB_KINDS = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint",
              5: "MultiLineString", 6: "MultiPolygon"}


def _wkb_read(buf: bytes, pos: int, want: int | None = None):
    order = buf[pos]
    if order not in (0, 1):
        raise ValueError("byte order")
    e = "<" if order == 1 else ">"
    (typ,) = _struct.unpack_from(e + "I", buf, pos + 1)
    pos += 5
    if want is not None and typ != want:
        raise ValueError("nested type")

    def coords(p, n):
        vals = _struct.unpack_from(e + "%dd" % (2 * n), buf, p)
        return [[vals[2 * i], vals[2 * i + 1]] for i in range(n)], p + 16 * n

    def count(p):
        return _struct.unpack_from(e + "I", buf, p)[0], p + 4

    if typ == 1:
        pts, pos = coords(pos, 1)
        return typ, pts, [], [], pos
    if typ == 2:
        n, pos = count(pos)
        line, pos = coords(pos, n)
        return typ, [], [line], [], pos
    if typ == 3:
        n, pos = count(pos)
        rings = []
        for _ in range(n):
            m, pos = count(pos)
            ring, pos = coords(pos, m)
            rings.append(ring)
        return typ, [], [], [rings], pos
    if typ in (4, 5, 6):
        n, pos = count(pos)
        pts, lines, polys = [], [], []
        for _ in range(n):
            _, p, ln, pl, pos = _wkb_read(buf, pos, typ - 3)
            pts += p
            lines += ln
            polys += pl
        return typ, pts, lines, polys, pos
    raise ValueError("unsupported type")


def decode_wkb(blob) -> dict:
    """One WKB value to the geometry fields plus an error flag."""
    if blob is None:
        return {"geom": None, "error": False}
    buf = bytes(blob)
    try:
        typ, pts, lines, polys, end = _wkb_read(buf, 0)
        if end != len(buf):
            raise ValueError("trailing bytes")
        flat = pts + [p for ln in lines for p in ln] + [p for pl in polys for r in pl for p in r]
        if any(math.isnan(v) for p in flat for v in p):
            raise ValueError("NaN coordinate")
        if typ in (2, 5) and any(len(ln) < 2 for ln in lines):
            raise ValueError("short line")
        if typ in (3, 6) and any(len(r) < 4 or r[0] != r[-1] for pl in polys for r in pl):
            raise ValueError("bad ring")
    except (ValueError, IndexError, _struct.error):
        return {"geom": None, "error": True}
    return {"geom": {"kind": _WKB_KINDS[typ], "points": pts, "lines": lines,
                     "polygons": polys}, "error": False}


@F.pandas_udf(PARSED)
def _parse_wkb_batch(blobs: pd.Series) -> pd.DataFrame:
    rows = [decode_wkb(b) for b in blobs]
    return pd.DataFrame({"geom": [r["geom"] for r in rows],
                         "error": [r["error"] for r in rows]})


def parse_wkb(blob) -> Column:
    """Parse OGC WKB in either byte order into struct<geom, error>."""
    return _parse_wkb_batch(_col(blob))


def encode_wkb_little_endian(geom: dict | None) -> bytes | None:
    if geom is None:
        return None
    kind = geom["kind"]
    out = bytearray()

    def head(t):
        out.extend(_struct.pack("<BI", 1, t))

    def coords(pts):
        out.extend(_struct.pack("<I", len(pts)))
        for x, y in pts:
            out.extend(_struct.pack("<dd", x, y))

    def polygon(rings):
        head(3)
        out.extend(_struct.pack("<I", len(rings)))
        for r in rings:
            coords(r)

    def line(ln):
        head(2)
        coords(ln)
    if kind == "Point":
        head(1)
        out.extend(_struct.pack("<dd", *geom["points"][0]))
    elif kind == "LineString":
        line(geom["lines"][0])
    elif kind == "Polygon":
        polygon(geom["polygons"][0])
    elif kind == "MultiPoint":
        head(4)
        out.extend(_struct.pack("<I", len(geom["points"])))
        for p in geom["points"]:
            head(1)
            out.extend(_struct.pack("<dd", *p))
    elif kind == "MultiLineString":
        head(5)
        out.extend(_struct.pack("<I", len(geom["lines"])))
        for ln in geom["lines"]:
            line(ln)
    elif kind == "MultiPolygon":
        head(6)
        out.extend(_struct.pack("<I", len(geom["polygons"])))
        for pl in geom["polygons"]:
            polygon(pl)
    else:
        return None
    return bytes(out)


@F.pandas_udf(T.BinaryType())
def _to_wkb_batch(geoms: pd.DataFrame) -> pd.Series:
    out = []
    for rec in geoms.to_dict("records"):
        if rec["kind"] is None:
            out.append(None)
            continue
        g = {"kind": rec["kind"],
             "points": [list(p) for p in rec["points"]],
             "lines": [[list(p) for p in ln] for ln in rec["lines"]],
             "polygons": [[[list(p) for p in r] for r in pl] for pl in rec["polygons"]]}
        out.append(encode_wkb_little_endian(g))
    return pd.Series(out, dtype=object)


def to_wkb(geom) -> Column:
    """Little-endian ISO WKB of a geometry; null for null."""
    return _to_wkb_batch(_col(geom))


# --- writers ---------------------------------------------------------------------------

def _num(v: Column) -> Column:
    return v.cast("string")


def to_geojson(geom) -> Column:
    """RFC 7946 geometry text; numbers are written so that they read back exactly."""
    g = _col(geom)
    k = g["kind"]

    def doc(coords: Column) -> Column:
        return F.concat(F.lit('{"type":"'), k, F.lit('","coordinates":'), F.to_json(coords), F.lit("}"))
    return (F.when(k == "Point", F.concat(F.lit('{"type":"Point","coordinates":'),
                                          F.to_json(g["points"][0]), F.lit("}")))
            .when(k == "MultiPoint", doc(g["points"]))
            .when(k == "LineString", doc(g["lines"][0]))
            .when(k == "MultiLineString", doc(g["lines"]))
            .when(k == "Polygon", doc(g["polygons"][0]))
            .when(k == "MultiPolygon", doc(g["polygons"])))


def _kml_coords(line: Column) -> Column:
    return F.concat(F.lit("<coordinates>"), F.array_join(F.transform(
        line, lambda p: F.concat(_num(p[0]), F.lit(","), _num(p[1]))), " "),
        F.lit("</coordinates>"))


def _kml_polygon(poly: Column) -> Column:
    ring = lambda r: F.concat(F.lit("<LinearRing>"), _kml_coords(r), F.lit("</LinearRing>"))
    inner = F.array_join(F.transform(F.slice(poly, 2, 1 << 30), lambda r: F.concat(
        F.lit("<innerBoundaryIs>"), ring(r), F.lit("</innerBoundaryIs>"))), "")
    return F.concat(F.lit("<Polygon><outerBoundaryIs>"), ring(poly[0]),
                    F.lit("</outerBoundaryIs>"), inner, F.lit("</Polygon>"))


def to_kml(geom) -> Column:
    """KML geometry text; multi-part values become a MultiGeometry."""
    g = _col(geom)
    k = g["kind"]
    point = lambda p: F.concat(F.lit("<Point><coordinates>"), _num(p[0]), F.lit(","),
                               _num(p[1]), F.lit("</coordinates></Point>"))
    line = lambda ln: F.concat(F.lit("<LineString>"), _kml_coords(ln), F.lit("</LineString>"))
    multi = lambda parts: F.concat(F.lit("<MultiGeometry>"), F.array_join(parts, ""),
                                   F.lit("</MultiGeometry>"))
    return (F.when(k == "Point", point(g["points"][0]))
            .when(k == "MultiPoint", multi(F.transform(g["points"], point)))
            .when(k == "LineString", line(g["lines"][0]))
            .when(k == "MultiLineString", multi(F.transform(g["lines"], line)))
            .when(k == "Polygon", _kml_polygon(g["polygons"][0]))
            .when(k == "MultiPolygon", multi(F.transform(g["polygons"], _kml_polygon))))


def to_wkt(geom, decimals: int | None = None) -> Column:
    """OGC WKT text of a geometry."""
    g = _col(geom)
    k = g["kind"]
    if decimals is None:
        xy = lambda p: F.concat(_num(p[0]), F.lit(" "), _num(p[1]))
    else:
        xy = lambda p: F.format_string(f"%.{decimals}f %.{decimals}f", p[0], p[1])
    seq = lambda pts: F.concat(F.lit("("), F.array_join(F.transform(pts, xy), ", "), F.lit(")"))
    poly = lambda pl: F.concat(F.lit("("), F.array_join(F.transform(pl, seq), ", "), F.lit(")"))
    many = lambda arr, fn: F.concat(F.lit("("), F.array_join(F.transform(arr, fn), ", "), F.lit(")"))
    empty = (F.size(g["points"]) + F.size(g["lines"]) + F.size(g["polygons"])) == 0
    return (F.when(g.isNull(), F.lit(None).cast("string"))
            .when(empty, F.concat(F.upper(k), F.lit(" EMPTY")))
            .when(k == "Point", F.concat(F.lit("POINT "), seq(g["points"])))
            .when(k == "MultiPoint", F.concat(F.lit("MULTIPOINT "), seq(g["points"])))
            .when(k == "LineString", F.concat(F.lit("LINESTRING "), seq(g["lines"][0])))
            .when(k == "MultiLineString", F.concat(F.lit("MULTILINESTRING "), many(g["lines"], seq)))
            .when(k == "Polygon", F.concat(F.lit("POLYGON "), poly(g["polygons"][0])))
            .when(k == "MultiPolygon", F.concat(F.lit("MULTIPOLYGON "), many(g["polygons"], poly))))


# --- counts, bounds and measures ---------------------------------------------------

def all_coords(geom) -> Column:
    g = _col(geom)
    return F.concat(g["points"], F.flatten(g["lines"]), F.flatten(F.flatten(g["polygons"])))


def vertex_count(geom) -> Column:
    return F.size(all_coords(geom))


def middle_vertex(geom) -> Column:
    """The vertex halfway through the geometry's list of vertices; null when there is none."""
    return let(all_coords(geom), lambda pts: F.get(pts, F.floor(F.size(pts) / 2).cast("int")))


def ring_count(geom) -> Column:
    g = _col(geom)
    return F.aggregate(g["polygons"], F.lit(0), lambda acc, p: acc + F.size(p))


def part_count(geom) -> Column:
    g = _col(geom)
    return F.size(g["points"]) + F.size(g["lines"]) + F.size(g["polygons"])


def bounds(geom) -> Column:
    """struct<xmin, ymin, xmax, ymax> over every vertex; null when there is none."""
    pts = all_coords(geom)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.when(F.size(pts) > 0, F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")))


def _pairs(line: Column) -> Column:
    """Consecutive vertex pairs of a line as array<struct<a, b>>."""
    n = F.size(line)
    return F.arrays_zip(F.slice(line, 1, F.greatest(n - 1, F.lit(0))).alias("a"),
                        F.slice(line, 2, F.greatest(n - 1, F.lit(0))).alias("b"))


def _hav_rad(a: Column, b: Column) -> Column:
    p1, p2 = F.radians(a[1]), F.radians(b[1])
    h = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(b[0] - a[0]) / 2), 2))
    return F.lit(2.0) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def line_length_m(line: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.aggregate(
        _pairs(line), F.lit(0.0), lambda acc, s: acc + _hav_rad(s["a"], s["b"]))


def length_m(geom) -> Column:
    """Great-circle length of all lines, in metres."""
    g = _col(geom)
    return F.aggregate(g["lines"], F.lit(0.0), lambda acc, ln: acc + line_length_m(ln))


def perimeter_m(geom) -> Column:
    """Great-circle length of every ring of every polygon, in metres."""
    g = _col(geom)
    return F.aggregate(F.flatten(g["polygons"]), F.lit(0.0),
                       lambda acc, r: acc + line_length_m(r))


def _edge_excess(a: Column, b: Column) -> Column:
    """Signed spherical excess between an edge and the pole (radians)."""
    lmb0, lmb1 = F.radians(a[0]), F.radians(b[0])
    t0 = F.tan(F.radians(a[1]) / 2)
    t1 = F.tan(F.radians(b[1]) / 2)
    return F.lit(2.0) * F.atan2(F.tan((lmb1 - lmb0) / 2) * (t0 + t1), F.lit(1.0) + t0 * t1)


def ring_area_sr(ring: Column) -> Column:
    """Unsigned area of a ring with great-circle edges, in steradians."""
    return F.abs(F.aggregate(_pairs(ring), F.lit(0.0),
                             lambda acc, s: acc + _edge_excess(s["a"], s["b"])))


def area_m2(geom) -> Column:
    """Area of all polygons, holes subtracted, in square metres on the sphere."""
    g = _col(geom)
    per_poly = lambda pl: ring_area_sr(pl[0]) - F.aggregate(
        F.slice(pl, 2, 1 << 30), F.lit(0.0), lambda acc, r: acc + ring_area_sr(r))
    return F.lit(EARTH_RADIUS_M ** 2) * F.aggregate(
        g["polygons"], F.lit(0.0), lambda acc, pl: acc + per_poly(pl))


# --- point in polygon ----------------------------------------------------------------

def _ring_crossings(ring: Column, x: Column, y: Column) -> Column:
    """Edges of ``ring`` crossed by the ray from (x, y) towards +x (half-open rule)."""
    def crosses(s):
        a, b = s["a"], s["b"]
        straddles = (a[1] > y) != (b[1] > y)
        at = (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0]
        return F.when(straddles & (x < at), F.lit(1)).otherwise(F.lit(0))
    return F.aggregate(_pairs(ring), F.lit(0), lambda acc, s: acc + crosses(s))


def polygon_contains(poly: Column, x: Column, y: Column) -> Column:
    """Inside the shell and not inside a hole (even-odd over the polygon's rings)."""
    return F.aggregate(poly, F.lit(0), lambda acc, r: acc + _ring_crossings(r, x, y)) % 2 == 1


def contains_point(geom, x, y) -> Column:
    """True when some polygon part of ``geom`` holds the point."""
    g = _col(geom)
    x, y = _col(x), _col(y)
    return F.exists(g["polygons"], lambda pl: polygon_contains(pl, x, y))


# --- distances to geometries ------------------------------------------------------------

def _uv(p: Column) -> Column:
    from geoloom.functions.sphere import unit_vector
    return unit_vector(p[0], p[1])


def _segments(geom) -> Column:
    """Every edge of every line and ring as array<struct<a, b>>."""
    g = _col(geom)
    lines = F.flatten(F.transform(g["lines"], _pairs))
    rings = F.flatten(F.transform(F.flatten(g["polygons"]), _pairs))
    return F.concat(lines, rings)


def edge_ends(geom) -> Column:
    """Both ends of every edge of every line and ring, as lines of two points."""
    return F.transform(_segments(geom), lambda s: F.array(s["a"], s["b"]))


def _xyz(lon: Column, lat: Column) -> Column:
    lmb, phi = F.radians(lon), F.radians(lat)
    return F.struct((F.cos(phi) * F.cos(lmb)).alias("x"), (F.cos(phi) * F.sin(lmb)).alias("y"),
                    F.sin(phi).alias("z"))


def sphere_vertices(geom) -> Column:
    """Unit vectors of the geometry's standalone points (array<struct<x, y, z>>)."""
    return F.transform(_col(geom)["points"], lambda p: _xyz(p[0], p[1]))


def sphere_segments(geom) -> Column:
    """Every edge prepared for point-to-arc distances, computed once per feature.

    Each element holds the end vectors a and b, the normal n = a x b with its
    length, and the planes c1 = n x a and c2 = b x n: a point p projects
    inside the arc exactly when p.c1 >= 0 and p.c2 >= 0.
    """
    ends = F.transform(_segments(geom), lambda s: F.struct(
        _xyz(s["a"][0], s["a"][1]).alias("a"), _xyz(s["b"][0], s["b"][1]).alias("b")))

    def prep(e):
        a, b = e["a"], e["b"]
        n = (a["y"] * b["z"] - a["z"] * b["y"], a["z"] * b["x"] - a["x"] * b["z"],
             a["x"] * b["y"] - a["y"] * b["x"])
        return F.struct(a.alias("a"), b.alias("b"),
                        F.struct(n[0].alias("x"), n[1].alias("y"), n[2].alias("z")).alias("n"))

    def planes(e):
        a, b, n = e["a"], e["b"], e["n"]
        c1 = F.struct((n["y"] * a["z"] - n["z"] * a["y"]).alias("x"),
                      (n["z"] * a["x"] - n["x"] * a["z"]).alias("y"),
                      (n["x"] * a["y"] - n["y"] * a["x"]).alias("z"))
        c2 = F.struct((b["y"] * n["z"] - b["z"] * n["y"]).alias("x"),
                      (b["z"] * n["x"] - b["x"] * n["z"]).alias("y"),
                      (b["x"] * n["y"] - b["y"] * n["x"]).alias("z"))
        nn = F.sqrt(n["x"] * n["x"] + n["y"] * n["y"] + n["z"] * n["z"])
        return F.struct(a.alias("a"), b.alias("b"), n.alias("n"), nn.alias("nn"),
                        c1.alias("c1"), c2.alias("c2"))
    return F.transform(F.transform(ends, prep), planes)


def _dot3(p, v) -> Column:
    return p[0] * v["x"] + p[1] * v["y"] + p[2] * v["z"]


def _chord_angle(p, v) -> Column:
    d = F.sqrt(F.pow(p[0] - v["x"], 2) + F.pow(p[1] - v["y"], 2) + F.pow(p[2] - v["z"], 2))
    return F.lit(2.0) * F.asin(F.least(d / F.lit(2.0), F.lit(1.0)))


def point_vector(x, y) -> tuple[Column, Column, Column]:
    """Unit vector components of a point given in degrees."""
    lmb, phi = F.radians(_col(x)), F.radians(_col(y))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def _arc_angle(p, s) -> Column:
    """Angle between a point and a prepared segment."""
    inside = (_dot3(p, s["c1"]) >= 0) & (_dot3(p, s["c2"]) >= 0)
    across = F.asin(F.least(F.abs(_dot3(p, s["n"])) / s["nn"], F.lit(1.0)))
    ends = F.least(_chord_angle(p, s["a"]), _chord_angle(p, s["b"]))
    return (F.when(s["nn"] < F.lit(1e-15), _chord_angle(p, s["a"]))
            .when(inside, across).otherwise(ends))


def point_prepared_distance_m(p: Column | tuple[Column, Column, Column], x, y, geom,
                              verts: Column, segs: Column) -> Column:
    """Distance from a point (unit vector ``p``, degrees ``x``, ``y``) to a
    geometry with prepared vertices and segments; 0 inside a polygon."""
    to_pts = F.array_min(F.transform(verts, lambda v: _chord_angle(p, v)))
    to_segs = F.array_min(F.transform(segs, lambda s: _arc_angle(p, s)))
    return F.when(contains_point(geom, x, y), F.lit(0.0)).otherwise(
        F.lit(EARTH_RADIUS_M) * F.least(to_pts, to_segs))


def near_prepared(p: Column | tuple[Column, Column, Column], verts: Column, segs: Column, radius_m: float) -> Column:
    """True when a prepared vertex or segment is at most ``radius_m`` from a point; stops at the first."""
    def near(angle):
        return F.lit(EARTH_RADIUS_M) * angle <= F.lit(radius_m)
    return F.exists(verts, lambda v: near(_chord_angle(p, v))) | F.exists(segs, lambda s: near(_arc_angle(p, s)))


def point_distance_m(geom, x, y) -> Column:
    """Great-circle distance from a point to a geometry, 0 inside a polygon."""
    return point_prepared_distance_m(point_vector(x, y), x, y, geom,
                                     sphere_vertices(geom), sphere_segments(geom))


def circle_around(box: Column) -> Column:
    """struct<lon, lat, reach_m>: a circle that holds a lon/lat box and all arcs between points in it.

    The corners of a box are the points furthest from its middle as long as they lie within a quarter
    of the way around the earth. Null for larger boxes and those beyond the usual range of coordinates.
    """
    lon, lat = (box["xmin"] + box["xmax"]) / 2, (box["ymin"] + box["ymax"]) / 2
    reach = F.greatest(haversine_m(lon, lat, box["xmax"], box["ymin"]), haversine_m(lon, lat, box["xmax"], box["ymax"]))
    usual = (box["ymin"] >= -90) & (box["ymax"] <= 90) & (box["xmax"] - box["xmin"] <= 360)
    return F.when(usual & (reach < F.lit(1.5 * EARTH_RADIUS_M)), F.struct(
        lon.alias("lon"), lat.alias("lat"), reach.alias("reach_m")))


def _segments_cross(s: Column, t: Column) -> Column:
    """Planar test: do two segments share a point (touching included)?"""
    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return F.signum(v)

    def on_box(p, q, r):
        return ((F.least(p[0], q[0]) <= r[0]) & (r[0] <= F.greatest(p[0], q[0]))
                & (F.least(p[1], q[1]) <= r[1]) & (r[1] <= F.greatest(p[1], q[1])))
    a, b, c, d = s["a"], s["b"], t["a"], t["b"]
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    proper = (o1 != o2) & (o3 != o4)
    return (proper | ((o1 == 0) & on_box(a, b, c)) | ((o2 == 0) & on_box(a, b, d))
            | ((o3 == 0) & on_box(c, d, a)) | ((o4 == 0) & on_box(c, d, b)))


def _vertices(geom) -> Column:
    return all_coords(geom)


def geometries_intersect(ga, gb) -> Column:
    """Do two geometries share a point? Areas include their boundary, not holes."""
    ga, gb = _col(ga), _col(gb)
    sa, sb = _segments(ga), _segments(gb)
    edges_meet = F.exists(sa, lambda s: F.exists(sb, lambda t: _segments_cross(s, t)))
    a_in_b = F.exists(_vertices(ga), lambda p: contains_point(gb, p[0], p[1]))
    b_in_a = F.exists(_vertices(gb), lambda p: contains_point(ga, p[0], p[1]))
    pts_equal = F.exists(ga["points"], lambda p: F.exists(gb["points"], lambda q: p == q))
    pt_on_b = F.exists(ga["points"], lambda p: F.exists(sb, lambda t: _segments_cross(
        F.struct(p.alias("a"), p.alias("b")), t)))
    pt_on_a = F.exists(gb["points"], lambda p: F.exists(sa, lambda t: _segments_cross(
        F.struct(p.alias("a"), p.alias("b")), t)))
    return edges_meet | a_in_b | b_in_a | pts_equal | pt_on_b | pt_on_a


def all_vertices_xyz(geom) -> Column:
    """Unit vectors of every vertex of a geometry."""
    return F.transform(all_coords(geom), lambda p: _xyz(p[0], p[1]))


def _seg_angle(p, s) -> Column:
    inside = (_dot3(p, s["c1"]) >= 0) & (_dot3(p, s["c2"]) >= 0)
    across = F.asin(F.least(F.abs(_dot3(p, s["n"])) / s["nn"], F.lit(1.0)))
    ends = F.least(_chord_angle(p, s["a"]), _chord_angle(p, s["b"]))
    return (F.when(s["nn"] < F.lit(1e-15), _chord_angle(p, s["a"]))
            .when(inside, across).otherwise(ends))


def geometry_distance_m(ga, gb, va: Column | None = None, sa: Column | None = None,
                        vb: Column | None = None, sb: Column | None = None) -> Column:
    """Least great-circle distance between two geometries, 0 when they meet.

    ``va``/``vb`` (vertex unit vectors) and ``sa``/``sb`` (prepared segments)
    may be passed in when computed once per feature before a join.
    """
    ga, gb = _col(ga), _col(gb)
    va = all_vertices_xyz(ga) if va is None else va
    vb = all_vertices_xyz(gb) if vb is None else vb
    sa = sphere_segments(ga) if sa is None else sa
    sb = sphere_segments(gb) if sb is None else sb
    vec = lambda v: (v["x"], v["y"], v["z"])
    a_to_b = F.array_min(F.transform(va, lambda v: F.array_min(F.transform(
        sb, lambda s: _seg_angle(vec(v), s)))))
    b_to_a = F.array_min(F.transform(vb, lambda v: F.array_min(F.transform(
        sa, lambda s: _seg_angle(vec(v), s)))))
    pt_pt = F.array_min(F.transform(va, lambda v: F.array_min(F.transform(
        vb, lambda w: _chord_angle(vec(v), w)))))
    only_points = (F.size(sa) == 0) & (F.size(sb) == 0)
    nearest = F.when(only_points, pt_pt).otherwise(F.least(a_to_b, b_to_a))
    return F.when(geometries_intersect(ga, gb), F.lit(0.0)).otherwise(
        F.lit(EARTH_RADIUS_M) * nearest)


# --- convex hull -------------------------------------------------------------

def _turn(o: Column, a: Column, b: Column) -> Column:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _half_hull(pts: Column) -> Column:
    """One chain of Andrew's monotone chain over sorted points.

    For each new point the stack keeps its longest prefix that still turns
    left towards the point (that set is a prefix on a convex chain), then
    pushes the point.
    """
    def step(st, p):
        n = F.size(st)
        keep = F.coalesce(F.array_max(F.filter(
            F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
            lambda j: (j <= n) & (_turn(F.element_at(st, j - 1), F.element_at(st, j), p) > 0))),
            F.least(n, F.lit(1)))
        return F.concat(F.slice(st, 1, F.when(n < 2, n).otherwise(keep)), F.array(p))
    return F.aggregate(pts, F.array().cast(LINE), step)


def convex_hull(points: Column) -> Column:
    """Corners of the convex hull of a coordinate array, counter-clockwise,
    without the closing repeat and without collinear corners."""
    pts = F.array_sort(F.array_distinct(points))
    lower = _half_hull(pts)
    upper = _half_hull(F.reverse(pts))
    return F.when(F.size(pts) <= 2, pts).otherwise(F.concat(
        F.slice(lower, 1, F.size(lower) - 1), F.slice(upper, 1, F.size(upper) - 1)))


def ring_wkt(ring: Column) -> Column:
    closed = F.concat(ring, F.slice(ring, 1, 1))
    return F.concat(F.lit("POLYGON (("), F.array_join(F.transform(
        closed, lambda p: F.concat(p[0].cast("string"), F.lit(" "), p[1].cast("string"))), ", "),
        F.lit("))"))
