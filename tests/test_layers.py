import json
import math
import re
import struct

import numpy as np
import pytest

from geoloom.functions import geometry as G
from geoloom.plans import layers as ly
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import sf_dir

R = 6371008.8
NUM = r"[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?"


def wkt_polys(text):
    """Independent WKT reader for the tests: nested lists of [x, y]."""
    if text is None:
        return None
    t = text.strip()
    m = re.match(r"^(MULTIPOLYGON|POLYGON)\s*(.*)$", t, re.I)
    if not m:
        return "error"
    body = m.group(2).strip()
    if body.upper() == "EMPTY":
        return []
    js = re.sub(rf"({NUM})\s+({NUM})", r"[\1,\2]", body).replace("(", "[").replace(")", "]")
    try:
        v = json.loads(js)
    except ValueError:
        return "error"
    polys = [v] if m.group(1).upper() == "POLYGON" else v
    for p in polys:
        for r in p:
            if len(r) < 4 or r[0] != r[-1] or any(len(c) != 2 for c in r):
                return "error"
    return polys


def tri_area(a, b, c):
    """Spherical triangle area by L'Huilier's theorem (steradians)."""
    def ang(p, q):
        lon1, lat1, lon2, lat2 = map(math.radians, (p[0], p[1], q[0], q[1]))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * math.asin(min(1, math.sqrt(h)))
    x, y, z = ang(a, b), ang(b, c), ang(c, a)
    s = (x + y + z) / 2
    t = math.tan(s / 2) * math.tan((s - x) / 2) * math.tan((s - y) / 2) * math.tan((s - z) / 2)
    e = 4 * math.atan(math.sqrt(max(t, 0)))
    # Orientation sign from the planar cross product.
    cross = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return math.copysign(e, cross)


def ring_area(r):
    return abs(sum(tri_area(r[0], r[i], r[i + 1]) for i in range(1, len(r) - 2)))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ingest_wkt_and_area(spark, sf):
    folder = sf_dir(sf)
    _, rows = duck_rows("SELECT code, wkt FROM boundaries", folder)
    want = {c: wkt_polys(w) for c, w in rows}
    got = {r.code: r for r in ly.ingest_wkt(spark, folder).collect()}
    area = {r.code: r.area_sq_km for r in ly.layer_area(spark, folder).collect()}
    flag = {r.code: r.is_null_geom for r in ly.flag_null_geometry(spark, folder).collect()}
    assert set(got) == set(want)
    for code, polys in want.items():
        g = got[code]
        if polys is None:
            assert g.error is False and g.kind is None and flag[code]
        elif polys == "error":
            assert g.error is True and g.kind is None and g.vertices is None and flag[code]
        else:
            assert g.error is False
            assert g.parts == len(polys)
            assert g.rings == sum(len(p) for p in polys)
            assert g.vertices == sum(len(r) for p in polys for r in p)
            xs = [c[0] for p in polys for r in p for c in r]
            assert g.xmin == min(xs) and g.xmax == max(xs)
            want_area = sum(ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in polys) * R * R / 1e6
            assert math.isclose(area[code], want_area, rel_tol=1e-6)
            assert flag[code] is (len(polys) == 0)


def test_ingest_wkb_and_kml_export(spark):
    folder = sf_dir("odd")
    _, rows = duck_rows("SELECT road_id, wkb FROM roads", folder)
    got = {r.road_id: r for r in ly.ingest_wkb(spark, folder).collect()}
    kml = {r.road_id: r.kml for r in ly.export_kml(spark, folder).collect()}
    for rid, blob in rows:
        g = got[rid]
        if blob is None:
            assert g.error is False and g.kind is None and kml[rid] is None
            continue
        blob = bytes(blob)
        e = "<" if blob[0] == 1 else ">"
        typ = struct.unpack_from(e + "I", blob, 1)[0]
        assert g.kind == {2: "LineString", 5: "MultiLineString"}[typ]
        nums = [float(v) for v in re.findall(NUM, re.sub(r"</?[A-Za-z]+>", " ", kml[rid]).replace(",", " "))]
        assert len(nums) == 2 * g.vertices
        assert min(nums[0::2]) == g.xmin and max(nums[1::2]) == g.ymax


def test_geojson_and_kml_ingest(spark):
    folder = sf_dir("odd")
    _, rows = duck_rows("SELECT landmark_id, geojson FROM landmarks", folder)
    got = {r.landmark_id: r for r in ly.ingest_geojson(spark, folder).collect()}
    coords = {r.landmark_id: (r.x, r.y) for r in ly.layer_coordinates(spark, folder).collect()}
    for lid, text in rows:
        g = got[lid]
        if text is None:
            assert g.error is False and g.kind is None
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            assert g.error is True and g.kind is None
            continue
        assert g.kind == doc["type"]
        flat = re.findall(NUM, json.dumps(doc["coordinates"]))
        assert g.vertices == len(flat) // 2
        if doc["type"] == "Point":
            assert coords[lid] == tuple(doc["coordinates"])
        else:
            assert coords[lid] == (None, None)
    kml = ly.ingest_kml(spark, folder).collect()
    assert all((r.kind is None) == (r.error or r.vertices is None) for r in kml)
    assert sum(1 for r in kml if r.kind == "Polygon") > 0


@pytest.mark.parametrize("fn,sql", [(ly.reproject_layer, ly.REPROJECT_LAYER_SQL),
                                    (ly.prepare_points, ly.PREPARE_POINTS_SQL)])
def test_point_jobs(spark, fn, sql):
    for sf in ("sf0.001", "odd"):
        folder = sf_dir(sf)
        assert_same_rows(fn(spark, folder), sql, folder, sort_cols=[0], rel=1e-12, abs_=1e-6)


def test_split_rows_balanced_and_repeatable(spark):
    folder = sf_dir("sf0.1")
    a = {r.pbkey: r.side for r in ly.split_rows(spark, folder).collect()}
    b = {r.pbkey: r.side for r in ly.split_rows(spark, folder).collect()}
    assert a == b and len(a) >= 10000
    share = sum(a.values()) / len(a)
    assert 0.49 <= share <= 0.51


def test_layer_catalog(spark):
    rows = ly.layer_catalog(spark, sf_dir("sf0.001")).collect()
    by = {(r.layer, r.field): r for r in rows}
    assert by[("boundaries", "code")].position == 1
    assert by[("boundaries", "composite_crime_idx")].data_type == "smallint"
    assert ("roads", "wkb") not in by and by[("roads", "one_way")].data_type == "boolean"


def test_generated_hexagons_cover_points(spark):
    from pyspark.sql import functions as F
    from geoloom.functions import grids
    box = (-76.0, 39.5, -75.6, 39.82)
    hexes = ly.generate_hexagons_in_box(spark, *box, level=6, max_rows_per_partition=50)
    ids = {r.hex_id for r in hexes.collect()}
    assert len(ids) == hexes.count()
    pts = spark.createDataFrame([(box[0] + (box[2] - box[0]) * i / 37, box[1] + (box[3] - box[1]) * j / 41)
                                 for i in range(38) for j in range(42)], "lon double, lat double")
    held = {r.h for r in pts.select(grids.hexagon("lon", "lat", 6).alias("h")).collect()}
    assert held <= ids


def hull_brute(points):
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


def test_hull_matches_monotone_chain(spark):
    folder = sf_dir("sf0.001")
    got = {r.district_id: r for r in ly.hull_layer(spark, folder).collect()}
    _, rows = duck_rows("SELECT district_id, kml FROM districts", folder)
    for did, kml in rows:
        if kml is None:
            assert got[did].hull_wkt is None
            continue
        pts = [tuple(map(float, t.split(",")[:2])) for c in re.findall(r"<coordinates>([^<]*)</coordinates>", kml)
               for t in c.split()]
        want = hull_brute(pts)
        assert got[did].hull_vertices == len(want)
        nums = [float(v) for v in re.findall(NUM, got[did].hull_wkt)]
        assert set(zip(nums[0::2], nums[1::2])) == set(want)


def test_buffer_holds_just_the_ground_within_its_radius(spark):
    bent = [(-75, 40), (-74.8, 40), (-74.8, 40.2), (-74.95, 40.2)]
    shell = [(-75, 40), (-74.6, 40), (-74.6, 40.3), (-75, 40.3), (-75, 40)]
    hole = [(-74.95, 40.05), (-74.95, 40.25), (-74.65, 40.25), (-74.65, 40.05), (-74.95, 40.05)]
    text = lambda chain: "(" + ", ".join(f"{x} {y}" for x, y in chain) + ")"
    shapes = {1: f"LINESTRING {text(bent)}", 2: f"POLYGON ({text(shell)}, {text(hole)})", 3: "MULTIPOINT (-75 40, -74.5 40)"}
    lines = {1: [bent], 2: [shell, hole], 3: [[(-75, 40)] * 2, [(-74.5, 40)] * 2]}
    layer = spark.createDataFrame(list(shapes.items()), "id long, wkt string").select("id", G.parse_wkt("wkt")["geom"].alias("geom"))
    zones = {r.id: wkt_polys(r.wkt) for r in ly.buffer_zones(layer, "id", 5000.0).collect()}
    assert [len(p) for p in zones[2]] == [2] and len(zones[3]) == 2

    def vectors(points):
        lon, lat = np.radians(np.asarray(points, float)).T
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)

    def inside(rings, x, y):
        return sum((b > y) != (d > y) and x < a + (c - a) * (y - b) / (d - b)
                   for ring in rings for (a, b), (c, d) in zip(ring, ring[1:])) % 2 == 1

    draw = np.random.default_rng(1)
    points = draw.uniform((-75.1, 39.9), (-74.4, 40.4), (3000, 2))
    for i, chains in lines.items():
        # Points every 10 m or so along the lines stand for them.
        dense = np.concatenate([np.linspace(p, q, 3000) for chain in chains for p, q in zip(chain, chain[1:])])
        metres = R * np.arccos(np.clip((vectors(points) @ vectors(dense).T).max(1), -1, 1))
        if i == 2:
            metres[[inside([shell, hole], *p) for p in points]] = 0
        for (x, y), m in zip(points, metres):
            if abs(m - 5000) > 40:
                assert any(inside(rings, x, y) for rings in zones[i]) == (m < 5000), (i, x, y, m)


def test_every_landmark_has_a_zone(spark):
    folder = sf_dir("sf0.001")
    rows = ly.buffer_layer(spark, folder).collect()
    assert len(rows) == ly.parsed_layer(spark, folder, "landmarks").count()
    # A 5 km disc holds about 78.5 square kilometres.
    assert all(r.area_sq_km >= 77 for r in rows)
