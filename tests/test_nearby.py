import json
import math
import re

import pytest
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators import nearby
from geoloom.operators.nearby import nearest_within, within_distance
from geoloom.operators.proximity import Grid
from geoloom.plans import nearby as nb
from tests.compare import duck_rows
from tests.conftest import sf_dir
from tests.test_enrichment import inside, ok

R = 6371008.8


def vec(p):
    lon, lat = map(math.radians, p)
    return (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))


def cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def ang(a, b):
    return math.atan2(math.sqrt(dot(cross(a, b), cross(a, b))), dot(a, b))


def arc(p, a, b):
    p, a, b = vec(p), vec(a), vec(b)
    n = cross(a, b)
    nn = math.sqrt(dot(n, n))
    if nn < 1e-15:
        return ang(p, a)
    pn = dot(p, n)
    foot = tuple(p[i] - n[i] * pn / nn / nn for i in range(3))
    if dot(cross(a, foot), n) >= 0 and dot(cross(foot, b), n) >= 0:
        return math.asin(min(1, abs(pn) / nn))
    return min(ang(p, a), ang(p, b))


def dist_to(doc, p):
    t, c = doc["type"], doc["coordinates"]
    if t == "Point":
        return R * ang(vec(p), vec(c))
    if t == "LineString":
        return R * min(arc(p, a, b) for a, b in zip(c, c[1:]))
    if inside([c], *p):
        return 0.0
    return R * min(arc(p, a, b) for r in c for a, b in zip(r, r[1:]))


def landmarks(folder):
    _, rows = duck_rows("SELECT landmark_id, geojson FROM landmarks", folder)
    out = {}
    for lid, g in rows:
        try:
            out[lid] = json.loads(g)
        except (TypeError, ValueError):
            pass
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_search_nearest_brute_force(spark, sf):
    folder = sf_dir(sf)
    lm = landmarks(folder)
    _, places = duck_rows("SELECT pb_id, longitude, latitude FROM places", folder)
    want = {}
    for pid, x, y in places:
        if not ok(x, y):
            continue
        c = sorted((dist_to(d, (x, y)) / 1609.344, lid) for lid, d in lm.items())
        c = [v for v in c if v[0] <= 100][:2]
        for rank, (d, lid) in enumerate(c, 1):
            want[(pid, rank)] = (lid, d)
    got = {(r.pb_id, r.rank): (r.landmark_id, r.distance) for r in nb.search_nearest(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (lid, d) in want.items():
        assert got[k][0] == lid and math.isclose(got[k][1], d, rel_tol=1e-7, abs_tol=1e-9)
    left = nb.search_nearest_left(spark, folder).collect()
    assert len(left) == len(want) + sum(1 for p, _, _ in places if (p, 1) not in want)


def test_catchment_and_snap(spark):
    folder = sf_dir("sf0.001")
    lm = landmarks(folder)
    _, reqs = duck_rows("""SELECT request_id, longitude, latitude, upper(trim(agency)) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) rn
        FROM service_requests) WHERE rn = 1""", folder)
    want = {}
    for rid, x, y, ag in reqs:
        if ok(x, y):
            for lid, d in lm.items():
                if dist_to(d, (x, y)) <= 1000:
                    want[(lid, ag)] = want.get((lid, ag), 0) + 1
    got = {(r.landmark_id, r.agency): r.requests
           for r in nb.landmark_catchment_requests(spark, folder).collect()}
    assert got == want
    snap = nb.snap_requests_to_roads(spark, folder).collect()
    assert len(snap) == len({r[0] for r in reqs})
    assert all(r.distance_m is None or r.distance_m <= 50 for r in snap)


def test_pair_distance_runs(spark):
    folder = sf_dir("sf0.001")
    rows = nb.pair_distance(spark, folder).collect()
    _, n = duck_rows("SELECT count(DISTINCT agency) FROM districts WHERE kml IS NOT NULL", folder)
    assert len(rows) == len(landmarks(folder)) * n[0][0]
    assert all(r.distance_km >= 0 for r in rows)


def test_nearest_within_widens_until_enough_are_found(spark):
    points = spark.createDataFrame([("near", 10.0, 50.0), ("far", 10.5, 50.0), ("none", 20.0, 0.0), ("bad", None, 50.0)],
                                   "p string, lon double, lat double")
    spots = [(n, f"POINT ({x} 50)") for n, x in ((1, 10.001), (2, 10.001), (3, 10.002), (4, 10.9))]
    layer = spark.createDataFrame(spots, "f long, wkt string").select("f", G.parse_wkt("wkt")["geom"].alias("geom"))
    found = nearest_within(points, layer, "p", "f", "lon", "lat", 50_000.0, 2)
    assert sorted((r.p, r["rank"], r.f) for r in found.collect()) == [
        ("far", 1, 4), ("far", 2, 3), ("near", 1, 1), ("near", 2, 2)]


SHAPES = ["POINT (10 50)", "LINESTRING (10 50, 10.4 50.1, 10.4 50.3)", "LINESTRING (179.9 -10, -179.9 -10)",
          "POLYGON ((9.8 49.8, 10.3 49.8, 10.3 50.2, 9.8 50.2, 9.8 49.8))", "MULTIPOINT ((10 50), (11 50))",
          "POLYGON ((-170 -80, 170 -80, 170 80, -170 80, -170 -80))", "POLYGON ((-180 88, 0 88, 180 88, -180 88))",
          "POLYGON ((9 49, 11 49, 11 51, 9 51, 9 49), (9.1 49.1, 10.9 49.1, 10.9 50.9, 9.1 50.9, 9.1 49.1))"]


@pytest.mark.parametrize("radius_m", [500.0, 20_000.0])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_within_distance_is_the_exact_distance(spark, radius_m, how):
    places = [(9.5 + i / 12, 49.6 + j / 12) for i in range(14) for j in range(10)]
    places += [(10.0, 50.0), (179.95, -10.0), (-179.95, -10.1), (0.0, 89.9), (90.0, -80.1), (None, 50.0), (500.0, 0.0)]
    points = spark.createDataFrame([(n, *p) for n, p in enumerate(places)], "p int, x double, y double")
    layer = (spark.createDataFrame(list(enumerate(SHAPES)), "f int, wkt string")
             .select("f", G.parse_wkt("wkt")["geom"].alias("geom")))
    exact = points.where(F.abs("x") <= 180).crossJoin(layer).select("p", "f", G.point_distance_m("geom", "x", "y").alias("d"))
    want = {(r.p, r.f): r.d for r in exact.collect() if r.d <= radius_m}
    found = within_distance(points, layer, "x", "y", radius_m, how=how, grid=Grid(5.0)).collect()
    got = {(r.p, r.f): r.distance_m for r in found if r.f is not None}
    assert len(want) > 100 and got == pytest.approx(want, abs=1e-6)
    lone = {n for n, _ in enumerate(places)} - {p for p, _ in want} if how == "left" else set()
    assert sorted(r.p for r in found if r.f is None) == sorted(lone) and len(found) == len(want) + len(lone)


def test_catchments_need_no_exact_distances(spark):
    plan = nb.landmark_catchment_requests(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "exists(_segs" in plan and "array_min(transform(_segs" not in plan


def test_snapping_to_roads_shuffles_no_more_than_coordinates(spark, tmp_path, monkeypatch):
    # As with a road table too large to broadcast.
    monkeypatch.setattr(nearby, "sized_side", lambda df, geom: df.hint("merge"))
    requests = [(1, 10.001, 50.0001), (2, 10.5, 50.0), (3, None, 50.0), (None, 10.001, 50.0001), (4, 10.003, 50.0003)]
    (spark.createDataFrame(requests * 2, "request_id long, longitude double, latitude double")
     .selectExpr("*", "timestamp_seconds(0) AS updated_at").write.parquet(str(tmp_path / "service_requests.parquet")))
    roads = [(8, "Long Row", [[10.0, 50.0], [10.002, 50.0]]), (7, None, [[10.0, 50.0], [10.002, 50.0]]),
             (9, "Side Row", [[10.003, 50.0], [10.003, 50.0001]]), (6, "Lost Row", None)]
    wkb = [line and G.encode_wkb_little_endian({"kind": "LineString", "points": [], "lines": [line], "polygons": []})
           for _, _, line in roads]
    (spark.createDataFrame([(n, name, shape) for (n, name, _), shape in zip(roads, wkb)],
                           "road_id long, street_name string, wkb binary").write.parquet(str(tmp_path / "roads.parquet")))
    snapped = nb.snap_requests_to_roads(spark, str(tmp_path))
    found = {r.request_id: tuple(r)[1:] for r in snapped.collect()}
    near = (7, None, pytest.approx(R * math.radians(1e-4), rel=1e-4))
    assert found == {1: near, None: near, 2: (None,) * 3, 3: (None,) * 3,
                     4: (9, "Side Row", pytest.approx(R * math.radians(2e-4), rel=1e-4))}
    plan = spark._jvm.PythonSQLUtils.explainString(snapped._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"Exchange *\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(_pcell", plan)
    assert shuffled
    for columns in shuffled:
        assert re.sub(r"#\d+L?", "", columns) == "request_id, longitude, latitude, _pcell"
