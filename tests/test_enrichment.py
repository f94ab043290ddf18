import math

import pytest

from geoloom.plans import enrichment as en
from tests.compare import duck_rows
from tests.conftest import sf_dir
from tests.test_layers import wkt_polys


def inside(polys, x, y):
    for p in polys:
        n = 0
        for r in p:
            for (x1, y1), (x2, y2) in zip(r, r[1:]):
                if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                    n += 1
        if n % 2:
            return True
    return False


def ok(x, y):
    return (x is not None and y is not None and not math.isnan(x) and not math.isnan(y)
            and -180 <= x <= 180 and -90 <= y <= 90)


def layer(folder):
    _, rows = duck_rows("SELECT code, wkt FROM boundaries", folder)
    out = {}
    for c, w in rows:
        p = wkt_polys(w)
        if isinstance(p, list) and p:
            out[c] = p
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_point_in_polygon_brute_force(spark, sf):
    folder = sf_dir(sf)
    lay = layer(folder)
    _, places = duck_rows("SELECT pb_id, longitude, latitude FROM places", folder)
    want = {(p, c) for p, x, y in places if ok(x, y) for c, g in lay.items() if inside(g, x, y)}
    got = {(r.pb_id, r.code) for r in en.point_in_polygon(spark, folder).collect()}
    assert got == want
    left = en.point_in_polygon_left(spark, folder).collect()
    matched = {(r.pb_id, r.code) for r in left if r.code is not None}
    lonely = [r.pb_id for r in left if r.code is None]
    assert matched == want
    assert sorted(lonely) == sorted({p for p, _, _ in places} - {p for p, _ in want})


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_boundary_enrichment_brute_force(spark, sf):
    folder = sf_dir(sf)
    lay = layer(folder)
    _, pts = duck_rows("SELECT pbkey, TRY_CAST(trim(lon) AS DOUBLE), TRY_CAST(trim(lat) AS DOUBLE) "
                       "FROM address_points", folder)
    want = {(p, c) for p, x, y in pts if ok(x, y) for c, g in lay.items() if inside(g, x, y)}
    rows = en.boundary_enrichment(spark, folder).collect()
    assert {(r.pbkey, r.code) for r in rows} == want
    assert len(rows) == len(want)
    assert all(r.wkt.startswith("POINT (") for r in rows)


def test_counts_per_boundary(spark):
    folder = sf_dir("sf0.001")
    by = en.requests_by_boundary(spark, folder).collect()
    dens = {r.code: r for r in en.request_density_by_boundary(spark, folder).collect()}
    total = {}
    for r in by:
        total[r.code] = total.get(r.code, 0) + r.requests
    for code, r in dens.items():
        assert r.requests == total.get(code, 0)
        assert math.isclose(r.per_sq_km, r.requests / r.area_sq_km)
    wl = en.district_workload(spark, folder).collect()
    assert wl and all(r.open_requests >= 0 for r in wl)
    ind = en.places_per_boundary_industry(spark, folder).collect()
    assert sum(r.places for r in ind) == len(en.point_in_polygon(spark, folder).collect())
