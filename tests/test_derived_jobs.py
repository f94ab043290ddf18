"""Hot spots, merged listings, trade areas, routing, point layer and geocoding accuracy.

Each is held against a plain version over the small tables.
"""

import math
import struct
from collections import Counter, defaultdict

import pytest

from geoloom.plans import enrichment, layers, proximity, requests
from tests.compare import duck_rows
from tests.conftest import sf_dir


def _valid(lon, lat):
    return None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90


def _metres(a, b):
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_hotspot_significance(spark, sf):
    # A geohash of seven characters is a cell of 2**18 columns and 2**17 rows.
    _, rows = duck_rows("SELECT request_id, longitude, latitude FROM service_requests QUALIFY row_number() OVER "
                        "(PARTITION BY request_id ORDER BY updated_at DESC) = 1", sf_dir(sf))
    cells = Counter((int((x + 180) / 360 * 2 ** 18), int((y + 90) / 180 * 2 ** 17)) for _, x, y in rows if _valid(x, y))
    n, mean = len(cells), sum(cells.values()) / len(cells)
    deviation = math.sqrt(sum((c - mean) ** 2 for c in cells.values()) / n)
    want = []
    for (i, j), count in cells.items():
        near = [cells[i + a, j + b] for a in (-1, 0, 1) for b in (-1, 0, 1) if (i + a, j + b) in cells]
        w, s = len(near), sum(near)
        want.append((count, w, s, (s - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))))
    got = sorted(tuple(r)[1:] for r in requests.hotspot_significance(spark, sf_dir(sf)).collect())
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert all(math.isclose(g[3], w[3], rel_tol=1e-6, abs_tol=1e-9) for g, w in zip(got, sorted(want)))


def test_hotspots_at_the_edges_of_the_map(spark, tmp_path):
    nan = float("nan")
    rows = [(1, 1, 179.9999, 10.0), (2, 1, -179.9999, 10.0),  # touch across the date line
            (3, 1, 0.0, 90.0), (4, 1, 0.0015, 90.0),  # touch at the pole
            (5, 1, None, 10.0), (6, 1, nan, 10.0), (None, 1, 60.0, 60.0),
            (7, 1, 50.0, 50.0), (7, 2, 0.0, 90.0), (7, 2, 0.0, 90.0)]
    (spark.createDataFrame(rows, "request_id long, day int, longitude double, latitude double")
     .selectExpr("request_id", "longitude", "latitude", "timestamp_seconds(day * 86400) AS updated_at")
     .write.parquet(str(tmp_path / "service_requests.parquet")))
    found = requests.hotspot_significance(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[1:4] for r in found) == [(1, 1, 1), (1, 2, 2), (1, 2, 2), (1, 2, 3), (2, 2, 3)]


def test_merged_listings(spark):
    folder = sf_dir("sf0.01")
    _, places = duck_rows("SELECT pb_id, web_url FROM places", folder)
    group = {p: p for p, _ in places}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p
    for pair in proximity.duplicate_places(spark, folder).collect():
        a, b = sorted((root(pair["pb_id_a"]), root(pair["pb_id_b"])))
        group[b] = a
    members = defaultdict(list)
    for p, url in sorted(places):
        members[root(p)].append(url)
    want = {p: (len(urls), next((u for u in urls if u is not None), None)) for p, urls in members.items()}
    got = proximity.merge_duplicate_places(spark, folder).collect()
    assert {r["pb_id"]: (r["listings"], r["web_url"]) for r in got} == want
    assert len(got) == len(want) < len(places)


def test_trade_areas(spark):
    folder = sf_dir("sf0.01")
    _, places = duck_rows("SELECT pb_id, sic1, longitude, latitude FROM places", folder)
    _, homes = duck_rows("SELECT TRY_CAST(lon AS DOUBLE), TRY_CAST(lat AS DOUBLE) FROM address_points "
                         "WHERE prop_type = 'R'", folder)
    reach, expected = Counter(), Counter()
    for home in (h for h in homes if _valid(*h)):
        weights = defaultdict(dict)
        for pb_id, sic1, *at in places:
            if _valid(*at) and abs(at[1] - home[1]) < 0.01 and (d := _metres(home, at)) <= 804.672:
                weights[sic1][pb_id] = max(d, 10.0) ** -2
        for rivals in weights.values():
            for pb_id, weight in rivals.items():
                reach[pb_id] += 1
                expected[pb_id] += weight / sum(rivals.values())
    got = {r["pb_id"]: r for r in proximity.trade_area_households(spark, folder).collect()}
    assert {p: r["households_in_reach"] for p, r in got.items()} == reach
    assert all(math.isclose(r["expected_households"], expected[p], rel_tol=1e-9) for p, r in got.items())


def test_requests_reach_districts_of_their_agency(spark):
    folder = sf_dir("sf0.001")
    found = enrichment.responsible_districts(spark, folder)
    assert dict(found.dtypes) == {"request_id": "bigint", "district_id": "string", "district_name": "string",
                                  "crew_count": "bigint"}
    _, agencies = duck_rows("SELECT request_id, upper(trim(arg_max(agency, updated_at))) FROM service_requests "
                            "GROUP BY request_id", folder)
    _, districts = duck_rows("SELECT district_id, upper(trim(agency)) FROM districts", folder)
    agency, owner = dict(agencies), dict(districts)
    rows = found.collect()
    assert rows and all(agency[r["request_id"]] == owner[int(r["district_id"])] for r in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_point_layer(spark, sf):
    _, places = duck_rows("SELECT pb_id, longitude, latitude FROM places", sf_dir(sf))
    want = Counter((p, struct.pack("<BIdd", 1, 1, x, y) if _valid(x, y) else None,
                    None not in (x, y) and not _valid(x, y)) for p, x, y in places)
    got = layers.ingest_points(spark, sf_dir(sf)).collect()
    assert Counter((r["pb_id"], r["geometry"] and bytes(r["geometry"]), r["error"]) for r in got) == want
