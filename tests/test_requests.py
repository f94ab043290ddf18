import pytest
from pyspark.sql import functions as F

from geoloom.functions import grids

from geoloom.plans import requests as rq
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (rq.cell_counts, rq.CELL_COUNTS_SQL, [0]),
    (rq.geohash_agency_counts, rq.GEOHASH_AGENCY_COUNTS_SQL, [0]),
    (rq.result_summary, rq.RESULT_SUMMARY_SQL, None),
    (rq.preview_rows, rq.PREVIEW_ROWS_SQL, [0]),
    (rq.agency_hotspots, rq.AGENCY_HOTSPOTS_SQL, [0, 1]),
    (rq.daily_cell_trend, rq.DAILY_CELL_TREND_SQL, [0, 1]),
    (rq.stale_open_requests, rq.STALE_OPEN_REQUESTS_SQL, [0]),
    (rq.address_lookup, rq.ADDRESS_LOOKUP_SQL, [0]),
    (rq.top_request_addresses, rq.TOP_REQUEST_ADDRESSES_SQL, [0]),
    (rq.backfill_request_coordinates, rq.BACKFILL_REQUEST_COORDINATES_SQL, [0]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, sf):
    from tests.conftest import sf_dir
    folder = sf_dir(sf)
    assert_same_rows(fn(spark, folder), sql, folder, sort_cols=key)


def test_geohash_known_values(spark):
    from pyspark.sql import functions as F
    from geoloom.functions import grids
    df = spark.createDataFrame([(-73.750333, 42.736103)], "lon double, lat double")
    row = df.select(grids.geohash("lon", "lat", 3).alias("g3"),
                    grids.geohash("lon", "lat", 7).alias("g7"),
                    grids.geohash_bounds(F.lit("dre"), 3).alias("b"),
                    grids.quadkey("lon", "lat", 3).alias("q")).first()
    assert row.g3 == "dre" and row.g7 == "dree1gb"
    assert (row.b.xmin, row.b.ymin, row.b.xmax, row.b.ymax) == (-74.53125, 42.1875, -73.125, 43.59375)
    assert row.q == "030"


def test_approx_distinct_within_bound(spark, sf001):
    from tests.conftest import sf_dir
    folder = sf_dir("sf0.01")
    got = {r.geohash: (r.distinct_addresses, r.requests)
           for r in rq.approx_distinct_addresses_per_cell(spark, folder).collect()}
    from geoloom.plans.oracle_sql import LATEST_REQUESTS_SQL, duck_geohash, duck_valid
    _, want = duck_rows(f"""SELECT {duck_geohash('longitude', 'latitude', 6)}, count(DISTINCT address_key), count(*)
        FROM ({LATEST_REQUESTS_SQL}) WHERE address_key IS NOT NULL AND {duck_valid('longitude', 'latitude')} GROUP BY 1""", folder)
    assert len(got) == len(want)
    for g, d, n in want:
        est, cnt = got[g]
        assert cnt == n
        assert abs(est - d) <= max(1, 0.05 * d)


def test_closure_quantiles_within_rank_bounds(spark):
    from tests.conftest import sf_dir
    folder = sf_dir("sf0.01")
    got = {r.agency: r for r in rq.closure_time_quantiles(spark, folder).collect()}
    _, rows = duck_rows("""
      WITH r AS (SELECT request_id,
          min(CASE WHEN upper(trim(status)) = 'CLOSED' THEN updated_at END) AS c,
          min(created_at) AS s, arg_max(agency, updated_at) AS agency
        FROM service_requests GROUP BY 1)
      SELECT upper(trim(agency)), epoch(c - s) / 3600.0 FROM r WHERE c IS NOT NULL
        AND upper(trim(agency)) IN ('POL','SAN','HOU','TRN','PWD','PRK','WTR','BLD')""", folder)
    by = {}
    for a, h in rows:
        by.setdefault(a, []).append(h)
    assert set(by) == set(got)
    for a, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[a].closed == n

        def exact(q):
            import math
            k = max(1, math.ceil(q * n - 1e-12))
            return vals[min(k, n) - 1]
        for q, v in ((0.5, got[a].p50_hours), (0.9, got[a].p90_hours)):
            assert exact(max(q - 0.01, 0)) - 1e-9 <= v <= exact(min(q + 0.01, 1)) + 1e-9


def test_dense_cell_clusters_brute_force(spark):
    from tests.conftest import sf_dir
    from geoloom.plans.oracle_sql import LATEST_REQUESTS_SQL, duck_geohash, duck_valid
    folder = sf_dir("sf0.01")
    _, cells = duck_rows(f"""SELECT {duck_geohash('longitude', 'latitude', 7)} g, count(*) FROM ({LATEST_REQUESTS_SQL})
        WHERE {duck_valid('longitude', 'latitude')} GROUP BY 1 HAVING count(*) >= 5""", folder)
    got = {r.geohash: r for r in rq.dense_cell_clusters(spark, folder).collect()}
    assert set(got) == {g for g, _ in cells}
    # Brute force: cells touch when their bounds meet (edge or corner).
    bounds = {r.geohash: r for r in spark.createDataFrame([(g,) for g, _ in cells], "g string").select(
        F.col("g").alias("geohash"), grids.geohash_bounds("g", 7).alias("b")).collect()}
    parent = {g: g for g, _ in cells}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    gs = list(parent)
    for i, a in enumerate(gs):
        for b in gs[i + 1:]:
            A, B = bounds[a].b, bounds[b].b
            if A.xmin <= B.xmax + 1e-12 and B.xmin <= A.xmax + 1e-12 and A.ymin <= B.ymax + 1e-12 and B.ymin <= A.ymax + 1e-12:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for g in gs:
        groups.setdefault(find(g), []).append(g)
    for members in groups.values():
        cid = min(members)
        for g in members:
            assert got[g].cluster_id == cid and got[g].cluster_cells == len(members)


def test_cell_category_pivot_sums(spark):
    from tests.conftest import sf_dir
    folder = sf_dir("odd")
    piv = rq.cell_category_pivot(spark, folder)
    tot = {r.geohash: r["count"] for r in rq.geohash_agency_counts(spark, folder).collect()}
    cats = [c for c in piv.columns if c != "geohash"]
    assert "null" in cats
    for r in piv.collect():
        assert sum(r[c] or 0 for c in cats) == tot[r.geohash]
        assert all(r[c] is None or r[c] > 0 for c in cats)
