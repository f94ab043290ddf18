import math

import pytest
from pyspark.sql import functions as F

from geoloom.operators.proximity import Grid, distance_join, nearest, nearest_in_rounds
from geoloom.plans import proximity as px
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import sf_dir

CASES = [
    (px.nearby_places_enrichment, px.NEARBY_PLACES_ENRICHMENT_SQL, [1, 4]),
    (px.join_by_distance, px.JOIN_BY_DISTANCE_SQL, [0, 2]),
    (px.join_by_distance_topk, px.JOIN_BY_DISTANCE_TOPK_SQL, [0, 4]),
    (px.reverse_geocode, px.REVERSE_GEOCODE_SQL, [0]),
    (px.duplicate_complaints, px.DUPLICATE_COMPLAINTS_SQL, [0, 1]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_cross_product(spark, fn, sql, key, sf):
    folder = sf_dir(sf)
    assert_same_rows(fn(spark, folder), sql, folder, sort_cols=key, rel=1e-9, abs_=1e-6)


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def _ok(lon, lat):
    return (lon is not None and lat is not None and not math.isnan(lon) and not math.isnan(lat)
            and -180 <= lon <= 180 and -90 <= lat <= 90)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_duplicate_places_brute_force(spark, sf):
    folder = sf_dir(sf)
    _, rows = duck_rows("SELECT pb_id, name, longitude, latitude FROM places", folder)
    rows = [r for r in rows if _ok(r[2], r[3])]

    def norm(s):
        return " ".join(s.split()).casefold() if s is not None else None
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] is not None and b[1] is not None and norm(a[1]) == norm(b[1]) \
                    and _hav(a[2], a[3], b[2], b[3]) <= 25:
                want.add((a[0], b[0]))
    got = {(r.pb_id_a, r.pb_id_b) for r in px.duplicate_places(spark, folder).collect()}
    assert got == want


def test_nearest_place_quantiles_brute_force(spark):
    folder = sf_dir("sf0.001")
    _, b = duck_rows("SELECT TRY_CAST(trim(lon) AS DOUBLE), TRY_CAST(trim(lat) AS DOUBLE) "
                     "FROM address_points WHERE type = 'P'", folder)
    _, p = duck_rows("SELECT longitude, latitude FROM places", folder)
    b = [r for r in b if _ok(*r)]
    p = [r for r in p if _ok(*r)]
    d = sorted(min(_hav(x, y, u, v) for u, v in p) for x, y in b)
    row = px.nearest_place_distance_quantiles(spark, folder).first()
    assert row.buildings == len(d)
    n = len(d)

    def exact(q):
        return d[min(max(1, math.ceil(q * n - 1e-12)), n) - 1]
    for q, v in ((0.25, row.p25_m), (0.5, row.p50_m), (0.75, row.p75_m)):
        assert exact(q - 0.01) - 1e-6 <= v <= exact(q + 0.01) + 1e-6


def test_names_fold_case_and_keep_accents(spark):
    same = [("Straße", "STRASSE"), ("σας", "ΣΑΣ"), ("σας", "σασ"), ("CAFÉ  Rio ", "café rio"), ("ẞ", "ss")]
    rows = spark.createDataFrame([*same, ("Cafe", "Café")], "a string, b string")
    got = rows.select(px.normalized_name("a") == px.normalized_name("b")).collect()
    assert [r[0] for r in got] == [True] * len(same) + [False]


def test_copied_points_do_not_pass_through_the_driver(spark):
    here = spark.createDataFrame([(1, 10.0, 50.0), (2, 11.0, 50.0)], "a long, ax double, ay double")
    there = spark.createDataFrame([(7, 10.0001, 50.0), (8, 12.0, 50.0)], "b long, bx double, by double")
    pairs = distance_join(here, there, 25.0, ("ax", "ay"), ("bx", "by"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [(r.a, r.b) for r in pairs.collect()] == [(1, 7)]


def test_plans_hold_no_list_of_all_grid_columns(spark):
    points = spark.createDataFrame([(-170.0, 89.9999), (10.0, 50.0)], "x double, y double")
    cells = points.select("y", F.explode(Grid.for_radius(20_000).cover(F.col("x"), F.col("y"), 20_000)).alias("cell"))
    assert "ArrayData" not in cells._jdf.queryExecution().optimizedPlan().toString()
    counts = {r.y: (r.n, r.d) for r in cells.groupBy("y").agg(
        F.count("cell").alias("n"), F.countDistinct("cell").alias("d")).collect()}
    # A circle around a pole meets every column of its rows once.
    assert counts[89.9999][0] == counts[89.9999][1] >= Grid.for_radius(20_000).cols
    assert counts[50.0][0] == counts[50.0][1] <= 12


def test_only_addresses_around_a_place_are_compared(spark):
    here = spark.createDataFrame([("dense", 10.0), ("sparse", 11.0), ("none", 20.0)], "p string, x double").withColumn(
        "y", F.lit(50.0))
    # A hundred points follow each other 10 m apart, and two lie 600 m and 700 m from the second place.
    there = spark.range(100).selectExpr("id AS q", "10 + id * 0.00014D AS qx").union(
        spark.createDataFrame([(200, 11.0084), (201, 11.0098)], "q long, qx double")).withColumn("qy", F.lit(50.0))
    compared = []

    def search(todo, radius):
        pairs = distance_join(there, todo, radius, ("qx", "qy"), ("x", "y"))
        compared.append(pairs.count())
        return nearest(pairs, ["p"], [F.col("distance_m"), F.col("q")], 3)
    found = nearest_in_rounds(here, "p", 3, 800.0, search, rounds=3)
    assert sorted((r.p, r["rank"], r.q) for r in found.collect()) == [
        ("dense", 1, 0), ("dense", 2, 1), ("dense", 3, 2), ("sparse", 1, 200), ("sparse", 2, 201)]
    assert sum(compared) < 10
