import math

from geoloom.functions import geometry as G
from geoloom.functions import grids
from geoloom.plans import sql_functions as sq
from tests.conftest import sf_dir


def test_sql_functions_agree_with_column_functions(spark):
    folder = sf_dir("sf0.001")
    sq.register(spark, folder)
    pts = spark.createDataFrame([(-73.750333, 42.736103), (-75.80125535438748, 39.659173179801655),
                                 (179.9, -89.9), (-180.0, 90.0), (-1e-15, -1e-15), (180.0, 0.0)], "lon double, lat double")
    pts.createOrReplaceTempView("pts")
    for p in (3, 6, 7, 12):
        a = [r[0] for r in spark.sql(f"SELECT ST_GeoHash(lon, lat, {p}) FROM pts").collect()]
        b = [r[0] for r in pts.select(grids.geohash("lon", "lat", p)).collect()]
        assert a == b
    a = [r[0] for r in spark.sql("SELECT ST_SquareHash(lon, lat, 16) FROM pts").collect()]
    b = [r[0] for r in pts.select(grids.quadkey("lon", "lat", 16)).collect()]
    assert a == b
    row = spark.sql("SELECT ST_MercatorX(-73.750333), ST_MercatorY(42.736103)").first()
    assert math.isclose(row[0], -8209849.515, abs_tol=1e-3) and math.isclose(row[1], 5271889.906, abs_tol=1e-3)
    out = sq.sql_spatial_functions(spark, folder).collect()
    assert out and all(r.area_sq_km > 0 and len(r.centre_geohash) == 6 for r in out)


def test_geometry_functions_from_sql(spark):
    sq.register(spark, sf_dir("sf0.001"))
    row = spark.sql("SELECT ST_X(p), ST_Y(p), ST_XMin(p), ST_YMax(p), ST_IsNullGeom(p), ST_IsNullGeom(NULL) "
                    "FROM (SELECT ST_Point(-73.75, 42.73) AS p)").first()
    assert tuple(row) == (-73.75, 42.73, -73.75, 42.73, False, True)
    shapes = ["POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))", "POLYGON ((1 1, 1 3, 3 3, 3 1, 1 1))",
              "POLYGON ((0.5 0.5, 1 0.5, 1 1, 0.5 1, 0.5 0.5))", "LINESTRING (5 5, 6 5)", None]
    rows = spark.createDataFrame(list(enumerate(shapes)), "i int, wkt string").select("i", G.parse_wkt("wkt")["geom"].alias("g"))
    rows.createOrReplaceTempView("shapes")
    got = {r[0]: tuple(r[1:]) for r in spark.sql(
        "SELECT b.i, ST_Intersects(a.g, b.g), ST_Disjoint(a.g, b.g), ST_Within(b.g, a.g), ST_Overlaps(a.g, b.g) "
        "FROM shapes a JOIN shapes b ON a.i = 0 AND b.i > 0").collect()}
    assert got == {1: (True, False, False, True), 2: (True, False, True, False), 3: (False, True, False, False),
                   4: (None,) * 4}
    sizes = spark.sql("SELECT i, ST_Area(g, 'sq km') a, ST_Perimeter(g, 'km') p, ST_Length(g, 'm') l FROM shapes")
    wanted = {r[0]: r[1:] for r in rows.where("g IS NOT NULL").select(
        "i", G.area_m2("g") / 1e6, G.perimeter_m("g") / 1e3, G.length_m("g")).collect()}
    for r in sizes.collect():
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(r[1:], wanted[r.i])) if r.i in wanted \
            else r[1:] == (None,) * 3
