"""Cases at the edge: the date line, numbers written as text, filled holes, shared parts, long chains.

All rows are made up for the tests.
"""

import math

from geoloom.functions import geometry as G
from geoloom.functions.grids import decimal_number
from geoloom.operators.components import connected_components
from geoloom.operators.proximity import distance_join


def test_pairs_across_the_date_line(spark):
    step = 0.004
    points = [(i, 180 - step * (i + 0.5) if i % 2 else -180 + step * (i + 0.5), 10.0) for i in range(8)]
    a = spark.createDataFrame(points, "a long, ax double, ay double")
    b = spark.createDataFrame(points, "b long, bx double, by double")

    def metres(p, q):
        lon = math.radians(abs((p - q + 180) % 360 - 180))
        return 2 * 6371008.8 * math.asin(math.cos(math.radians(10)) * math.sin(lon / 2))

    for radius in (152.4, 804.672, 2500.0):
        got = {(r["a"], r["b"]) for r in distance_join(a, b, radius, ("ax", "ay"), ("bx", "by")).collect()}
        assert got == {(i, j) for i, p, _ in points for j, q, _ in points if metres(p, q) <= radius}


def test_only_decimal_text_is_a_number(spark):
    texts = ["12.5", " -7 ", "+1", ".5", "5.", "1e2", "12.5d", "0x1p3", "NaN", "", None, "1,5"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_number("t")).collect()
    assert [r[0] for r in got] == [12.5, -7.0, 1.0, 0.5, 5.0, 100.0] + [None] * 6


def test_long_chain_is_one_component(spark):
    n = 5000
    order = [0, *range(2, n), 1]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(spark.range(n + 1), edges).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in got} == {(0, n), (n, 1)}


def test_wkt_follows_its_grammar(spark):
    good = {"POINT (1 2)": 1, "point(.5 5.)": 1, "POINT (+1 -02.50)": 1, "POLYGON ((0 0,\n1 0, 1 1, 0 0))": 4,
            "POLYGON EMPTY": 0, "MULTIPOINT (1 2, 3 4)": 2, "MULTIPOINT ((1 2), (3 4))": 2}
    bad = ["POINT (1 2))", "POINT (1 2) x", "POINT (1 2, 3 4)", "POLYGON ((0 0, 1 0, 1 1, 0 0)", "LINESTRING (1 2, 3 x)",
           "POLYGON ((0 0, 1 0, 1 1, 0 0), 1 2)", "POINTEMPTY", ""]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", G.parse_wkt("t").alias("p"))
    got = {r["t"]: (r["p"]["error"], r["n"]) for r in rows.select("*", G.vertex_count("p.geom").alias("n")).collect()}
    assert {t: got[t] for t in good} == {t: (False, n) for t, n in good.items()}
    assert all(got[t][0] for t in bad)


def test_geojson_altitudes_collections_and_surplus_text(spark):
    point = '{"type": "Point", "coordinates": [1, 2, 30]}'
    texts = [point, '{"type": "GeometryCollection", "geometries": [%s, %s]}' % (point, point), point + "}",
             point + "," + point, '{"type": "Point", "coordinates": [1]}', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", G.parse_geojson("t").alias("p"))
    got = [(r["p"]["error"], r["p"]["geom"] and r["p"]["geom"]["points"]) for r in rows.orderBy("i").collect()]
    assert got == [(False, [[1.0, 2.0]]), (False, [[1.0, 2.0]] * 2), (True, None), (True, None), (True, None),
                   (False, None)]
