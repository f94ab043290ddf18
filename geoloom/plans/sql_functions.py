"""The layer, measurement, relation, overlay and grid jobs from SQL.

``register(spark, folder)`` publishes temporary views of the parsed layers
and of the job results, and temporary SQL functions for the per-row grid,
distance and projection expressions. SQL functions are inlined by the
analyzer into ordinary expressions, so they stay inside generated code.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import edges as E
from geoloom.functions import geometry as G
from geoloom.plans import layers as L
from geoloom.plans import relations as REL

_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

_GEOMETRY = G.GEOMETRY.simpleString()


def _spread_index(value: str, half: int, bits: str) -> str:
    """SQL for the interval of [-half, half] that holds ``value``, its bits moved to even places.

    The estimate is checked against the interval's edge, since adding ``half`` may round up.
    """
    width = f"({2 * half}D / POW(2, {bits}))"
    guess = f"FLOOR(({value} + {half}D) / {width})"
    index = f"{guess} - IF({value} < {guess} * {width} - {half}D, 1, 0)"
    return f"CAST(conv(bin(LEAST(GREATEST({index}, 0), CAST(POW(2, {bits}) AS BIGINT) - 1)), 4, 10) AS BIGINT)"


def _extreme(pick: str, axis: int) -> str:
    return f"{pick}(transform(concat(g.points, flatten(g.lines), flatten(flatten(g.polygons))), c -> c[{axis}]))"


# Scalar functions: name, parameters, return type, body.
SCALAR_FUNCTIONS = [
    ("ST_GeoHash", "lon DOUBLE, lat DOUBLE, p INT", "STRING", f"""
     CASE WHEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT isnan(lon) AND NOT isnan(lat) THEN
       translate(lpad(conv(CAST(IF((5 * p) % 2 = 0, 2, 1) * {_spread_index("lon", 180, "CEIL(5 * p / 2D)")}
                              + IF((5 * p) % 2 = 0, 1, 2) * {_spread_index("lat", 90, "FLOOR(5 * p / 2D)")}
         AS STRING), 10, 32), p, '0'), '{_DIGITS}', '{_ALPHABET}')
     END"""),
    ("ST_SquareHash", "lon DOUBLE, lat DOUBLE, z INT", "STRING", """
     lpad(conv(CAST(
       CAST(conv(bin(LEAST(GREATEST(FLOOR((lon + 180D) / 360D * POW(2, z)), 0), POW(2, z) - 1)), 4, 10) AS BIGINT)
       + 2 * CAST(conv(bin(LEAST(GREATEST(FLOOR((1D - LN(TAN(RADIANS(LEAST(GREATEST(lat, -85.05112878D), 85.05112878D)))
            + 1D / COS(RADIANS(LEAST(GREATEST(lat, -85.05112878D), 85.05112878D)))) / PI()) / 2D * POW(2, z)), 0),
            POW(2, z) - 1)), 4, 10) AS BIGINT) AS STRING), 10, 4), z, '0')"""),
    ("ST_DistanceMeters", "lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE", "DOUBLE", """
     2D * 6371008.8D * ASIN(SQRT(LEAST(1D, POW(SIN(RADIANS(lat2 - lat1) / 2D), 2)
       + COS(RADIANS(lat1)) * COS(RADIANS(lat2)) * POW(SIN(RADIANS(lon2 - lon1) / 2D), 2))))"""),
    ("ST_MercatorX", "lon DOUBLE", "DOUBLE", "6378137D * RADIANS(lon)"),
    ("ST_MercatorY", "lat DOUBLE", "DOUBLE",
     "6378137D * LN(TAN(PI() / 4D + RADIANS(LEAST(GREATEST(lat, -85.05112878D), 85.05112878D)) / 2D))"),
    ("ST_Point", "lon DOUBLE, lat DOUBLE", _GEOMETRY, f"""
     CAST(named_struct('kind', 'Point', 'points', array(array(lon, lat)), 'lines', array(), 'polygons', array())
          AS {_GEOMETRY})"""),
    ("ST_IsNullGeom", f"g {_GEOMETRY}", "BOOLEAN", "g IS NULL"),
    ("ST_X", f"g {_GEOMETRY}", "DOUBLE", "CASE WHEN g.kind = 'Point' THEN g.points[0][0] END"),
    ("ST_Y", f"g {_GEOMETRY}", "DOUBLE", "CASE WHEN g.kind = 'Point' THEN g.points[0][1] END"),
    ("ST_XMin", f"g {_GEOMETRY}", "DOUBLE", _extreme("array_min", 0)),
    ("ST_XMax", f"g {_GEOMETRY}", "DOUBLE", _extreme("array_max", 0)),
    ("ST_YMin", f"g {_GEOMETRY}", "DOUBLE", _extreme("array_min", 1)),
    ("ST_YMax", f"g {_GEOMETRY}", "DOUBLE", _extreme("array_max", 1)),
]

#: Metres in a unit of length; areas are in the squares of these.
UNITS = {"m": 1.0, "km": 1000.0, "ft": 0.3048, "mi": 1609.344}


def _shapes(geoms: pd.DataFrame) -> list:
    return [None if kind is None else E.shape_edges(*rest)
            for kind, *rest in geoms[["kind", "points", "lines", "polygons"]].itertuples(index=False)]


def _relation(answer, kind: T.DataType):
    """An Arrow function of two geometries; null if either is null."""
    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
        return pd.Series([None if x is None or y is None else answer(E.relate(*x, *y))
                          for x, y in zip(_shapes(a), _shapes(b))], dtype=object)
    return F.pandas_udf(compare, kind)


def _measure(metres, power: int = 1):
    """An Arrow function of a geometry and a unit; null for a null geometry or an unknown unit."""
    def measure(g: pd.DataFrame, unit: pd.Series) -> pd.Series:
        size = pd.Series([None if s is None else metres(*s) for s in _shapes(g)], dtype=float)
        return size / unit.str.removeprefix("sq ").map(UNITS).astype(float) ** power
    return F.pandas_udf(measure, T.DoubleType())


# Functions that compare or measure outlines, in Arrow batches.
OUTLINE_FUNCTIONS = {
    "ST_Intersects": _relation(lambda r: r.intersects, T.BooleanType()),
    "ST_Disjoint": _relation(lambda r: not r.intersects, T.BooleanType()),
    "ST_Within": _relation(lambda r: r.within, T.BooleanType()),
    "ST_Overlaps": _relation(lambda r: r.overlaps, T.BooleanType()),
    "ST_SharedArea": _relation(lambda r: (r.shared_m2 or 0.0) / 1e6, T.DoubleType()),
    "ST_Area": _measure(lambda edges, rings: float(E.areas_m2(edges[:rings]).sum()), 2),
    "ST_Perimeter": _measure(lambda edges, rings: float(E.lengths_m(edges[:rings]).sum())),
    "ST_Length": _measure(lambda edges, rings: float(E.lengths_m(edges[rings:]).sum())),
}


def register(spark: SparkSession, folder: str) -> list[str]:
    """Create the views and functions; returns the view names."""
    for name, params, ret, body in SCALAR_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {ret} RETURN {body}")
    for name, function in OUTLINE_FUNCTIONS.items():
        spark.udf.register(name, function)
    views = {
        "boundaries_layer": L.parsed_layer(spark, folder, "boundaries", "composite_crime_category"),
        "districts_layer": L.parsed_layer(spark, folder, "districts", "agency"),
        "roads_layer": L.parsed_layer(spark, folder, "roads", "street_name"),
        "landmarks_layer": L.parsed_layer(spark, folder, "landmarks", "name"),
        "boundary_area": L.layer_area(spark, folder),
        "road_length": L.layer_length(spark, folder),
        "district_perimeter": L.layer_perimeter(spark, folder),
        "district_extent": L.layer_extents(spark, folder),
        "district_hull": L.hull_layer(spark, folder),
        "boundary_district_intersects": REL.join_intersects(spark, folder),
        "boundary_district_within": REL.join_within(spark, folder),
        "boundary_district_overlaps": REL.join_overlaps(spark, folder),
        "police_overlay": REL.overlay_intersection(spark, folder),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


SPATIAL_SQL_QUERY = """
SELECT b.code,
       a.area_sq_km,
       ST_GeoHash((e.xmin + e.xmax) / 2, (e.ymin + e.ymax) / 2, 6) AS centre_geohash,
       ST_SquareHash((e.xmin + e.xmax) / 2, (e.ymin + e.ymax) / 2, 12) AS centre_quadkey,
       ST_MercatorX((e.xmin + e.xmax) / 2) AS centre_x,
       ST_MercatorY((e.ymin + e.ymax) / 2) AS centre_y,
       ST_DistanceMeters(e.xmin, e.ymin, e.xmax, e.ymax) AS diagonal_m,
       (SELECT count(*) FROM boundary_district_intersects i WHERE i.code = b.code) AS districts_met,
       (SELECT coalesce(sum(o.area_sq_km), 0D) FROM police_overlay o WHERE o.code = b.code) AS police_area_sq_km
FROM boundaries_layer b
JOIN boundary_area a ON a.code = b.code
JOIN (SELECT code, geom.kind AS kind,
             array_min(transform(flatten(flatten(geom.polygons)), p -> p[0])) AS xmin,
             array_min(transform(flatten(flatten(geom.polygons)), p -> p[1])) AS ymin,
             array_max(transform(flatten(flatten(geom.polygons)), p -> p[0])) AS xmax,
             array_max(transform(flatten(flatten(geom.polygons)), p -> p[1])) AS ymax
      FROM boundaries_layer) e ON e.code = b.code
"""


def sql_spatial_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL surface and run a query that combines views and functions."""
    register(spark, folder)
    return spark.sql(SPATIAL_SQL_QUERY)
