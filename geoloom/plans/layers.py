"""Layer jobs: ingest and export geometry text, measure features, bin and
project coordinates, and describe layer fields."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import geometry as G
from geoloom.functions import grids
from geoloom.functions.edges import zone_corners
from geoloom.functions.grids import decimal_number, valid_point
from geoloom.operators.dissolve import union_shapes
from geoloom.session import ensure_checkpoint_dir
from geoloom.sources.tables import read_table

# Geometry column and format of each layer table.
LAYERS = {
    "boundaries": ("code", "wkt", G.parse_wkt),
    "districts": ("district_id", "kml", G.parse_kml),
    "roads": ("road_id", "wkb", G.parse_wkb),
    "landmarks": ("landmark_id", "geojson", G.parse_geojson),
}


def parsed_layer(spark: SparkSession, folder: str, name: str, *cols: str,
                 keep_invalid: bool = False) -> DataFrame:
    """A layer with its geometry parsed into the ``geom`` struct.

    By default rows whose geometry is null, malformed or empty are left out.
    """
    key, gcol, parse = LAYERS[name]
    df = read_table(spark, folder, name)
    parsed = parse(F.col(gcol))
    if keep_invalid:
        return df.select(key, *cols, F.inline(F.array(parsed)))
    # Generated rows are parsed once; a filter on a parsed column would parse again.
    usable = F.filter(F.array(parsed["geom"]), lambda g: g.isNotNull() & (G.vertex_count(g) > 0))
    return df.select(key, *cols, F.explode(usable).alias("geom"))


def _ingest(spark, folder, name, extra):
    key = LAYERS[name][0]
    lay = parsed_layer(spark, folder, name, keep_invalid=True)
    b = G.bounds("geom")
    cols = [key, F.col("geom.kind").alias("kind")] + extra + [
        b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
        b["xmax"].alias("xmax"), b["ymax"].alias("ymax"), "error"]
    return lay.select(*cols)


def ingest_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary WKT to typed polygons: kind, parts, rings, vertices, bounds, error."""
    return _ingest(spark, folder, "boundaries", [
        F.when(F.col("geom").isNotNull(), F.size("geom.polygons")).alias("parts"),
        F.when(F.col("geom").isNotNull(), G.ring_count("geom")).alias("rings"),
        F.when(F.col("geom").isNotNull(), G.vertex_count("geom")).alias("vertices")])


def ingest_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Landmark GeoJSON to typed geometries: kind, vertices, bounds, error."""
    return _ingest(spark, folder, "landmarks", [
        F.when(F.col("geom").isNotNull(), G.vertex_count("geom")).alias("vertices")])


def ingest_wkb(spark: SparkSession, folder: str) -> DataFrame:
    """Road WKB, either byte order, to typed lines: kind, parts, vertices, bounds, error."""
    return _ingest(spark, folder, "roads", [
        F.when(F.col("geom").isNotNull(), G.part_count("geom")).alias("parts"),
        F.when(F.col("geom").isNotNull(), G.vertex_count("geom")).alias("vertices")])


def ingest_kml(spark: SparkSession, folder: str) -> DataFrame:
    """District KML to typed polygons: kind, rings, vertices, bounds, error."""
    return _ingest(spark, folder, "districts", [
        F.when(F.col("geom").isNotNull(), G.ring_count("geom")).alias("rings"),
        F.when(F.col("geom").isNotNull(), G.vertex_count("geom")).alias("vertices")])


def ingest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Place coordinates to a point layer of WKB; error marks coordinates that cannot be used."""
    p = read_table(spark, folder, "places", ["pb_id", "name", "longitude", "latitude"])
    usable = valid_point("longitude", "latitude")
    given = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return p.select("pb_id", "name",
                    G.to_wkb(F.when(usable, G.point_geometry("longitude", "latitude"))).alias("geometry"),
                    (given & ~usable).alias("error"))


def flag_null_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries whose wkt is null, EMPTY or unparseable."""
    lay = parsed_layer(spark, folder, "boundaries", keep_invalid=True)
    usable = F.col("geom").isNotNull() & (G.vertex_count("geom") > 0)
    return lay.select("code", (~F.coalesce(usable, F.lit(False))).alias("is_null_geom"))


def _usable(geom: str = "geom"):
    return F.col(geom).isNotNull() & (G.vertex_count(geom) > 0)


def export_geojson(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "boundaries", keep_invalid=True)
    return lay.select("code", F.when(_usable(), G.to_geojson("geom")).alias("geojson"))


def export_wkb(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "districts", keep_invalid=True)
    return lay.select("district_id", G.to_wkb(F.when(_usable(), F.col("geom"))).alias("wkb"))


def export_kml(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "roads", keep_invalid=True)
    return lay.select("road_id", F.when(_usable(), G.to_kml("geom")).alias("kml"))


def layer_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "landmarks", keep_invalid=True)
    is_pt = F.col("geom.kind") == "Point"
    return lay.select("landmark_id", F.when(is_pt, F.col("geom.points")[0][0]).alias("x"),
                      F.when(is_pt, F.col("geom.points")[0][1]).alias("y"))


def layer_extents(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "districts", keep_invalid=True)
    b = G.bounds("geom")
    return lay.select("district_id", b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
                      b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))


def layer_area(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "boundaries", keep_invalid=True)
    return lay.select("code", F.when(_usable(), G.area_m2("geom") / F.lit(1e6)).alias("area_sq_km"))


def layer_length(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "roads", keep_invalid=True)
    return lay.select("road_id", F.when(_usable(), G.length_m("geom") / F.lit(1e3)).alias("length_km"))


def layer_perimeter(spark: SparkSession, folder: str) -> DataFrame:
    lay = parsed_layer(spark, folder, "districts", keep_invalid=True)
    return lay.select("district_id",
                      F.when(_usable(), G.perimeter_m("geom") / F.lit(1e3)).alias("perimeter_km"))


def reproject_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Place coordinates to Web Mercator metres (EPSG:3857)."""
    p = read_table(spark, folder, "places", ["pb_id", "longitude", "latitude"])
    x, y = grids.to_mercator("longitude", "latitude")
    return p.select("pb_id", x.alias("x"), y.alias("y"))


def square_cell_counts(spark: SparkSession, folder: str, level: int = 16) -> DataFrame:
    """Places per quadkey tile, with the tile's bounds."""
    p = read_table(spark, folder, "places", ["longitude", "latitude"]).where(
        valid_point("longitude", "latitude"))
    counts = (p.select(grids.quadkey("longitude", "latitude", level).alias("quadkey"))
              .groupBy("quadkey").agg(F.count(F.lit(1)).alias("places")))
    b = grids.quadkey_bounds("quadkey", level)
    return counts.select("quadkey", "places", b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
                         b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))


def cell_of_point(spark: SparkSession, folder: str, precision: int = 8) -> DataFrame:
    """Each place's geohash cell and the cell's rectangle."""
    p = read_table(spark, folder, "places", ["pb_id", "longitude", "latitude"])
    gh = p.select("pb_id", grids.geohash("longitude", "latitude", precision).alias("geohash"))
    b = grids.geohash_bounds("geohash", precision)
    return gh.select("pb_id", "geohash", b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
                     b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))


def prepare_points(spark: SparkSession, folder: str) -> DataFrame:
    """Address point text coordinates to checked doubles with a validity flag."""
    p = read_table(spark, folder, "address_points", ["pbkey", "lon", "lat"])
    lon = decimal_number("lon")
    lat = decimal_number("lat")
    lon_ok = lon.isNotNull() & ~F.isnan(lon) & lon.between(-180.0, 180.0)
    lat_ok = lat.isNotNull() & ~F.isnan(lat) & lat.between(-90.0, 90.0)
    out = p.select("pbkey", F.when(lon_ok, lon).alias("lon"), F.when(lat_ok, lat).alias("lat"))
    return out.withColumn("valid", F.col("lon").isNotNull() & F.col("lat").isNotNull())


def split_rows(spark: SparkSession, folder: str, buckets: int = 1024) -> DataFrame:
    """Split address points into two halves, repeatably.

    Rows are spread over hash buckets; inside each bucket they are numbered in
    the order of a second hash and alternate between sides, and the side of a
    bucket's first row alternates between buckets. The assignment depends only
    on pbkey, never on row order or partitioning, and each side's share is
    within a few rows of half.
    """
    p = read_table(spark, folder, "address_points", ["pbkey"])
    b = F.pmod(F.xxhash64("pbkey"), F.lit(buckets))
    w = Window.partitionBy("_b").orderBy(F.hash("pbkey"), "pbkey")
    return (p.withColumn("_b", b)
            .withColumn("side", ((F.row_number().over(w) + F.col("_b")) % 2).cast("int"))
            .select("pbkey", "side"))


def layer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute fields of each layer table with position and Spark SQL type."""
    rows = []
    for name, (_, gcol, _) in LAYERS.items():
        schema = read_table(spark, folder, name).schema
        for pos, field in enumerate(schema.fields, start=1):
            if field.name != gcol:
                rows.append((name, pos, field.name, field.dataType.simpleString().lower()))
    return spark.createDataFrame(rows, "layer string, position int, field string, data_type string")


REPROJECT_LAYER_SQL = """
SELECT pb_id,
  CASE WHEN ok THEN 6378137.0 * radians(longitude) END AS x,
  CASE WHEN ok THEN 6378137.0 * ln(tan(pi() / 4 + radians(least(greatest(latitude, -85.05112878), 85.05112878)) / 2)) END AS y
FROM (SELECT *, (longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude)
  AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) AS ok
  FROM places)
"""

PREPARE_POINTS_SQL = """
SELECT pbkey,
  CASE WHEN x BETWEEN -180 AND 180 AND NOT isnan(x) THEN x END AS lon,
  CASE WHEN y BETWEEN -90 AND 90 AND NOT isnan(y) THEN y END AS lat,
  (x BETWEEN -180 AND 180 AND NOT isnan(x) AND y BETWEEN -90 AND 90 AND NOT isnan(y)) IS TRUE AS valid
FROM (SELECT pbkey, TRY_CAST(trim(lon) AS DOUBLE) AS x, TRY_CAST(trim(lat) AS DOUBLE) AS y
      FROM address_points)
"""


def generate_hexagons_in_box(spark: SparkSession, xmin: float, ymin: float, xmax: float,
                             ymax: float, level: int,
                             max_rows_per_partition: int = 100000) -> DataFrame:
    """Every hexagon of ``level`` that meets a lon/lat box, generated in parallel.

    The candidate axial coordinates form a bounded grid; ``spark.range``
    numbers them across partitions of at most ``max_rows_per_partition``
    rows, and an exact separating-axis test in Web Mercator (where the box is
    a rectangle) keeps the hexagons that meet the box, touching included.
    """
    import math as _m
    s = grids.hex_edge_m(level)
    R = grids.EARTH_RADIUS_MERCATOR_M

    def merc(lon, lat):
        lat = max(min(lat, grids.MERCATOR_MAX_LAT), -grids.MERCATOR_MAX_LAT)
        return R * _m.radians(lon), R * _m.log(_m.tan(_m.pi / 4 + _m.radians(lat) / 2))
    x0, y0 = merc(xmin, ymin)
    x1, y1 = merc(xmax, ymax)
    w = s * grids.SQRT3
    r0 = _m.floor((y0 - s) / (1.5 * s)) - 1
    r1 = _m.ceil((y1 + s) / (1.5 * s)) + 1
    q0 = _m.floor((x0 - w) / w - r1 / 2.0) - 1
    q1 = _m.ceil((x1 + w) / w - r0 / 2.0) + 1
    nq, nr = q1 - q0 + 1, r1 - r0 + 1
    total = nq * nr
    parts = max(1, _m.ceil(total / max_rows_per_partition))
    ids = spark.range(0, total, numPartitions=parts)
    q = (F.lit(q0) + F.col("id") % F.lit(nq)).cast("long")
    r = (F.lit(r0) + F.floor(F.col("id") / F.lit(nq))).cast("long")
    cand = ids.select(q.alias("q"), r.alias("r"))
    cx, cy = grids.hex_center_m(F.col("q"), F.col("r"), level)
    apo = s * grids.SQRT3 / 2
    meets = (cx + F.lit(apo) >= F.lit(x0)) & (cx - F.lit(apo) <= F.lit(x1)) \
        & (cy + F.lit(s) >= F.lit(y0)) & (cy - F.lit(s) <= F.lit(y1))
    for ang in (60.0, 120.0):
        nx, ny = _m.cos(_m.radians(ang)), _m.sin(_m.radians(ang))
        proj = [x * nx + y * ny for x in (x0, x1) for y in (y0, y1)]
        c = cx * F.lit(nx) + cy * F.lit(ny)
        meets = meets & (c + F.lit(apo) >= F.lit(min(proj))) & (c - F.lit(apo) <= F.lit(max(proj)))
    return cand.where(meets).select(
        grids.hex_id_from_axial(F.col("q"), F.col("r"), level).alias("hex_id"),
        F.lit(level).alias("level"), "q", "r",
        grids.hex_outline_wkt(F.col("q"), F.col("r"), level).alias("wkt"))


def generate_hexagons(spark: SparkSession, folder: str, level: int = 7) -> DataFrame:
    """Hexagons of ``level`` covering the extent of the boundary layer.

    The extent is a one-row aggregate over the layer; generation then runs
    in parallel from it.
    """
    lay = parsed_layer(spark, folder, "boundaries")
    b = G.bounds("geom")
    ext = lay.select(b.alias("b")).agg(
        F.min("b.xmin").alias("xmin"), F.min("b.ymin").alias("ymin"),
        F.max("b.xmax").alias("xmax"), F.max("b.ymax").alias("ymax")).first()
    return generate_hexagons_in_box(spark, ext["xmin"], ext["ymin"], ext["xmax"], ext["ymax"], level)


def hull_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Convex hull of every district geometry, with its corner count."""
    lay = parsed_layer(spark, folder, "districts", keep_invalid=True)
    hull = G.convex_hull(G.all_coords("geom"))
    ok = _usable()
    return lay.select("district_id", F.when(ok, G.ring_wkt(hull)).alias("hull_wkt"),
                      F.when(ok, F.size(hull)).alias("hull_vertices"))


def buffer_zones(layer: DataFrame, key: str, radius_m: float) -> DataFrame:
    """All ground within ``radius_m`` of each geometry, as WKT: key, wkt.

    Every edge has a zone of its own, the hull of the circles around its ends; together with
    the geometry's own polygons they are united. Circles have 32 corners, which lie on the
    true outline; between them the zone is up to 0.5 % of the radius narrower.
    """
    def zones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rings = [zone_corners(np.array([*ends[0], *ends[-1]]), radius_m) for ends in batch["edge"]]
            yield batch[[key, "n"]].assign(ring=[[*r.tolist(), r[0].tolist()] for r in rings])

    edges = F.concat(G.edge_ends("geom"), F.transform("geom.points", lambda p: F.array(p)))
    lines = layer.select(key, F.posexplode(edges).alias("n", "edge"))
    around = lines.mapInPandas(zones, T.StructType([lines.schema[key], lines.schema["n"], T.StructField("ring", G.LINE)]))
    own = layer.where(F.size("geom.polygons") > 0).select(key, F.lit(-1).alias("n"), "geom")
    parts = around.select(key, "n", G.make_geometry("Polygon", polygons=F.array(F.array("ring"))).alias("geom"))
    ensure_checkpoint_dir(layer.sparkSession)
    # The union reads its parts several times.
    parts = parts.unionByName(own).withColumn("part", F.concat_ws("/", key, "n")).checkpoint()
    return union_shapes(parts, "part", key)


def buffer_layer(spark: SparkSession, folder: str, radius_km: float = 5.0) -> DataFrame:
    """A zone of ``radius_km`` around each landmark, as a polygon layer."""
    lay = parsed_layer(spark, folder, "landmarks", "name", "landmark_type")
    zones = buffer_zones(lay, "landmark_id", radius_km * 1000.0).select(
        "landmark_id", F.col("wkt").alias("zone_wkt"), F.explode(F.array(G.parse_wkt("wkt")["geom"])).alias("zone"))
    corners = G.vertex_count("zone") - G.ring_count("zone")
    return (lay.join(zones, "landmark_id")
            .select("landmark_id", "name", "landmark_type", F.col("geom.kind").alias("source_kind"), "zone_wkt",
                    corners.alias("zone_vertices"), (G.area_m2("zone") / F.lit(1e6)).alias("area_sq_km")))
