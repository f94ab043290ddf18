"""Attach polygon attributes to points and count points per polygon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import geometry as G
from geoloom.functions.grids import decimal_number, valid_point
from geoloom.operators.containment import contains_join, spatial_search
from geoloom.operators.requests import clean_text, latest_versions
from geoloom.plans.layers import parsed_layer
from geoloom.sources.tables import read_table

# The seven crime-index measures the enrichment job attaches.
ENRICH_MEASURES = ["composite_crime", "violent_crime", "aggravated_assault",
                   "property_crime", "arson", "burglary", "auto_theft"]


def boundary_fields() -> list[str]:
    cols = []
    for m in ENRICH_MEASURES:
        cols += [f"{m}_idx", f"{m}_category"]
    return cols


def boundaries(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return parsed_layer(spark, folder, "boundaries", *cols)


def point_in_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """Code and composite crime category of each boundary holding a place."""
    pl = read_table(spark, folder, "places", ["pb_id", "name", "longitude", "latitude"])
    lay = boundaries(spark, folder, "composite_crime_category")
    out = contains_join(pl, lay, "longitude", "latitude")
    return out.select("pb_id", "name", "longitude", "latitude", "code", "composite_crime_category")


def point_in_polygon_left(spark: SparkSession, folder: str) -> DataFrame:
    """As point_in_polygon, keeping places in no boundary with null fields."""
    pl = read_table(spark, folder, "places", ["pb_id", "name", "longitude", "latitude"])
    lay = boundaries(spark, folder, "composite_crime_category")
    out = contains_join(pl, lay, "longitude", "latitude", how="left")
    return out.select("pb_id", "name", "longitude", "latitude", "code", "composite_crime_category")


def boundary_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Crime-index values of the containing boundaries for every address point.

    Coordinates are read as text and cast; points outside every boundary are
    dropped; the point is written back as WKT.
    """
    pts = read_table(spark, folder, "address_points", ["pbkey", "lon", "lat"]).select(
        "pbkey", decimal_number("lon").alias("lon"),
        decimal_number("lat").alias("lat"))
    lay = boundaries(spark, folder, *boundary_fields())
    out = contains_join(pts, lay, "lon", "lat")
    wkt = F.concat(F.lit("POINT ("), F.col("lon").cast("string"), F.lit(" "),
                   F.col("lat").cast("string"), F.lit(")"))
    return out.select("pbkey", "lon", "lat", "code", *boundary_fields(), wkt.alias("wkt"))


def _current_request_points(spark, folder, *cols):
    cur = latest_versions(read_table(spark, folder, "service_requests"))
    return cur.where(valid_point("longitude", "latitude")).select(
        "request_id", "longitude", "latitude", *cols)


def requests_by_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests per boundary and agency."""
    req = _current_request_points(spark, folder, clean_text("agency").alias("agency"))
    out = contains_join(req, boundaries(spark, folder), "longitude", "latitude")
    return out.groupBy("code", "agency").agg(F.count(F.lit(1)).alias("requests"))


def request_density_by_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests per square kilometre of each boundary."""
    lay = boundaries(spark, folder, "composite_crime_category")
    req = _current_request_points(spark, folder)
    counts = (contains_join(req, lay, "longitude", "latitude")
              .groupBy("code").agg(F.count(F.lit(1)).alias("requests")))
    areas = lay.select("code", "composite_crime_category",
                       (G.area_m2("geom") / F.lit(1e6)).alias("area_sq_km"))
    return (areas.join(counts, "code", "left")
            .select("code", "composite_crime_category",
                    F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                    "area_sq_km")
            .withColumn("per_sq_km", F.col("requests") / F.col("area_sq_km")))


def places_per_boundary_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Places per boundary and industry code with the most frequent description."""
    pl = read_table(spark, folder, "places", ["pb_id", "longitude", "latitude", "sic1", "sic1_desc"]) \
        .where(valid_point("longitude", "latitude"))
    out = contains_join(pl, boundaries(spark, folder), "longitude", "latitude")
    desc = (out.groupBy("code", "sic1", "sic1_desc").agg(F.count(F.lit(1)).alias("n")))
    best = F.min_by("sic1_desc", F.struct(-F.col("n"), F.col("sic1_desc")))
    return (desc.groupBy("code", "sic1")
            .agg(best.alias("sic1_desc"), F.sum("n").cast("long").alias("places")))


def responsible_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Routes each current request to the districts of its own agency that hold it."""
    req = _current_request_points(spark, folder, clean_text("agency").alias("request_agency"))
    lay = parsed_layer(spark, folder, "districts", "agency", "district_name", "crew_count")
    accept = ((F.col("request_agency") == clean_text("agency"))
              & G.contains_point("geom", "longitude", "latitude"))
    schema = T.StructType().add("district_id", "string").add("district_name", "string").add("crew_count", "long")
    found = spatial_search(req, lay, "longitude", "latitude", accept, schema.names, schema)
    return found.select("request_id", *schema.names)


def district_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Open current requests of each agency inside that agency's districts."""
    cur = latest_versions(read_table(spark, folder, "service_requests"))
    open_req = (cur.where((clean_text("status") != F.lit("CLOSED")) | F.col("status").isNull())
                .where(valid_point("longitude", "latitude"))
                .select("request_id", "longitude", "latitude",
                        clean_text("agency").alias("req_agency")))
    lay = parsed_layer(spark, folder, "districts", "agency", "crew_count")
    hits = contains_join(open_req, lay, "longitude", "latitude")
    counts = (hits.where(F.col("req_agency") == clean_text("agency"))
              .groupBy("district_id").agg(F.count(F.lit(1)).alias("open_requests")))
    return (lay.select("district_id", "agency", "crew_count").join(counts, "district_id", "left")
            .select("district_id", "agency",
                    F.coalesce("open_requests", F.lit(0)).cast("long").alias("open_requests"),
                    "crew_count",
                    F.when(F.col("crew_count") > 0,
                           F.coalesce("open_requests", F.lit(0)) / F.col("crew_count"))
                    .alias("open_per_crew")))
