"""Nearest features and catchments: places to landmarks, requests to roads
and landmarks, landmarks to districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.grids import valid_point
from geoloom.functions.sphere import metres, radius_degrees
from geoloom.operators.containment import median_extent
from geoloom.operators.nearby import nearest_feature_over_all, nearest_within, within_distance
from geoloom.operators.proximity import Grid
from geoloom.operators.requests import clean_text, latest_versions
from geoloom.plans.layers import parsed_layer
from geoloom.sources.tables import read_table

MILE_M = metres(1, "mi")


def _nearest_landmarks(spark, folder, how, k=2, radius_mi=100.0):
    pl = read_table(spark, folder, "places", ["pb_id", "longitude", "latitude"])
    lay = parsed_layer(spark, folder, "landmarks", "name", "state", "landmark_type")
    found = nearest_within(pl, lay, "pb_id", "landmark_id", "longitude", "latitude", metres(radius_mi, "mi"), k)
    found = found.select("pb_id", "landmark_id", "name", "state", "landmark_type",
                         (F.col("distance_m") / F.lit(MILE_M)).alias("distance"), F.col("rank").cast("int").alias("rank"))
    if how == "inner":
        return found
    lone = pl.join(found.select(F.col("pb_id").alias("found_id")), F.col("pb_id").eqNullSafe(F.col("found_id")),
                   "left_anti")
    return found.unionByName(lone.select("pb_id"), allowMissingColumns=True)


def search_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Up to two landmarks within 100 miles of each place, nearest first."""
    return _nearest_landmarks(spark, folder, "inner")


def search_nearest_left(spark: SparkSession, folder: str) -> DataFrame:
    """As search_nearest, keeping places with nothing in range as one null row."""
    return _nearest_landmarks(spark, folder, "left")


def _current_points(spark, folder, *cols):
    cur = latest_versions(read_table(spark, folder, "service_requests"))
    return cur.select("request_id", "longitude", "latitude", *cols)


def landmark_catchment_requests(spark: SparkSession, folder: str,
                                radius_m: float = 1000.0) -> DataFrame:
    """Current requests within 1 km of each landmark, by agency."""
    req = _current_points(spark, folder, clean_text("agency").alias("agency")).where(
        valid_point("longitude", "latitude"))
    lay = parsed_layer(spark, folder, "landmarks")
    pairs = within_distance(req, lay, "longitude", "latitude", radius_m)
    return pairs.groupBy("landmark_id", "agency").agg(F.count(F.lit(1)).alias("requests"))


def snap_requests_to_roads(spark: SparkSession, folder: str, radius_m: float = 50.0) -> DataFrame:
    """The nearest road within 50 m of each current request."""
    req = _current_points(spark, folder)
    lay = parsed_layer(spark, folder, "roads", "street_name")
    # Cells about as wide as a road: each road is copied to few of them.
    grid = Grid(max(radius_degrees(radius_m), median_extent(lay), 1e-3))
    pairs = within_distance(req, lay, "longitude", "latitude", radius_m, how="left", grid=grid)
    best = F.min(F.when(F.col("road_id").isNotNull(), F.struct("distance_m", "road_id", "street_name")))
    return (pairs.groupBy("request_id").agg(best.alias("m"))
            .select("request_id", "m.road_id", "m.street_name", "m.distance_m"))


def pair_distance(spark: SparkSession, folder: str) -> DataFrame:
    """For each landmark and agency, the nearest district of that agency."""
    lm = parsed_layer(spark, folder, "landmarks")
    ds = parsed_layer(spark, folder, "districts", "agency")
    best = nearest_feature_over_all(lm, ds, "landmark_id", "district_id", group=["agency"])
    return best.select("landmark_id", "agency", "district_id",
                       (F.col("distance_m") / F.lit(1000.0)).alias("distance_km"))
