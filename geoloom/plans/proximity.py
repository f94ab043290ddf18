"""Distance joins between places, address points and service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions.grids import decimal_number, valid_point
from geoloom.functions.sphere import metres
from geoloom.operators.components import connected_components
from geoloom.operators.proximity import (Grid, distance_join, nearest, nearest_in_rounds,
                                         nearest_over_all)
from geoloom.operators.requests import clean_text, latest_versions
from geoloom.plans.oracle_sql import (LATEST_REQUESTS_SQL, duck_haversine_m,
                                      duck_valid)
from geoloom.session import scratch_path
from geoloom.sources.tables import read_table, write_parquet

MILE_M = metres(1, "mi")


def places(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "places", list(cols) or None)


def address_points_xy(spark: SparkSession, folder: str, *cols: str,
                      buildings_only: bool = False) -> DataFrame:
    """Address points with lon and lat parsed from text; invalid ones dropped."""
    pts = read_table(spark, folder, "address_points")
    if buildings_only:
        pts = pts.where(F.col("type") == F.lit("P"))
    lon = decimal_number("lon")
    lat = decimal_number("lat")
    return (pts.select("pbkey", *cols, lon.alias("lon"), lat.alias("lat"))
            .where(valid_point("lon", "lat")))


def nearby_places_enrichment(spark: SparkSession, folder: str,
                             radius_ft: float = 500.0) -> DataFrame:
    """Every place paired with every address point within 500 feet."""
    left = places(spark, folder, "name", "pb_id", "longitude", "latitude")
    right = address_points_xy(spark, folder)
    # There are fewer places than address points, so the places are copied to cells.
    pairs = distance_join(right, left, metres(radius_ft, "ft"),
                          ("lon", "lat"), ("longitude", "latitude"))
    return pairs.select("name", "pb_id", "longitude", "latitude", "pbkey", "lon", "lat")


def _place_distances(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of a place and an address point within the radius, in miles."""
    pairs = distance_join(right, left, radius_m, ("lon", "lat"), ("longitude", "latitude"))
    return pairs.select("pb_id", "name", "pbkey",
                        (F.col("distance_m") / F.lit(MILE_M)).alias("outputDistance"))


def join_by_distance(spark: SparkSession, folder: str, radius_mi: float = 0.5) -> DataFrame:
    """Pairs of a place and an address point within half a mile, in miles."""
    left = places(spark, folder, "pb_id", "name", "longitude", "latitude")
    return _place_distances(left, address_points_xy(spark, folder), metres(radius_mi, "mi"))


def join_by_distance_topk(spark: SparkSession, folder: str, radius_mi: float = 0.5,
                          k: int = 7) -> DataFrame:
    """The k nearest address points within the radius of each place.

    Most places have k addresses close by, so the search widens in three rounds.
    """
    left = places(spark, folder, "pb_id", "name", "longitude", "latitude").where(valid_point("longitude", "latitude"))
    right = address_points_xy(spark, folder)

    def search(todo, radius_m):
        pairs = _place_distances(todo, right, radius_m)
        return nearest(pairs, ["pb_id"], [F.col("outputDistance"), F.col("pbkey")], k)
    ranked = nearest_in_rounds(left, "pb_id", k, metres(radius_mi, "mi"), search, rounds=3)
    return ranked.select("pb_id", "name", "pbkey", "outputDistance", "rank")


def reverse_geocode(spark: SparkSession, folder: str, radius_m: float = 50.0) -> DataFrame:
    """The nearest building address within 50 m of each current request."""
    cur = latest_versions(read_table(spark, folder, "service_requests")).select(
        "request_id", "longitude", "latitude")
    bld = address_points_xy(spark, folder, "add_number", "streetname", "city", "zipcode",
                            buildings_only=True)
    pairs = distance_join(cur, bld, radius_m, ("longitude", "latitude"), ("lon", "lat"),
                          how="left")
    best = F.min_by(
        F.struct("pbkey", "distance_m", F.concat_ws(" ", "add_number", "streetname")
                 .alias("street_line"), "city", "zipcode"),
        F.when(F.col("distance_m").isNotNull(), F.struct("distance_m", "pbkey")))
    return (pairs.groupBy("request_id").agg(best.alias("m"))
            .select("request_id", "m.pbkey", "m.distance_m", "m.street_line", "m.city",
                    "m.zipcode"))


def duplicate_complaints(spark: SparkSession, folder: str, radius_m: float = 50.0,
                         minutes: int = 60) -> DataFrame:
    """Pairs of current requests with equal agency and complaint type, within
    50 m and one hour of each other.

    Agency, complaint type and an hour bucket join alongside the grid cell.
    The later request of a pair lies in the earlier one's hour or the next, so it
    is copied to two hours; these keys leave few rows in a cell, so cells eight times as
    wide as the radius save most copies across their edges.
    """
    cur = latest_versions(read_table(spark, folder, "service_requests")).where(
        valid_point("longitude", "latitude"))
    base = cur.select("request_id", clean_text("agency").alias("agency"),
                      clean_text("complaint_type").alias("complaint_type"),
                      "longitude", "latitude",
                      F.unix_micros("created_at").alias("t_us")).where(
        F.col("agency").isNotNull() & F.col("complaint_type").isNotNull())
    bucket_us = minutes * 60 * 1000000
    a = base.select(*(F.col(c).alias(f"a_{c}") for c in base.columns)).withColumn(
        "a_bucket", F.floor(F.col("a_t_us") / F.lit(bucket_us)))
    b = (base.select(*(F.col(c).alias(f"b_{c}") for c in base.columns))
         .withColumn("b_bucket", F.explode(F.sequence(
             F.floor((F.col("b_t_us") - F.lit(bucket_us)) / F.lit(bucket_us)),
             F.floor(F.col("b_t_us") / F.lit(bucket_us))))))
    pairs = distance_join(a, b, radius_m, ("a_longitude", "a_latitude"),
                          ("b_longitude", "b_latitude"),
                          extra_keys=[("a_agency", "b_agency"),
                                      ("a_complaint_type", "b_complaint_type"),
                                      ("a_bucket", "b_bucket")], grid=Grid.for_radius(8 * radius_m))
    gap = F.col("b_t_us") - F.col("a_t_us")
    gap_min = gap / F.lit(60.0 * 1e6)
    later = (gap > 0) | ((gap == 0) & (F.col("a_request_id") < F.col("b_request_id")))
    return (pairs.where(later & (gap <= F.lit(bucket_us)) & (F.col("a_request_id") != F.col("b_request_id")))
            .select(F.least("a_request_id", "b_request_id").alias("request_a"),
                    F.greatest("a_request_id", "b_request_id").alias("request_b"),
                    F.col("a_agency").alias("agency"),
                    F.col("a_complaint_type").alias("complaint_type"),
                    "distance_m", gap_min.alias("minutes_apart")))


def fold_case(c: F.Column) -> F.Column:
    """Text in which letters that differ only in case are equal.

    Lower case after upper case folds letters with several forms; what is left are the capital
    sharp s, which has no longer upper form, and the sigma, which looks different at the end of a word.
    """
    return F.translate(F.lower(F.upper(F.regexp_replace(c, "[\u00df\u1e9e]", "ss"))), "\u03c2", "\u03c3")


def normalized_name(c) -> F.Column:
    """Trimmed, white space collapsed, case folded text (accents kept)."""
    c = F.col(c) if isinstance(c, str) else c
    ws = r"[\s\p{Z}]+"
    squeezed = F.regexp_replace(F.regexp_replace(c, f"^{ws}|{ws}$", ""), ws, " ")
    return fold_case(squeezed)


def _keyed_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places with valid coordinates and the name that duplicates share (``key``)."""
    return places(spark, folder, "pb_id", "name", "longitude", "latitude").where(
        valid_point("longitude", "latitude")).withColumn("key", normalized_name("name"))


def duplicate_places(spark: SparkSession, folder: str, radius_m: float = 25.0) -> DataFrame:
    """Pairs of places with equal normalized names within 25 m."""
    return _same_name_pairs(_keyed_places(spark, folder), radius_m)


def _same_name_pairs(p: DataFrame, radius_m: float) -> DataFrame:
    a = p.select(*(F.col(c).alias(f"a_{c}") for c in p.columns))
    b = p.select(*(F.col(c).alias(f"b_{c}") for c in p.columns))
    pairs = distance_join(a, b, radius_m, ("a_longitude", "a_latitude"),
                          ("b_longitude", "b_latitude"), extra_keys=[("a_key", "b_key")])
    return (pairs.where(F.col("a_pb_id") < F.col("b_pb_id"))
            .select(F.col("a_pb_id").alias("pb_id_a"), F.col("b_pb_id").alias("pb_id_b"),
                    F.col("a_name").alias("name_a"), F.col("b_name").alias("name_b"),
                    "distance_m"))


def surviving_places(spark: SparkSession, folder: str, radius_m: float = 25.0) -> DataFrame:
    """(pb_id, surviving_pb_id): the least id of all listings linked as duplicates.

    Listings with one name at one point are joined to the least of them first, so that
    only different points are compared in pairs.
    """
    keyed = _keyed_places(spark, folder).where("key IS NOT NULL")
    spots = keyed.groupBy("key", "longitude", "latitude").agg(F.min("pb_id").alias("first"))
    at_spot = keyed.join(spots, ["key", "longitude", "latitude"]).select(F.col("pb_id").alias("src"),
                                                                         F.col("first").alias("dst"))
    near = _same_name_pairs(spots.select(F.col("first").alias("pb_id"), F.col("key").alias("name"), "longitude",
                                         "latitude", "key"), radius_m)
    links = at_spot.unionByName(near.select(F.col("pb_id_a").alias("src"), F.col("pb_id_b").alias("dst")))
    groups = connected_components(places(spark, folder, "pb_id"), links, vid="pb_id")
    return groups.withColumnRenamed("component", "surviving_pb_id")


def merge_duplicate_places(spark: SparkSession, folder: str) -> DataFrame:
    """One record per business: the least listing, its gaps filled from the next ones.

    The table of surviving ids is written below the checkpoint folder and read again.
    """
    path = scratch_path(spark, "surviving-places")
    write_parquet(surviving_places(spark, folder), path)
    filled = ["brand_name", "web_url", "employee_here", "sales_volume"]
    listings = places(spark, folder, "pb_id", "name", "longitude", "latitude", *filled)
    kept = F.min_by(F.struct("name", "longitude", "latitude"), "pb_id").alias("kept")
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("pb_id"))).alias(c) for c in filled]
    merged = (listings.join(spark.read.parquet(path), "pb_id").groupBy("surviving_pb_id")
              .agg(kept, *first, F.count(F.lit(1)).alias("listings")))
    return merged.select(F.col("surviving_pb_id").alias("pb_id"), "kept.*", *filled, "listings")


def trade_area_households(spark: SparkSession, folder: str, radius_mi: float = 0.5,
                          least_m: float = 10.0) -> DataFrame:
    """Households that each place can expect when they are shared out per industry.

    A household is divided among the places of one industry in reach in proportion to
    1/d squared. Households at one point are shared out alike, so they are counted
    before the join: a tower of flats costs as much as a single house.
    """
    homes = (address_points_xy(spark, folder, "prop_type").where("prop_type = 'R'")
             .groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("households")))
    pairs = distance_join(homes, places(spark, folder, "pb_id", "sic1", "longitude", "latitude"),
                          metres(radius_mi, "mi"), ("lon", "lat"), ("longitude", "latitude"))
    weight = F.pow(F.greatest("distance_m", F.lit(least_m)), F.lit(-2.0))
    rivals = Window.partitionBy("lon", "lat", "sic1")
    shared = (pairs.select("lon", "lat", "households", "pb_id", "sic1", weight.alias("weight"))
              .withColumn("share", F.col("weight") / F.sum("weight").over(rivals)))
    return shared.groupBy("pb_id", "sic1").agg(
        F.sum("households").alias("households_in_reach"),
        F.sum(F.col("households") * F.col("share")).alias("expected_households"))


def nearest_place_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of the distance from each building to its nearest place."""
    bld = address_points_xy(spark, folder, buildings_only=True)
    plc = places(spark, folder, "longitude", "latitude")
    d = nearest_over_all(bld, plc, "pbkey", ("lon", "lat"), ("longitude", "latitude"))
    q = F.percentile_approx("distance_m", [0.25, 0.5, 0.75], 10000)
    return d.agg(F.count(F.lit(1)).alias("buildings"), q.alias("q")).select(
        "buildings", F.col("q")[0].alias("p25_m"), F.col("q")[1].alias("p50_m"),
        F.col("q")[2].alias("p75_m"))


# --- reference SQL (cross products filtered by distance) ---------------------------------

_POINTS_SQL = f"""
SELECT pbkey, TRY_CAST(trim(lon) AS DOUBLE) AS lon, TRY_CAST(trim(lat) AS DOUBLE) AS lat, *
  EXCLUDE (pbkey, lon, lat)
FROM address_points
WHERE {duck_valid('TRY_CAST(trim(lon) AS DOUBLE)', 'TRY_CAST(trim(lat) AS DOUBLE)')}
"""

NEARBY_PLACES_ENRICHMENT_SQL = f"""
SELECT p.name, p.pb_id, p.longitude, p.latitude, a.pbkey, a.lon, a.lat
FROM places p, ({_POINTS_SQL}) a
WHERE {duck_valid('p.longitude', 'p.latitude')}
  AND {duck_haversine_m('p.longitude', 'p.latitude', 'a.lon', 'a.lat')} <= 152.4
"""

JOIN_BY_DISTANCE_SQL = f"""
SELECT p.pb_id, p.name, a.pbkey,
  {duck_haversine_m('p.longitude', 'p.latitude', 'a.lon', 'a.lat')} / 1609.344 AS outputDistance
FROM places p, ({_POINTS_SQL}) a
WHERE {duck_valid('p.longitude', 'p.latitude')}
  AND {duck_haversine_m('p.longitude', 'p.latitude', 'a.lon', 'a.lat')} <= 804.672
"""

JOIN_BY_DISTANCE_TOPK_SQL = f"""
SELECT pb_id, name, pbkey, outputDistance, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY pb_id ORDER BY outputDistance, pbkey) AS rank
  FROM ({JOIN_BY_DISTANCE_SQL})) WHERE rank <= 7
"""

REVERSE_GEOCODE_SQL = f"""
WITH c AS ({LATEST_REQUESTS_SQL}),
b AS (SELECT * FROM ({_POINTS_SQL}) WHERE type = 'P'),
m AS (
  SELECT c.request_id, b.pbkey,
    {duck_haversine_m('c.longitude', 'c.latitude', 'b.lon', 'b.lat')} AS distance_m,
    concat_ws(' ', b.add_number, b.streetname) AS street_line, b.city, b.zipcode
  FROM c, b WHERE {duck_valid('c.longitude', 'c.latitude')}
    AND {duck_haversine_m('c.longitude', 'c.latitude', 'b.lon', 'b.lat')} <= 50),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_m, pbkey) AS rn FROM m)
SELECT c.request_id, r.pbkey, r.distance_m, r.street_line, r.city, r.zipcode
FROM c LEFT JOIN r ON r.request_id = c.request_id AND r.rn = 1
"""

DUPLICATE_COMPLAINTS_SQL = f"""
WITH c AS (SELECT request_id, upper(trim(agency)) AS agency,
             upper(trim(complaint_type)) AS complaint_type, longitude, latitude, created_at
           FROM ({LATEST_REQUESTS_SQL}) WHERE {duck_valid('longitude', 'latitude')})
SELECT a.request_id AS request_a, b.request_id AS request_b, a.agency, a.complaint_type,
  {duck_haversine_m('a.longitude', 'a.latitude', 'b.longitude', 'b.latitude')} AS distance_m,
  abs(epoch_us(a.created_at) - epoch_us(b.created_at)) / 60e6 AS minutes_apart
FROM c a JOIN c b ON a.agency = b.agency AND a.complaint_type = b.complaint_type
  AND a.request_id < b.request_id
WHERE abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 3600e6
  AND {duck_haversine_m('a.longitude', 'a.latitude', 'b.longitude', 'b.latitude')} <= 50
"""
