"""Analytics over the service request feed: grid counts, rankings, trends,
quantiles, staleness, address lookups and the cleaned and current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions import grids
from geoloom.functions.grids import decimal_number, valid_point
from geoloom.operators.requests import AGENCIES, clean_text, latest_versions
from geoloom.plans.oracle_sql import (LATEST_REQUESTS_SQL, duck_geohash,
                                      duck_geohash_wkt, duck_valid)
from geoloom.sources.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_requests")


def _current_points(spark: SparkSession, folder: str) -> DataFrame:
    cur = latest_versions(_requests(spark, folder))
    return cur.where(valid_point("longitude", "latitude"))


# --- geohash counts ------------------------------------------------------------

def category_counts(df: DataFrame, cell: str, category: str,
                    categories: list[str], total: str = "count") -> DataFrame:
    """Per-cell counts of each category plus the cell total, in one aggregate.

    A category absent from a cell is null, not 0. Conditional sums replace a
    pivot followed by a join to the totals, so the plan has one shuffle.
    """
    aggs = [F.sum(F.when(F.col(category) == F.lit(c), F.lit(1))).cast("long").alias(c)
            for c in categories]
    return df.groupBy(cell).agg(*aggs, F.count(F.lit(1)).alias(total))


def geohash_agency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests per geohash-7 cell and agency, the total and the outline."""
    cur = _current_points(spark, folder).select(
        grids.geohash("longitude", "latitude", 7).alias("geohash"),
        clean_text("agency").alias("agency"))
    counts = category_counts(cur, "geohash", "agency", AGENCIES)
    return counts.withColumn(
        "polygon", grids.bounds_wkt(grids.geohash_bounds("geohash", 7)))


def result_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, the largest POL count and the largest total of the agency counts."""
    res = geohash_agency_counts(spark, folder)
    return res.agg(F.count(F.lit(1)).alias("cells"), F.max("POL").alias("max_pol"),
                   F.max("count").alias("max_count"))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n cells of the agency counts in geohash order (a top-n, not a sort)."""
    res = geohash_agency_counts(spark, folder)
    return res.select("geohash", "count").orderBy("geohash").limit(n)


def cell_counts(spark: SparkSession, folder: str, precision: int = 6) -> DataFrame:
    """Current requests per geohash cell."""
    cur = _current_points(spark, folder)
    return (cur.select(grids.geohash("longitude", "latitude", precision).alias("geohash"))
            .groupBy("geohash").agg(F.count(F.lit(1)).alias("requests")))


def agency_hotspots(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` geohash-7 cells by current requests for each agency."""
    cur = _current_points(spark, folder).select(
        clean_text("agency").alias("agency"),
        grids.geohash("longitude", "latitude", 7).alias("geohash"))
    counts = (cur.where(F.col("agency").isin(AGENCIES))
              .groupBy("agency", "geohash").agg(F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("agency").orderBy(F.col("requests").desc(), F.col("geohash"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("agency", "rank", "geohash", "requests"))


def daily_cell_trend(spark: SparkSession, folder: str, precision: int = 5) -> DataFrame:
    """New current requests per cell and UTC day, with a trailing 7-day total."""
    cur = _current_points(spark, folder)
    day_no = F.floor(F.unix_micros("created_at") / F.lit(86400 * 1000000)).cast("int")
    daily = (cur.select(grids.geohash("longitude", "latitude", precision).alias("geohash"),
                        day_no.alias("day_no"))
             .groupBy("geohash", "day_no").agg(F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("geohash").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select("geohash", F.date_from_unix_date("day_no").alias("day"),
                        "requests", F.sum("requests").over(w).alias("trailing_7d"))


def approx_distinct_addresses_per_cell(spark: SparkSession, folder: str,
                                       precision: int = 6) -> DataFrame:
    """HyperLogLog estimate of distinct address keys per cell, exact request count."""
    cur = _current_points(spark, folder).where(F.col("address_key").isNotNull())
    return (cur.select(grids.geohash("longitude", "latitude", precision).alias("geohash"),
                       "address_key")
            .groupBy("geohash")
            .agg(F.approx_count_distinct("address_key", rsd=0.01).alias("distinct_addresses"),
                 F.count(F.lit(1)).alias("requests")))


def hexagon_cell_counts(spark: SparkSession, folder: str, level: int = 9) -> DataFrame:
    """Current requests per hexagon of ``level`` with the hexagon outline."""
    cur = _current_points(spark, folder)
    q, r = grids.hex_axial("longitude", "latitude", level)
    counts = (cur.select(q.alias("q"), r.alias("r"))
              .groupBy("q", "r").agg(F.count(F.lit(1)).alias("requests")))
    return counts.select(
        grids.hex_id_from_axial(F.col("q"), F.col("r"), level).alias("hex_id"),
        F.lit(level).alias("level"), "requests",
        grids.hex_outline_wkt(F.col("q"), F.col("r"), level).alias("outline"))


# --- request life cycle ------------------------------------------------------------

def _request_summary(requests: DataFrame) -> DataFrame:
    """Per request: the latest version's fields and the least created_at."""
    latest = F.max_by(F.struct("agency", "complaint_type", "status"), "updated_at")
    return (requests.groupBy("request_id")
            .agg(latest.alias("latest"), F.min("created_at").alias("created_at")))


def stale_open_requests(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Current requests still open more than ``days`` after creation.

    The as-of time is the newest updated_at in the feed, a one-row aggregate
    joined to every request.
    """
    req = _requests(spark, folder)
    asof = req.agg(F.max("updated_at").alias("asof"))
    summ = _request_summary(req)
    age_us = F.unix_micros(F.col("asof")) - F.unix_micros(F.col("created_at"))
    return (summ.crossJoin(F.broadcast(asof))
            .where((clean_text(F.col("latest.status")) != F.lit("CLOSED"))
                   & (age_us > F.lit(days * 86400 * 1000000)))
            .select("request_id", clean_text(F.col("latest.agency")).alias("agency"),
                    F.col("latest.complaint_type").alias("complaint_type"),
                    F.col("latest.status").alias("status"), "created_at",
                    F.floor(age_us / F.lit(86400 * 1000000)).cast("int").alias("age_days")))


def closure_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile hours to closure per agency."""
    req = _requests(spark, folder)
    closed = clean_text("status") == F.lit("CLOSED")
    per_request = (req.groupBy("request_id").agg(
        F.min(F.when(closed, F.col("updated_at"))).alias("closed_at"),
        F.min("created_at").alias("created_at"),
        F.max_by("agency", "updated_at").alias("agency")))
    hours = ((F.unix_micros("closed_at") - F.unix_micros("created_at"))
             / F.lit(3600.0 * 1e6))
    done = (per_request.where(F.col("closed_at").isNotNull())
            .select(clean_text("agency").alias("agency"), hours.alias("hours"))
            .where(F.col("agency").isin(AGENCIES)))
    q = F.percentile_approx("hours", [0.5, 0.9], 10000)
    return (done.groupBy("agency").agg(F.count(F.lit(1)).alias("closed"), q.alias("q"))
            .select("agency", "closed", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours")))


# --- address key lookups -------------------------------------------------------------

def address_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The reference address of each current request, by exact address key."""
    cur = latest_versions(_requests(spark, folder)).select("request_id", "address_key")
    pts = read_table(spark, folder, "address_points",
                     ["pbkey", "add_number", "streetname", "unit_des", "unit_num",
                      "city", "state", "zipcode"])
    return (cur.join(pts, cur["address_key"] == pts["pbkey"], "left")
            .drop("pbkey"))


def top_request_addresses(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` address keys by current requests, with their street address."""
    cur = latest_versions(_requests(spark, folder)).where(F.col("address_key").isNotNull())
    counts = cur.groupBy("address_key").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.orderBy(F.col("requests").desc(), F.col("address_key"))
    best = (counts.orderBy(F.col("requests").desc(), F.col("address_key")).limit(top)
            .withColumn("rank", F.row_number().over(w)))
    pts = read_table(spark, folder, "address_points",
                     ["pbkey", "add_number", "streetname", "city"])
    # ``best`` holds at most ``top`` rows, so broadcasting it is bounded.
    joined = pts.join(F.broadcast(best), pts["pbkey"] == best["address_key"], "right")
    return joined.select("rank", "address_key", "requests", "add_number",
                         "streetname", "city")


def parsed_address_points(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    pts = read_table(spark, folder, "address_points")
    lon = decimal_number("lon")
    lat = decimal_number("lat")
    ok = valid_point(lon, lat)
    return pts.select("pbkey", *extra, F.when(ok, lon).alias("x"), F.when(ok, lat).alias("y"))


def backfill_request_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Reported coordinates where valid, else the address point's, else null.

    Only requests lacking a valid point are joined to the address table; the
    rest pass straight through, so the hot address key never meets the join.
    """
    cur = latest_versions(_requests(spark, folder)).select(
        "request_id", "longitude", "latitude", "address_key")
    ok = valid_point("longitude", "latitude")
    reported = cur.where(ok).select("request_id", "longitude", "latitude",
                                    F.lit("reported").alias("source"))
    missing = cur.where(~ok | ok.isNull())
    pts = parsed_address_points(spark, folder).where(F.col("x").isNotNull())
    filled = (missing.join(pts, missing["address_key"] == pts["pbkey"], "left")
              .select("request_id", F.col("x").alias("longitude"),
                      F.col("y").alias("latitude"),
                      F.when(F.col("x").isNotNull(), F.lit("address")).alias("source")))
    return reported.unionByName(filled)


# --- reference SQL --------------------------------------------------------------------

CELL_COUNTS_SQL = f"""
SELECT {duck_geohash('longitude', 'latitude', 6)} AS geohash, count(*) AS requests
FROM ({LATEST_REQUESTS_SQL}) WHERE {duck_valid('longitude', 'latitude')}
GROUP BY 1
"""

GEOHASH_AGENCY_COUNTS_SQL = """
WITH cur AS (
  SELECT {gh} AS geohash, {wkt} AS polygon, upper(trim(agency)) AS agency
  FROM ({latest}) WHERE {valid})
SELECT geohash, {cols}, count(*) AS count, any_value(polygon) AS polygon
FROM cur GROUP BY geohash
""".format(gh=duck_geohash("longitude", "latitude", 7),
           wkt=duck_geohash_wkt("longitude", "latitude", 7),
           latest=LATEST_REQUESTS_SQL,
           valid=duck_valid("longitude", "latitude"),
           cols=", ".join(f"sum(CASE WHEN agency = '{a}' THEN 1 END)::BIGINT AS {a}"
                          for a in AGENCIES))

AGENCY_HOTSPOTS_SQL = """
WITH c AS (
  SELECT upper(trim(agency)) AS agency, {gh} AS geohash, count(*) AS requests
  FROM ({latest}) WHERE {valid} AND upper(trim(agency)) IN ({ags})
  GROUP BY 1, 2)
SELECT agency, rank::INTEGER AS rank, geohash, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY agency ORDER BY requests DESC, geohash) AS rank
  FROM c) WHERE rank <= 10
""".format(gh=duck_geohash("longitude", "latitude", 7), latest=LATEST_REQUESTS_SQL,
           valid=duck_valid("longitude", "latitude"),
           ags=", ".join(f"'{a}'" for a in AGENCIES))

DAILY_CELL_TREND_SQL = """
WITH d AS (
  SELECT {gh} AS geohash, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS requests
  FROM ({latest}) WHERE {valid} GROUP BY 1, 2)
SELECT a.geohash, a.day, a.requests,
  (SELECT sum(b.requests) FROM d b WHERE b.geohash = a.geohash
     AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day)::BIGINT AS trailing_7d
FROM d a
""".format(gh=duck_geohash("longitude", "latitude", 5), latest=LATEST_REQUESTS_SQL,
           valid=duck_valid("longitude", "latitude"))

STALE_OPEN_REQUESTS_SQL = """
WITH latest_time AS (SELECT max(updated_at) AS t FROM service_requests),
first AS (SELECT request_id, min(created_at) AS created_at FROM service_requests GROUP BY 1),
cur AS ({latest})
SELECT c.request_id, upper(trim(c.agency)) AS agency, c.complaint_type, c.status,
  f.created_at, floor(epoch(latest_time.t - f.created_at) / 86400)::INTEGER AS age_days
FROM cur c JOIN first f USING (request_id), latest_time
WHERE upper(trim(c.status)) <> 'CLOSED' AND latest_time.t - f.created_at > INTERVAL 720 HOUR
""".format(latest=LATEST_REQUESTS_SQL)

ADDRESS_LOOKUP_SQL = """
SELECT c.request_id, c.address_key, p.add_number, p.streetname, p.unit_des, p.unit_num,
  p.city, p.state, p.zipcode
FROM ({latest}) c LEFT JOIN address_points p ON c.address_key = p.pbkey
""".format(latest=LATEST_REQUESTS_SQL)

TOP_REQUEST_ADDRESSES_SQL = """
WITH c AS (
  SELECT address_key, count(*) AS requests FROM ({latest})
  WHERE address_key IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY requests DESC, address_key) AS rank FROM c)
SELECT r.rank::INTEGER AS rank, r.address_key, r.requests, p.add_number, p.streetname, p.city
FROM r LEFT JOIN address_points p ON p.pbkey = r.address_key WHERE r.rank <= 20
""".format(latest=LATEST_REQUESTS_SQL)

BACKFILL_REQUEST_COORDINATES_SQL = """
WITH c AS ({latest}),
p AS (SELECT pbkey, TRY_CAST(trim(lon) AS DOUBLE) AS x, TRY_CAST(trim(lat) AS DOUBLE) AS y
      FROM address_points)
SELECT c.request_id,
  CASE WHEN {valid} THEN c.longitude WHEN {pvalid} THEN p.x END AS longitude,
  CASE WHEN {valid} THEN c.latitude WHEN {pvalid} THEN p.y END AS latitude,
  CASE WHEN {valid} THEN 'reported' WHEN {pvalid} THEN 'address' END AS source
FROM c LEFT JOIN p ON c.address_key = p.pbkey
""".format(latest=LATEST_REQUESTS_SQL, valid=duck_valid("c.longitude", "c.latitude"),
           pvalid=duck_valid("p.x", "p.y"))

RESULT_SUMMARY_SQL = """
WITH g AS ({inner})
SELECT count(*) AS cells, max(POL) AS max_pol, max(count) AS max_count FROM g
""".format(inner=GEOHASH_AGENCY_COUNTS_SQL)

PREVIEW_ROWS_SQL = """
WITH g AS ({inner})
SELECT geohash, count FROM g ORDER BY geohash LIMIT 20
""".format(inner=GEOHASH_AGENCY_COUNTS_SQL)


# --- clean and current tables ------------------------------------------------------------

def _bad_reason() -> F.Column:
    lon, lat = F.col("longitude"), F.col("latitude")
    bad_lon = lon.isNotNull() & (F.isnan(lon) | ~lon.between(-180.0, 180.0))
    bad_lat = lat.isNotNull() & (F.isnan(lat) | ~lat.between(-90.0, 90.0))
    half = lon.isNull() != lat.isNull()
    no_agency = F.col("agency").isNull() | (F.trim("agency") == "")
    return (F.when(bad_lon | bad_lat, F.lit("coordinate out of range or NaN"))
            .when(half, F.lit("only one coordinate"))
            .when(no_agency, F.lit("missing agency")))


def validate_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean versions, quarantined rows with a reason).

    Clean rows are distinct per (request_id, updated_at) and carry the
    trimmed, upper-cased agency; all other values are kept as they are.
    """
    tagged = raw.withColumn("reason", _bad_reason())
    quarantine = tagged.where(F.col("reason").isNotNull())
    clean = (tagged.where(F.col("reason").isNull()).drop("reason")
             .withColumn("agency", clean_text("agency"))
             .dropDuplicates(["request_id", "updated_at"]))
    return clean.select(*raw.columns), quarantine


def request_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of request versions (the quarantine is written by the app)."""
    clean, _ = validate_requests(_requests(spark, folder))
    return clean


def merge_current_state(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge request versions into a current-state table keyed by request_id.

    The state keeps every request's latest row and the set of updated_at
    values seen, so merging the same rows again, in any order or split into
    any batches, gives the same table.
    """
    cols = [c for c in updates.columns if c not in ("versions", "version_count")]
    incoming = updates.select(*cols, F.array(F.col("updated_at")).alias("versions"))
    rows = incoming if current is None else current.select(*cols, "versions").unionByName(incoming)
    latest = F.max_by(F.struct(*cols), "updated_at")
    merged = rows.groupBy("request_id").agg(
        latest.alias("r"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
    return merged.select(*[F.col(f"r.{c}").alias(c) for c in cols], "versions")


def request_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every request from merging the whole feed."""
    state = merge_current_state(None, _requests(spark, folder))
    return state.withColumn("version_count", F.size("versions").cast("long")).drop("versions")


REQUEST_UPSERT_SQL = """
SELECT * EXCLUDE (rn, n), n AS version_count FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn,
    count(DISTINCT updated_at) OVER (PARTITION BY request_id) AS n
  FROM service_requests) WHERE rn = 1
"""

REQUEST_INGEST_SQL = """
SELECT DISTINCT ON (request_id, updated_at) request_id, upper(trim(agency)) AS agency,
  complaint_type, longitude, latitude, address_key, incident_address, channel, status,
  resolution, description, created_at, updated_at, received_at
FROM service_requests
WHERE NOT ((longitude IS NOT NULL AND (isnan(longitude) OR longitude NOT BETWEEN -180 AND 180))
        OR (latitude IS NOT NULL AND (isnan(latitude) OR latitude NOT BETWEEN -90 AND 90))
        OR ((longitude IS NULL) <> (latitude IS NULL))
        OR agency IS NULL OR trim(agency) = '')
"""


def _cells_around(cells: DataFrame, precision: int, *kept: str) -> DataFrame:
    """(src, dst, *kept): every cell with the up to eight cells that touch it, in use or not.

    ``kept`` are columns of ``cells`` that go along with src. Beyond the poles dst is null.
    A filter on it here would reach down to the requests and keep Spark from sharing ``cells``.
    """
    boxed = cells.select("geohash", *kept, grids.geohash_bounds("geohash", precision).alias("b"))
    w, h = F.col("b.xmax") - F.col("b.xmin"), F.col("b.ymax") - F.col("b.ymin")
    cx, cy = (F.col("b.xmin") + F.col("b.xmax")) / 2, (F.col("b.ymin") + F.col("b.ymax")) / 2
    offsets = F.array(*[F.array(F.lit(dx), F.lit(dy))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    around = boxed.select("geohash", *kept, cx.alias("cx"), cy.alias("cy"), w.alias("w"), h.alias("h"),
                          F.explode(offsets).alias("o"))
    nx = F.pmod(F.col("cx") + F.col("o")[0] * F.col("w") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    ny = F.col("cy") + F.col("o")[1] * F.col("h")
    return around.select(F.col("geohash").alias("src"), grids.geohash(nx, ny, precision).alias("dst"), *kept)


def hotspot_significance(spark: SparkSession, folder: str, precision: int = 7) -> DataFrame:
    """Getis-Ord Gi* score of current requests per geohash cell that holds any.

    The neighbourhood is the cell and the cells in use that touch it. The score is null
    for a single cell and where the neighbourhood or the counts leave no variation.
    """
    cells = (_current_points(spark, folder).select(grids.geohash("longitude", "latitude", precision).alias("geohash"))
             .groupBy("geohash").agg(F.count(F.lit(1)).alias("requests")))
    # Touching is mutual, so each cell sends its count to the cells around it and none looks its neighbours up.
    own = cells.select(F.col("geohash").alias("dst"), "requests", F.col("requests").alias("own"))
    sent = _cells_around(cells, precision, "requests").drop("src").unionByName(own, allowMissingColumns=True)
    counted = (sent.groupBy(F.col("dst").alias("geohash"))
               .agg(F.max("own").alias("requests"), F.count(F.lit(1)).cast("int").alias("neighbourhood_cells"),
                    F.sum("requests").alias("neighbourhood_requests"))
               .where(F.col("requests").isNotNull()))
    # One row of totals, sent to every task.
    whole = cells.agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("requests").alias("m"),
                      F.stddev_pop("requests").alias("d"))
    w, n = F.col("neighbourhood_cells"), F.col("n")
    spread = F.col("d") * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0)))
    z = (F.col("neighbourhood_requests") - F.col("m") * w) / F.nullif(spread, F.lit(0.0))
    return (counted.join(F.broadcast(whole))
            .select("geohash", "requests", "neighbourhood_cells", "neighbourhood_requests", z.alias("z_score")))


def dense_cell_clusters(spark: SparkSession, folder: str, precision: int = 7,
                        min_requests: int = 5) -> DataFrame:
    """Dense geohash cells grouped into clusters of cells touching at an edge or corner."""
    from geoloom.operators.components import connected_components
    cur = _current_points(spark, folder)
    cells = (cur.select(grids.geohash("longitude", "latitude", precision).alias("geohash"))
             .groupBy("geohash").agg(F.count(F.lit(1)).alias("requests"))
             .where(F.col("requests") >= min_requests))
    neigh = _cells_around(cells, precision)
    edges = neigh.join(cells.select(F.col("geohash").alias("dst")), "dst")
    comp = connected_components(cells.select(F.col("geohash").alias("id")), edges)
    labeled = cells.join(comp.withColumnRenamed("id", "geohash"), "geohash")
    sizes = labeled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_cells"),
                                             F.sum("requests").alias("cluster_requests"))
    return (labeled.join(sizes, "component")
            .select("geohash", "requests", F.col("component").alias("cluster_id"),
                    "cluster_cells", "cluster_requests"))


def cell_category_pivot(spark: SparkSession, folder: str, precision: int = 7) -> DataFrame:
    """Current requests per geohash cell, one column per agency value found.

    Agency values are trimmed and upper-cased, then discovered by Spark's
    pivot (a bounded list of distinct values); a null agency gets its own
    column named ``null`` and an absent agency is null, not 0.
    """
    cur = _current_points(spark, folder).select(
        grids.geohash("longitude", "latitude", precision).alias("geohash"),
        clean_text("agency").alias("agency"))
    return cur.groupBy("geohash").pivot("agency").count()
