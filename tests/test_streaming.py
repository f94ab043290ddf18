import os
import tempfile

from pyspark.sql import functions as F

from geoloom.plans import requests as rq
from geoloom.streaming import requests as st
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

LATEST_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER
  (PARTITION BY request_id ORDER BY updated_at DESC) rn FROM service_requests) WHERE rn = 1"""


def _feed_in_parts(spark, folder, parts=4):
    """Write the feed as several files in arrival order, as files would land."""
    out = tempfile.mkdtemp(prefix="feed-")
    df = spark.read.parquet(os.path.join(folder, "service_requests.parquet"))
    bounds = df.select(F.percentile_approx(F.unix_micros("received_at"),
                                           [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None] + bounds + [None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("received_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("received_at") <= hi)
        df.where(cond).coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
    import glob
    flat = tempfile.mkdtemp(prefix="feedflat-")
    for i, f in enumerate(sorted(glob.glob(os.path.join(out, "part*", "*.parquet")))):
        os.link(f, os.path.join(flat, f"{i:03d}.parquet"))
    return flat


def test_stream_ingest_restarts_and_batches(spark):
    folder = sf_dir("odd")
    feed = _feed_in_parts(spark, folder)
    run = tempfile.mkdtemp(prefix="ingest-")
    table, ck = os.path.join(run, "table"), os.path.join(run, "ck")
    st.ingest_current_state(spark, feed, table, ck, max_files_per_trigger=1, once=True)
    st.ingest_current_state(spark, feed, table, ck, max_files_per_trigger=1)
    st.ingest_current_state(spark, feed, table, ck, max_files_per_trigger=1)
    assert_same_rows(st.read_current_state(spark, table), LATEST_SQL, folder, sort_cols=[0])
    assert_same_rows(st.request_stream_ingest(spark, folder), LATEST_SQL, folder, sort_cols=[0])


def test_stream_cell_counts_match_batch(spark):
    folder = sf_dir("odd")
    feed = _feed_in_parts(spark, folder)
    run = tempfile.mkdtemp(prefix="cells-")
    table, ck = os.path.join(run, "table"), os.path.join(run, "ck")
    st.stream_cell_counts(spark, feed, table, ck, max_files_per_trigger=1, once=True)
    st.stream_cell_counts(spark, feed, table, ck, max_files_per_trigger=2)
    from geoloom.plans.oracle_sql import duck_geohash, duck_valid
    sql = f"""SELECT {duck_geohash('longitude', 'latitude', 6)} AS geohash,
        time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, count(DISTINCT request_id) AS requests
        FROM service_requests WHERE {duck_valid('longitude', 'latitude')} GROUP BY 1, 2"""
    assert_same_rows(st.read_cell_counts(spark, table), sql, folder, sort_cols=[0, 1])
    assert_same_rows(st.request_stream_cell_counts(spark, folder), sql, folder, sort_cols=[0, 1])


def test_upsert_and_ingest(spark):
    for sf in ("sf0.001", "odd"):
        folder = sf_dir(sf)
        assert_same_rows(rq.request_upsert(spark, folder), rq.REQUEST_UPSERT_SQL, folder, sort_cols=[0])
        assert_same_rows(rq.request_ingest(spark, folder), rq.REQUEST_INGEST_SQL, folder, sort_cols=[0, 12])
    folder = sf_dir("odd")
    raw = spark.read.parquet(os.path.join(folder, "service_requests.parquet"))
    half_a = raw.where(F.col("request_id") % 2 == 0)
    once = rq.merge_current_state(None, raw)
    twice = rq.merge_current_state(rq.merge_current_state(rq.merge_current_state(None, half_a), raw), raw)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
