"""Streaming ingestion of the request feed.

The feed is read as a file stream in arrival order. A checkpoint in the
shared checkpoint folder records the source offsets, and the sinks are
idempotent per micro-batch, so a stopped job restarts without losing or
repeating rows. No watermark drops late rows: results depend only on the
rows, never on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import grids
from geoloom.functions.grids import valid_point
from geoloom.operators.requests import latest_versions
from geoloom.sources.tables import SERVICE_REQUEST_SCHEMA, table_path
from geoloom.streaming.batches import latest_by_batch, read_batches, write_batch


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request feed as a stream: a folder (or file) of Parquet parts,
    oldest files first."""
    reader = spark.readStream.schema(SERVICE_REQUEST_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isFile():
        # A stream watches a folder; a single file is read from its folder.
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


def _run(writer, once: bool):
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def ingest_current_state(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, once: bool = False) -> None:
    """Upsert the feed into the current-state table at ``table``.

    Each micro-batch keeps the latest version of each request it saw and
    writes them as one batch folder; readers take the latest per request.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch), table, batch_id)

    stream = request_stream(spark, source, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), once)


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    rows = read_batches(spark, table)
    return latest_versions(rows).drop("batch_id")


def stream_cell_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                       precision: int = 6, max_files_per_trigger: int | None = None,
                       once: bool = False) -> None:
    """Hourly distinct-request counts per geohash cell, updated as rows arrive.

    Streaming deduplication of (cell, hour, request) feeds an update-mode
    count; without a watermark, a window already written is rewritten when
    a late row reaches it.
    """
    hour_us = 3600 * 1000000
    stream = request_stream(spark, source, max_files_per_trigger)
    rows = (stream.where(valid_point("longitude", "latitude"))
            .select(grids.geohash("longitude", "latitude", precision).alias("geohash"),
                    F.timestamp_micros(F.floor(F.unix_micros("created_at") / F.lit(hour_us))
                                       * F.lit(hour_us)).alias("window_start"),
                    "request_id")
            .dropDuplicates(["geohash", "window_start", "request_id"]))
    counts = rows.groupBy("geohash", "window_start").agg(F.count(F.lit(1)).alias("requests"))

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    _run(writer, once)


def read_cell_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_by_batch(read_batches(spark, table), ["geohash", "window_start"])


def request_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a fresh current-state table and return it."""
    from geoloom.session import scratch_path
    run = scratch_path(spark, "request-stream-ingest")
    ingest_current_state(spark, table_path(folder, "service_requests"), f"{run}/table",
                         f"{run}/checkpoint")
    return read_current_state(spark, f"{run}/table")


def request_stream_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into hourly cell counts and return the final table."""
    from geoloom.session import scratch_path
    run = scratch_path(spark, "request-stream-cell-counts")
    stream_cell_counts(spark, table_path(folder, "service_requests"), f"{run}/table",
                       f"{run}/checkpoint")
    return read_cell_counts(spark, f"{run}/table")
