import os
import tempfile

from geoloom.apps import geohash_aggregation, multipass_addressing, request_ingest, request_upsert
from tests.conftest import sf_dir


def test_apps_write_their_outputs(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="apps-")
    geohash_aggregation.main(["--input", folder, "--output", os.path.join(out, "cells")])
    assert spark.read.parquet(os.path.join(out, "cells")).count() > 0
    multipass_addressing.main(["--input", folder, "--output", os.path.join(out, "geocoded")])
    csv = spark.read.option("header", "true").csv(os.path.join(out, "geocoded"))
    assert "formattedStreetAddress" in csv.columns and csv.count() > 0
    request_ingest.main(["--input", sf_dir("odd"), "--output", os.path.join(out, "ingest")])
    assert spark.read.parquet(os.path.join(out, "ingest", "quarantine")).count() > 0
    table = os.path.join(out, "state")
    request_upsert.main(["--input", folder, "--output", table])
    first = request_upsert.read_state(spark, table)
    request_upsert.main(["--input", folder, "--output", table])
    second = request_upsert.read_state(spark, table)
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
