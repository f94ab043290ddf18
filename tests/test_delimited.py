"""Delimited text written and read back; all values are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from geoloom.plans.requests import cell_counts
from geoloom.sources.delimited import read_delimited, write_delimited
from geoloom.sources.tables import SERVICE_REQUEST_SCHEMA, read_table


def exact(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v.hex() if isinstance(v, float) else v for v in row)


def same(left, right):
    return Counter(map(exact, left.collect())) == Counter(map(exact, right.collect()))


@pytest.mark.parametrize("delimiter, header", [("\t", False), ("|", True), (",", False), (",", True), (";", False)])
def test_any_value_comes_back(spark, tmp_path, delimiter, header):
    rng = random.Random(5)
    bits = ["\\", "\t", "\n", "\r", "n", "t", "d", "N", "0", " ", '"', "'", "|", ",", ";", "#", "é", "😀", "\0", "a", "\x85", " "]
    texts = [None, "", " ", "\\N", "\\", '"', "#x", "NaN", "null", "x" * 50_000] + [
        "".join(rng.choices(bits, k=rng.randint(1, 8))) for _ in range(800)]
    numbers = [None, 0.1, -0.0, 0.0, 1e300, 5e-324, math.nan, math.inf, -math.inf, 1 / 3, 123456789.123456789]
    times = [None, dt.datetime(2026, 11, 1, 5, 30, 0, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    rows = [(t, i if i % 7 else None, rng.choice(numbers), rng.choice(times), i % 3 == 0, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "first string, `a b` long, x double, at timestamp, ok boolean, last string")
    path = str(tmp_path / "feed")
    write_delimited(table.repartition(3), path, delimiter, header)
    assert same(read_delimited(spark, path, table.schema, delimiter, header), table)


def test_the_request_feed_comes_back(spark, sf01, tmp_path):
    table = read_table(spark, sf01, "service_requests")
    write_delimited(table, str(tmp_path / "feed"))
    loaded = read_delimited(spark, str(tmp_path / "feed"), SERVICE_REQUEST_SCHEMA)
    assert loaded.dtypes == table.dtypes and same(loaded, table)


@pytest.mark.parametrize("ending, delimiter", [("tsv", "\t"), ("psv", "|"), ("csv", ",")])
def test_jobs_take_delimited_tables(spark, sf001, tmp_path, ending, delimiter):
    write_delimited(read_table(spark, sf001, "service_requests"), str(tmp_path / f"service_requests.{ending}"), delimiter)
    assert same(cell_counts(spark, str(tmp_path)), cell_counts(spark, sf001))


def test_missing_tables_are_named(spark, tmp_path):
    with pytest.raises(Exception, match="service_requests.parquet"):
        read_table(spark, str(tmp_path), "service_requests")


def test_wrong_lines_are_refused(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\tx\nseven\ty\n")
    (tmp_path / "b.txt").write_text("1\tx\n2\n")
    schema = spark.createDataFrame([], "n long, t string").schema
    with pytest.raises(Exception, match="column n is no bigint: seven"):
        read_delimited(spark, str(tmp_path / "a.txt"), schema).collect()
    with pytest.raises(Exception, match="MALFORMED"):
        read_delimited(spark, str(tmp_path / "b.txt"), schema).collect()
