"""Shapefile sets written by hand, and overlaps with the earlier edition of a layer; all shapes are made up."""

import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from geoloom.plans.editions import crime_index_change, load_shapefile_layer
from geoloom.plans.layers import parsed_layer
from geoloom.sources import shapefile

FIELDS = [("code", "C", 6, 0), ("idx", "N", 4, 0), ("rate", "N", 6, 2), ("flag", "L", 1, 0)]


def square(x, y, size, clockwise=True):
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring if clockwise else ring[::-1]


def polygon(*rings):
    points = [p for r in rings for p in r]
    begins = np.cumsum([0, *map(len, rings)])[:-1].tolist()
    return (struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(points)) + struct.pack(f"<{len(rings)}i", *begins)
            + b"".join(struct.pack("<2d", *p) for p in points))


def shapefile_set(name, features, fields=FIELDS):
    """(name, shp, shx, dbf) of features, each a record's content and its field texts."""
    shp, shx, rows = bytes(100), bytes(100), b""
    for i, (content, texts) in enumerate(features, 1):
        shx += struct.pack(">2i", len(shp) // 2, len(content) // 2)
        shp += struct.pack(">2i", i, len(content) // 2) + content
        deleted = texts[0] == "gone"
        rows += (b"*" if deleted else b" ") + b"".join(
            (t.rjust(size) if kind == "N" else t.ljust(size)).encode("cp1252") for t, (_, kind, size, _) in zip(texts, fields))
    head = b"".join(n.encode().ljust(11, b"\0") + k.encode() + bytes(4) + bytes([s, d]) + bytes(14) for n, k, s, d in fields)
    dbf = struct.pack("<4BIHH20x", 3, 0, 0, 0, len(features), 33 + len(head), 1 + sum(f[2] for f in fields)) + head + b"\r" + rows
    return name, shp, shx, dbf


EMPTY = struct.pack("<i", 0)
FEATURES = [
    # The hole comes first, and its island lies in it.
    (polygon(square(2, 2, 6, False), square(0, 0, 10), square(4, 4, 2)), ["café", "12", "1.50", "T"]),
    (EMPTY, ["", "", "", "?"]), (EMPTY, ["gone", "1", "1", "F"]),
    (polygon(square(20, 0, 1)), ["€", "****", "-2.25", "n"])]


@pytest.mark.parametrize("records", [1, 3, 5000])
def test_all_features_are_read(spark, monkeypatch, records):
    monkeypatch.setattr(shapefile, "RECORDS_PER_RANGE", records)
    name, shp, shx, dbf = shapefile_set("a", FEATURES)
    other = shapefile_set("b", [(EMPTY, ["7"])], [("idx", "N", 4, 0)])
    sets = [(name, shp, shx, dbf), ("cut", shp[:-20], shx, dbf), other, ("lone", None, shx, dbf)]
    got = shapefile.decode_shapefiles(spark.createDataFrame(sets, "file_name string, shp binary, shx binary, dbf binary"))
    assert got.columns == ["file_name", "record", "code", "idx", "rate", "flag", "wkt", "error"]
    rows = {(r["file_name"], r["record"]): tuple(r)[2:] for r in got.collect()}
    ring = "(({0} {1}, {2} {1}, {2} {3}, {0} {3}, {0} {1})"
    assert rows["a", 1] == ("café", 12, 1.5, True, (
        "MULTIPOLYGON (" + ring.format(4.0, 4.0, 6.0, 6.0) + "), " + ring.format(0.0, 0.0, 10.0, 10.0)
        + ", (2.0 2.0, 2.0 8.0, 8.0 8.0, 8.0 2.0, 2.0 2.0)))"), None)
    assert rows["a", 2] == (None, None, None, None, None, None)
    assert rows["a", 4][:4] == ("€", None, -2.25, False) and rows["a", 4][5] is None
    assert rows["cut", 4] == ("€", None, -2.25, False, None, shapefile.MISSING) and rows["cut", 1] == rows["a", 1]
    assert rows["b", 1] == (None, 7, None, None, None, None) and len(rows) == 7


def test_folders_are_read_by_spark(spark, tmp_path):
    for name in ("one", "two"):
        for kind, content in zip(("shp", "shx", "dbf"), shapefile_set(name, FEATURES)[1:]):
            (tmp_path / f"{name}.{kind}").write_bytes(content)
    got = shapefile.read_shapefiles(spark, str(tmp_path)).groupBy("file_name").count().collect()
    assert sorted(map(tuple, got)) == [("one", 3), ("two", 3)]


def numbers(*rings):
    return np.array([c for r in rings for a, b in zip(r, r[1:]) for c in (*a, *b)])
