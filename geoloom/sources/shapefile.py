"""Shapefiles as tables: sets of .shp, .shx and .dbf contents to rows.

A set is a row with its three files as binary columns, so it can come from a
table or, through Spark's binary reader, from any folder that Spark reaches. The
.shx index tells where records lie; sets are cut into ranges of records by
expressions on the binary columns, and tasks decode the ranges.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

RECORDS_PER_RANGE = 5000
#: dBASE text is Windows-1252 unless the caller says otherwise.
ENCODING = "cp1252"
MISSING = "the record lies beyond the end of the .shp file"


def _number(binary: str, at: Column, size: int, little: bool = False) -> Column:
    """An unsigned whole number of ``size`` bytes at byte ``at`` (from 0) of a binary column."""
    places = range(size - 1, -1, -1) if little else range(size)
    return F.conv(F.concat(*[F.hex(F.substr(binary, (at + i + 1).cast("int"), F.lit(1))) for i in places]), 16, 10).cast("long")


def _fields(head: bytes) -> list[tuple[str, str, int, int]]:
    """Name, kind, size and decimals of the fields that a dBASE header describes after its first 32 bytes."""
    fields = []
    for at in range(0, len(head) - 31, 32):
        field = head[at:at + 32]
        if field[0] == 0x0D:
            break
        fields.append((field[:11].split(b"\0")[0].decode("latin-1"), chr(field[11]), field[16], field[17]))
    return fields


def _spark_type(kind: str, decimals: int) -> T.DataType:
    if kind in "NF":
        return T.LongType() if kind == "N" and decimals == 0 else T.DoubleType()
    return T.BooleanType() if kind == "L" else T.StringType()


def _value(raw: bytes, kind: str, decimals: int, encoding: str):
    """A field's value; blank fields and numbers that were too wide (asterisks) are null."""
    text = raw.decode(encoding, "replace").rstrip(" \0")
    if kind in "NFL":
        text = text.strip()
        if not text or set(text) <= {"*", "?"}:
            return None
        return text in "YyTt" if kind == "L" else int(text) if kind == "N" and decimals == 0 else float(text)
    return text or None


def _signed_area(ring: list[tuple[float, float]]) -> float:
    x0, y0 = ring[0]
    return sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) for (x1, y1), (x2, y2) in zip(ring, ring[1:])) / 2


def _inside(point: tuple[float, float], ring: list[tuple[float, float]]) -> bool:
    x, y = point
    return sum((y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
               for (x1, y1), (x2, y2) in zip(ring, ring[1:])) % 2 == 1


def group_rings(rings: list[list[tuple[float, float]]]) -> list[list[list[tuple[float, float]]]]:
    """Polygons, each a shell and its holes, from rings in any order.

    Shells run clockwise in the file and counter-clockwise here. A hole belongs to
    the smallest shell that holds most of the middles of its edges, since corners may
    touch the shell. A hole without a shell around it becomes a polygon.
    """
    rings = [r for r in rings if len(r) > 3]
    shells = sorted(([r[::-1]] for r in rings if _signed_area(r) < 0), key=lambda p: _signed_area(p[0]))
    for hole in (r for r in rings if _signed_area(r) > 0):
        middles = [((x1 + x2) / 2, (y1 + y2) / 2) for (x1, y1), (x2, y2) in zip(hole, hole[1:])]
        around = next((p for p in shells if sum(_inside(m, p[0]) for m in middles) * 2 > len(middles)), None)
        if around:
            around.append(hole[::-1])
        else:
            shells.append([hole])
    return shells


def _text(chain: list[tuple[float, float]]) -> str:
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in chain) + ")"


def polygons_wkt(polygons: list[list[list[tuple[float, float]]]]) -> str:
    bodies = ["(" + ", ".join(map(_text, polygon)) + ")" for polygon in polygons]
    return f"POLYGON {bodies[0]}" if len(bodies) == 1 else f"MULTIPOLYGON ({', '.join(bodies)})"


def shape_wkt(content: bytes) -> str | None:
    """WKT of a record's content; null shapes are null. Heights and measures are left out."""
    kind = struct.unpack_from("<i", content)[0]
    base = kind % 10
    if kind == 0:
        return None
    if base == 1:
        return "POINT " + _text([struct.unpack_from("<2d", content, 4)])
    if base == 8:
        n = struct.unpack_from("<i", content, 36)[0]
        return "MULTIPOINT " + _text(list(struct.iter_unpack("<2d", content[40:40 + 16 * n])))
    if base not in (3, 5):
        raise ValueError(f"unknown shape type {kind}")
    n_parts, n_points = struct.unpack_from("<2i", content, 36)
    begins = [*struct.unpack_from(f"<{n_parts}i", content, 44), n_points]
    body = content[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points]
    if len(body) < 16 * n_points:
        raise ValueError("the record is shorter than its points")
    points = list(struct.iter_unpack("<2d", body))
    chains = [points[a:b] for a, b in zip(begins, begins[1:])]
    if base == 3:
        return f"LINESTRING {_text(chains[0])}" if n_parts == 1 else f"MULTILINESTRING ({', '.join(map(_text, chains))})"
    return polygons_wkt(group_rings(chains))


def _decode(fields: list[tuple[str, str, int, int]], schema: pa.Schema, encoding: str):
    def features(row: dict) -> Iterator[tuple]:
        own, at = {}, 1
        for name, kind, size, decimals in _fields(row["head"]):
            own[name] = at, kind, size, decimals
            at += size
        for i in range(row["count"]):
            record = row["attributes"][i * row["record_size"]:(i + 1) * row["record_size"]]
            if record[:1] == b"*":  # deleted
                continue
            values = [_value(record[at:at + size], kind, decimals, encoding)
                      for at, kind, size, decimals in (own.get(name, (0, "C", 0, 0)) for name, *_ in fields)]
            offset, words = struct.unpack_from(">2i", row["index"], 8 * i)
            begin = 2 * offset + 8 - row["shapes_begin"]
            content, wkt, error = row["shapes"][begin:begin + 2 * words], None, None
            if len(content) < 2 * words:
                error = MISSING
            else:
                try:
                    wkt = shape_wkt(content)
                except (ValueError, struct.error) as wrong:
                    error = str(wrong)
            yield row["file_name"], row["start"] + i + 1, *values, wkt, error

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(features(batch.slice(i, 1).to_pylist()[0]))
                columns = zip(*found) if found else [[] for _ in schema]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return decode


def decode_shapefiles(sets: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Every feature of shapefile sets (file_name, shp, shx, dbf), one row each.

    Returns file_name, record (from 1), the attribute fields of all sets, wkt and error.
    A null shape has neither wkt nor error. A feature whose shape is damaged or lies
    beyond the end of a file that was cut short keeps its attributes, and error says why
    wkt is null. Sets without one of their files have no rows. Deleted records are left out.
    """
    sets = sets.select("file_name", "shp", "shx", "dbf").where("shp is not null and length(shx) > 100 and length(dbf) > 32")
    head = F.substr("dbf", F.lit(33), (_number("dbf", F.lit(8), 2, little=True) - 32).cast("int"))
    fields: dict[str, tuple[str, str, int, int]] = {}
    # One row per layout of the attribute files.
    for row in sets.select(head.alias("head")).distinct().collect():
        for field in _fields(bytes(row["head"])):
            known = fields.setdefault(field[0], field)
            if _spark_type(known[1], known[3]) != _spark_type(field[1], field[3]):
                raise ValueError(f"field {field[0]} has different types in different files")

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(RECORDS_PER_RANGE).cast("long")))
    index_at = F.lit(100) + 8 * F.col("start")
    ranges = (sets.withColumn("n", F.expr("(length(shx) - 100) div 8")).where("n > 0")
              .withColumn("head", head).withColumn("record_size", _number("dbf", F.lit(10), 2, little=True))
              .withColumn("start", start).withColumn("count", F.least(F.lit(RECORDS_PER_RANGE), F.col("n") - F.col("start")))
              .withColumn("index", F.substr("shx", (index_at + 1).cast("int"), (8 * F.col("count")).cast("int")))
              # Records may lie in any order in the file.
              .withColumn("places", F.transform(F.sequence(F.lit(0).cast("long"), F.col("count") - 1), lambda i: F.struct(
                  (2 * _number("index", 8 * i, 4)).alias("at"),
                  (2 * _number("index", 8 * i, 4) + 2 * _number("index", 8 * i + 4, 4) + 8).alias("end"))))
              .withColumn("shapes_begin", F.array_min("places")["at"])
              .withColumn("shapes_end", F.array_max(F.transform("places", lambda p: p["end"]))))
    cut = ranges.select(
        "file_name", "start", "count", "record_size", "head", "index", "shapes_begin",
        F.substr("shp", (F.col("shapes_begin") + 1).cast("int"),
                 (F.col("shapes_end") - F.col("shapes_begin")).cast("int")).alias("shapes"),
        F.substr("dbf", (_number("dbf", F.lit(8), 2, little=True) + F.col("start") * F.col("record_size") + 1).cast("int"),
                 (F.col("count") * F.col("record_size")).cast("int")).alias("attributes"))
    schema = T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("record", T.LongType()),
        *[T.StructField(name, _spark_type(kind, decimals)) for name, kind, _, decimals in fields.values()],
        T.StructField("wkt", T.StringType()), T.StructField("error", T.StringType())])
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cut.repartition(parts, "file_name", "start")
            .mapInArrow(_decode(list(fields.values()), to_arrow_schema(schema), encoding), schema))


def read_shapefiles(spark: SparkSession, folder: str, encoding: str = ENCODING) -> DataFrame:
    """Every feature of the shapefile sets in a folder, as ``decode_shapefiles`` returns them."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,shx,dbf}").load(folder)
             .withColumn("file_name", F.regexp_extract("path", r"([^/]+)\.[a-z]{3}$", 1)))
    sets = files.groupBy("file_name").agg(*[
        F.any_value(F.when(F.col("path").endswith(f".{kind}"), F.col("content")), F.lit(True)).alias(kind)
        for kind in ("shp", "shx", "dbf")])
    return decode_shapefiles(sets, encoding)
