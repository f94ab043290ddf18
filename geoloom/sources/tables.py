"""Table access and declared schemas.

Every job reads its inputs by name from a folder of Parquet tables, or from
delimited text with a declared schema. Reads select only the columns a job
uses so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geoloom.sources.delimited import read_delimited

SERVICE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("agency", T.StringType()),
    T.StructField("complaint_type", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("address_key", T.StringType()),
    T.StructField("incident_address", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

ADDRESS_POINT_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "pbkey", "add_number", "streetname", "unit_des", "unit_num", "city",
        "state", "zipcode", "type", "fips", "lat", "lon", "parent",
        "prop_type")
])

ADDRESS_REQUEST_SCHEMA = T.StructType([
    T.StructField("input_id", T.LongType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
])

DECLARED = {
    "service_requests": SERVICE_REQUEST_SCHEMA,
    "address_points": ADDRESS_POINT_SCHEMA,
    "address_requests": ADDRESS_REQUEST_SCHEMA,
}


#: Endings of delimited tables.
DELIMITERS = {"tsv": "\t", "psv": "|", "csv": ","}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; with ``columns``, only those.

    Tables with a declared schema are read under it, so a file written with
    a different layout fails at the scan instead of deep inside a job. They may
    also be delimited text without a header: ``<name>.tsv``, ``.psv`` or ``.csv``.
    """
    schema = DECLARED.get(name)
    if schema is None:
        df = spark.read.parquet(table_path(folder, name))
    else:
        df = _read_declared(spark, folder, name, schema)
    return df.select(*columns) if columns else df


def _read_declared(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """A table with a declared schema: Parquet, or text named after its delimiter where there is no Parquet."""
    try:
        return spark.read.schema(schema).parquet(table_path(folder, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        for ending, delimiter in DELIMITERS.items():
            try:
                return read_delimited(spark, f"{folder.rstrip('/')}/{name}.{ending}", schema, delimiter)
            except AnalysisException as other:
                if other.getCondition() != "PATH_NOT_FOUND":
                    raise
        raise missing


def read_inferred(spark: SparkSession, path: str, infer_types: bool = False,
                  delimiter: str = ",") -> DataFrame:
    """Read delimited text with a header row, as text or with inferred types."""
    return (spark.read.option("header", "true")
            .option("sep", delimiter)
            .option("inferSchema", str(infer_types).lower())
            .csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV table at ``path``, with a header row."""
    df.write.mode("overwrite").option("header", "true").csv(path)
