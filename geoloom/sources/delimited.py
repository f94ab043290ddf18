r"""Delimited text that gives back exactly the rows that were written.

One row is one line, whatever its values hold, so large files are read by many
tasks. Fields end at a tab, pipe, comma or other single character. A backslash in a
field begins an escape: ``\\`` a backslash, ``\t`` a tab, ``\n`` a line feed, ``\r`` a
carriage return, ``\d`` the delimiter and ``\0`` a zero character. A field ``\e`` is an
empty text; ``\N`` and a field without anything are null. Doubles are written with the digits
that tell them apart, and times with their offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL, EMPTY = r"\N", r"\e"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
#: Nothing quotes or trims fields: escapes do all the work.
PLAIN = {"quote": "", "nullValue": NULL, "emptyValue": "", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
KINDS = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType)


def _escapes(delimiter: str) -> dict[str, str]:
    if len(delimiter) != 1 or delimiter in "\\\n\r\0":
        raise ValueError("the delimiter must be one character other than a backslash or line end")
    return ESCAPES | ({} if delimiter == "\t" else {delimiter: r"\d"})


def _checked(schema: T.StructType) -> T.StructType:
    for field in schema:
        if not isinstance(field.dataType, KINDS):
            raise ValueError(f"column {field.name} of type {field.dataType.simpleString()} cannot be delimited text")
    return schema


def _write_field(field: T.StructField, escapes: dict[str, str]) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    text = value.cast("string")
    if isinstance(field.dataType, T.StringType):
        text = F.replace(text, F.lit("\\"), F.lit(r"\\"))
        for char, escape in escapes.items():
            text = F.replace(text, F.lit(char), F.lit(escape))
        text = F.when(text == "", EMPTY).otherwise(text)
    return text


def _read_field(field: T.StructField, escapes: dict[str, str]) -> Column:
    def plain(piece: Column) -> Column:
        for char, escape in escapes.items():
            piece = F.replace(piece, F.lit(escape), F.lit(char))
        return piece

    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        # Between doubled backslashes every other backslash begins an escape.
        return F.when(text == EMPTY, "").when(F.contains(text, F.lit("\\")), F.array_join(
            F.transform(F.split(text, r"\\\\"), plain), "\\")).otherwise(text)
    value = text.try_cast(field.dataType)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(F.concat(
        F.lit(f"column {field.name} is no {field.dataType.simpleString()}: "), text)).cast(field.dataType)).otherwise(value)


def write_delimited(rows: DataFrame, path: str, delimiter: str = "\t", header: bool = False) -> None:
    """Write ``rows`` to a new folder of text files; ``header`` puts the column names in the first line of each."""
    escapes = _escapes(delimiter)
    fields = [_write_field(f, escapes).alias(f.name) for f in _checked(rows.schema)]
    (rows.select(*fields).write.options(**PLAIN).option("escape", "\0").option("sep", delimiter)
     .option("header", str(header).lower()).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = "\t",
                   header: bool = False) -> DataFrame:
    """The rows of text files under a declared schema, whose columns stand in the order of the fields.

    A field that is not of its column's type, and a line with too many or too few fields,
    ends the job with a message.
    """
    escapes = _escapes(delimiter)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in _checked(schema)])
    lines = (spark.read.schema(text).options(**PLAIN).option("escape", "\0").option("sep", delimiter)
             .option("header", str(header).lower()).option("mode", "FAILFAST").csv(path))
    return lines.select(*[_read_field(f, escapes).alias(f.name) for f in schema])
