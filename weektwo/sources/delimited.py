"""Lossless reading and writing of pipe-delimited text files.

Nulls are written as empty fields and empty strings as `""`. Strings containing pipes, quotes or
line breaks are quoted, with embedded quotes doubled, so standard CSV readers can parse the files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so file size determines the size of each read task.
_ROWS_PER_FILE = 5_000_000


def write_delimited(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory, preserving sort order within files and by file name."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read pipe-delimited files, failing if a header or record does not match `schema`."""
    # Spark replaces empty fields with `nullValue`, then reads any string equal to it as null.
    # A random sentinel that cannot match real data keeps `""` and `NA` distinct from null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, multiLine=True)
        .csv(path)
    )
