"""Read and write standard CSV: UTF-8, a header row, doubled quotes and no escape character."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would trim fields, escape with a backslash and write empty strings as "". Setting
# the line separator explicitly prevents a CRLF inside a field from being normalised on read.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory `path` with one CSV file per partition, preserving row order.

    Nulls and empty strings are both written as empty fields.
    """
    df.write.csv(path, mode="overwrite", emptyValue="", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`. Empty fields become null; malformed records raise."""
    return spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
