"""Readers and schema validation for the input tables, plus a Parquet writer.

`data_dir` is either a directory containing each table as `<name>.parquet` (a single Parquet file
or a directory of them), or `catalog:<database>` to read the tables from the session catalog.
`catalog:` on its own refers to the current database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Folder
from orderloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"

# Table path -> the table's modification time when its columns were last validated.
_schema_check_cache: dict[str, int | None] = {}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns required by its declared schema."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with exactly its declared columns."""
    if data_dir.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(_qualified_table_name(data_dir, table_name)), table_name
        )
    path = _validated_table_path(spark, data_dir, table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path).to(SCHEMAS[table_name])


def table_sql_reference(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the identifier that references an input table in a SQL statement."""
    if data_dir.startswith(CATALOG_PREFIX):
        return _qualified_table_name(data_dir, table_name)
    return f"parquet.`{table_path(Folder(spark, data_dir).absolute(), table_name).replace('`', '``')}`"


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if data_dir.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            reader.table(_qualified_table_name(data_dir, table_name)), table_name
        )
    path = _validated_table_path(spark, data_dir, table_name)
    if Folder(spark, data_dir).has_file(f"{table_name}.parquet"):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return reader.schema(SCHEMAS[table_name]).parquet(path).to(SCHEMAS[table_name])


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select, reorder and cast the columns of `df` to match the table's declared schema."""
    _require_columns(df, table_name)
    return df.to(SCHEMAS[table_name])


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire Parquet directory at `path` and read the written data back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _qualified_table_name(data_dir: str, table_name: str) -> str:
    database = data_dir.removeprefix(CATALOG_PREFIX)
    return f"{database}.{table_name}" if database else table_name


def _validated_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Validate the table's columns and return its path.

    Reading a schema triggers a Spark job, so a table is revalidated only after it changes.
    """
    path = table_path(data_dir, table_name)
    mtime = Folder(spark, data_dir).modified(f"{table_name}.parquet")
    if not mtime or _schema_check_cache.get(path) != mtime:
        _require_columns(spark.read.parquet(path), table_name)
        _schema_check_cache[path] = mtime
    return path


def _require_columns(df: DataFrame, table_name: str) -> None:
    """Raise `MissingColumnsError` if `df` lacks any declared column.

    Spark would otherwise fill the column with nulls and silently produce incorrect reports.
    """
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in SCHEMAS[table_name].names if column not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"the table {table_name} lacks the columns {', '.join(missing_columns)}"
        )
