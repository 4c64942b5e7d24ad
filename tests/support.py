"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import csv
import json
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.schemas import DATE, MONEY, SCHEMAS, TIMESTAMP
from orderloom.statements import load_statement

_LITERAL_PARSERS = {
    DATE: lambda value: date.fromisoformat(str(value)),
    TIMESTAMP: lambda value: datetime.fromisoformat(str(value)),
    MONEY: lambda value: Decimal(str(value)),
}


def make_arrow_table(name, rows):
    """Build the input table `name` as an Arrow table from dicts.

    Dates, timestamps and amounts may be given as literals. Omitted columns are null.
    """
    schema = SCHEMAS[name]

    def parse_value(column, value):
        parser = _LITERAL_PARSERS.get(schema[column].dataType)
        return parser(value) if parser and value is not None else value

    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_table_df(spark, name, *rows):
    """Build the input table `name` as a DataFrame. See `make_arrow_table` for the row format."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples, using Arrow to avoid starting a Python worker in each test."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_rows(data_dir, name, rows):
    """Append `rows` (dicts or an Arrow table) to table `name` in `data_dir` as one Parquet file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_shop(data_dir, **tables):
    """Write the given tables to `data_dir` and return its path. All other tables are empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def load(data_dir, name):
    """Read an input table as an Arrow table."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def export(export_id, sessions, exported_at="2000-12-01"):
    """Build a `chat_exports` row. `sessions` is either the chatData value or the raw file body."""
    body = sessions if isinstance(sessions, str) else json.dumps({"chatData": sessions})
    return {"export_id": export_id, "exported_at": exported_at, "body": body}


def run_sql(data_dir, sql, tables=SCHEMAS):
    """Run `sql` in DuckDB over the `tables` in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (column.to_pylist() for column in table.flatten().columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_results_equal(actual, expected):
    """Assert that both results have the same columns, types and rows, within float tolerance."""
    actual, expected = (
        r if isinstance(r, pa.Table) else r.toArrow() for r in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(result, data_dir, name):
    """Assert that `result` matches the output of the SQL statement `name` run on `data_dir`."""
    assert_results_equal(result, run_sql(data_dir, load_statement(name)))


def read_csv_records(csv_dir):
    """Return the header and all records of the CSV part files, in file order, as parsed by `csv`."""
    header, records = None, []
    for part in sorted(Path(csv_dir).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
            records += rows
    return header, records


def corrupt_partition(path, period):
    """Deliberately corrupt the files in the `period` partition so that reading them fails."""
    files = list(Path(path).glob(f"data/*/period={period}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not to be opened")


def get_executed_plan(df):
    """Execute `df` and return its final physical plan as text."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def count_shuffled_rows(df, column):
    """Execute `df` and count the rows written by shuffles whose schema includes `column`."""

    def count_in_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        row_count = sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def _column_types(table):
    return [(field.name, field.type) for field in table.flatten().schema]


def _sort_key(row):
    def normalize(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else round(value, 7)
        return value

    return [(value is not None, normalize(value)) for value in row]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
