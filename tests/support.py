"""Helpers to build test tables and compare results. Times are seconds after ``MIDNIGHT`` (UTC)."""

import os
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoppulse.sources.catalog import table_path
from shoppulse.sources.tables import SCHEMAS

MIDNIGHT = datetime(2024, 3, 10, tzinfo=UTC)
EPOCH = int(MIDNIGHT.timestamp())

TABLE_SCHEMAS = {
    **SCHEMAS,
    "behavior_lines": "seq bigint, line string",
    "access_lines": "seq bigint, line string",
    "ad_click_lines": "seq bigint, line string",
    "login_lines": "seq bigint, line string",
    "payment_lines": "seq bigint, feed string, line string",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a known table name."""
    columns = {}
    for index, field in enumerate(TABLE_SCHEMAS.get(schema, schema).split(",")):
        name, dtype = field.split()
        values = [
            at(row[index]) if dtype == "timestamp" else row[index] for row in rows
        ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def add_sequence_numbers(rows: Sequence[tuple], start: int = 1) -> list[tuple]:
    """Prepend a ``seq`` value to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def append_table_file(
    data_dir: Path, name: str, rows: pa.Table | Sequence[tuple]
) -> str:
    """Append a Parquet file with the latest modification time and return the table's path."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    tmp_file = table_dir / f".{file_index}"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows), tmp_file
    )
    os.utime(tmp_file, (EPOCH + file_index, EPOCH + file_index))
    tmp_file.rename(table_dir / f"{file_index}.parquet")
    return str(table_dir)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect sorted rows, with timestamps as seconds and floats rounded to nine decimals."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    rows = [tuple(_normalise_value(value) for value in row) for row in zip(*values)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_df_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates but ignoring row order."""
    assert df.columns == expected.column_names
    actual_rows = Counter(collect_sorted_rows(df))
    expected_rows = Counter(collect_sorted_rows(expected))
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalise_value(value: object) -> object:
    if isinstance(value, datetime):
        return (value - MIDNIGHT).total_seconds()
    return float(f"{value:.9f}") if isinstance(value, float) else value
