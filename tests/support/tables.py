"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.plans.definitions import load_sql_definitions
from furrow.sources.tables import SCHEMAS

Record = dict[str, Any]

# Run a test twice: once normally, and once forcing the operators' large-table code paths.
parametrize_sizes = pytest.mark.parametrize(
    "size", ["small", pytest.param("large", marks=pytest.mark.as_if_large)]
)


class DataFolder:
    """A directory of Parquet input tables that tests can read, append to and query with DuckDB."""

    def __init__(self, path: str | Path):
        self.path = str(path)

    def add(self, table_name: str, records: Iterable[Record]) -> None:
        """Atomically append one Parquet file to a table. Missing columns are written as null."""
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(part_path)

    def records(self, table_name: str) -> list[Record]:
        return pq.read_table(Path(self.path, f"{table_name}.parquet")).to_pylist()

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table_name in SCHEMAS:
                table_path = Path(self.path, f"{table_name}.parquet")
                if table_path.exists():
                    file_pattern = (
                        table_path / "part-*.parquet"
                        if table_path.is_dir()
                        else table_path
                    )
                    connection.execute(
                        f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
                    )
            return pa.table(connection.sql(sql))

    def stated_result(self, query_name: str) -> pa.Table:
        """Return the expected result by running the library's named SQL definition against these tables."""
        return self.query(load_sql_definitions()[query_name])


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after a fixed UTC midnight."""
    return datetime(2026, 7, 6, tzinfo=UTC) + timedelta(seconds=seconds)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted consistently regardless of their source."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
):
    """Assert that the rows match, ignoring order. Floats may differ by `tolerance`, and NaN equals NaN."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = [
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value: Any) -> str:
    return (
        f"{value + 0.0:.6g}"
        if isinstance(value, float)
        else "\0" if value is None else str(value)
    )


def _values_equal(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
