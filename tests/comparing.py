"""Helpers for comparing Spark results with their reference SQL queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetlens.plans.statements import build_query
from fleetlens.sources.schemas import TABLES


def run_duckdb_query(data_dir, query: str):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in [*TABLES, "lineitem"]:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _column_types(table) -> list[tuple]:
    return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]


def assert_matches_sql(result: DataFrame, query_name: str, data_dir) -> int:
    """Assert that the schema and rows match the named SQL query; return the row count."""
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, build_query(query_name))
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    return actual.num_rows
