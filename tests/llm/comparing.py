"""Helper for comparing a corpus job with its reference SQL query."""

from pathlib import Path

import duckdb
import pytest

from fleetlens.plans.statements import build_query


def assert_job_matches_sql(job, spark, data_dir: str) -> None:
    """Assert that the job's columns and rows match the SQL query of the same name."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        expected = connection.sql(build_query(job.__name__))
        expected_columns = expected.columns
        expected_rows = sorted(expected.fetchall())
    result = job(spark, data_dir)
    assert result.columns == expected_columns
    assert expected_rows and sorted(map(tuple, result.collect())) == [
        pytest.approx(row) for row in expected_rows
    ]
