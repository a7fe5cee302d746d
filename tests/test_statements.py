"""Tests that every job with a reference SQL statement returns exactly the same result."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.plans.catalog import JOBS
from fleetlens.plans.statements import has_statement
from tests.builders import SCHEMAS, write_input_tables
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    empty_dir = write_input_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in SCHEMAS}
    )
    data_dirs = {"odd": odd_dir, "empty": empty_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = request.getfixturevalue("sample_dir")

    def compare_with_sql(name: str, fleet: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark, data_dirs[fleet]), name, data_dirs[fleet]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(compare_with_sql, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", sorted(filter(has_statement, JOBS)))
def test_job_matches_reference_sql(request, comparisons, name, fleet):
    if fleet == "sample":
        request.getfixturevalue("sample_dir")
    row_count = comparisons[request.node].result()
    assert (
        row_count > 0 or fleet == "empty"
    ), f"{name} finds nothing in the {fleet} fleet"
