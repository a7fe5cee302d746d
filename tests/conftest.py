import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlens import session as sessions
from tests.builders import write_input_tables
from tests.comparing import to_sorted_rows
from tests.odd_fleet import EdgeCaseFleetGenerator


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A UTC+05:45 time zone exposes any date or hour that is not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with SparkSession.builder.config(map=settings).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield sessions.configure(session)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(sessions.overridden(spark, settings))


@pytest.fixture
def plan_of(capsys, configure):
    """Provide a function that returns a DataFrame's physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def result_of(spark, tmp_path):
    """Provide a function that runs a job on the given input tables and returns sorted rows."""

    def run_job(job, options: dict | None = None, **tables: list[dict]) -> list[tuple]:
        return to_sorted_rows(
            job(spark, write_input_tables(tmp_path, **tables), **(options or {}))
        )

    return run_job


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseFleetGenerator(1).tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_input_tables(tmp_path_factory.mktemp("odd"), **odd_tables)
