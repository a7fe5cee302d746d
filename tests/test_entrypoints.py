import subprocess
import sys
from contextlib import nullcontext
from pathlib import Path

import pytest

from fleetlens.entrypoints import Job, LaunchError, Option, cli, load_job_class
from fleetlens.plans.catalog import JOBS
from fleetlens.session import session_settings
from fleetlens.sources.object_store import (
    COMMIT_PROTOCOL_CONF,
    POD_CREDENTIALS_PROVIDER,
)
from tests.builders import write_input_tables, read
from tests.comparing import assert_matches_sql, to_sorted_rows

COPY_JOB_CLASS = "fleetlens.plans.storage.line_items.CopyLineItems"


class DailyJob(Job):
    day = Option("day to process")
    region = Option("region to process")


class Failing(DailyJob):
    day = Option("day to process", required=False)
    region = "a plain attribute does not hide an inherited option"

    def run(self, spark):
        raise RuntimeError("the job's own error")


@pytest.fixture
def main(spark, monkeypatch):
    """Return a CLI runner that reuses the test SparkSession without stopping it."""
    monkeypatch.setattr(cli, "open_session", lambda settings: nullcontext(spark))
    return lambda *args: cli.main([str(arg) for arg in args])


def test_nearest_declaration_and_last_repeated_value_take_precedence():
    job = Failing.from_arguments(
        ["--application-name", "a", "--region", "x", "--region", "y"]
    )
    assert (job.application_name, job.day, job.region) == ("a", None, "y")


def test_accepts_empty_and_dash_prefixed_values():
    job = Failing.from_arguments(
        ["--application-name", "", "--day", "-1d", "--region", "--day"]
    )
    assert (job.application_name, job.day, job.region) == ("", "-1d", "--day")


@pytest.mark.parametrize(
    "name", ["Plain", "", "gone.Job", f"{__name__}.Gone", "pathlib.Path"]
)
def test_loading_invalid_job_class_raises_launch_error(name):
    with pytest.raises(LaunchError):
        load_job_class(name)


def test_abstract_job_class_raises_launch_error():
    with pytest.raises(LaunchError, match="abstract"):
        DailyJob.from_arguments(["--application-name=a", "--day=1", "--region=x"])


@pytest.mark.parametrize(
    "rest", [[], ["--application=a"], ["--application-name=a", "--bogus=1"]]
)
def test_invalid_options_abort_job_before_writing(main, odd_dir, tmp_path, rest):
    path_args = (
        "--input-path",
        f"{odd_dir}/lineitem.parquet",
        "--output-path",
        tmp_path / "copy",
    )
    assert main(COPY_JOB_CLASS, *path_args, *rest) == cli.EXIT_NOT_STARTED
    assert not (tmp_path / "copy").exists()


def test_failed_job_logs_error_and_returns_failure_code(main, caplog):
    assert (
        main(f"{__name__}.Failing", "--application-name=a", "--region=x")
        == cli.EXIT_JOB_FAILED
    )
    assert "the job's own error" in caplog.text


def test_report_accepts_parameters_as_options_and_writes_output(main, spark, tmp_path):
    data_dir = write_input_tables(tmp_path, observations=[read(1, 0, "Pending", 20)])
    path_args = "--input-path", data_dir, "--output-path", tmp_path
    assert main("startup_outcomes", *path_args, "--timeout-s", 10) == cli.EXIT_OK
    output_df = spark.read.parquet(str(tmp_path / "startup_outcomes"))
    assert to_sorted_rows(output_df, "startup") == [("TIMEOUT",)]


def test_every_job_can_be_started_and_is_documented():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for name, job_fn in JOBS.items():
        job = cli.make_builtin_job_class(job_fn).from_arguments(
            ["--input-path=a", "--output-path=b"]
        )
        assert job.settings()["spark.app.name"] == name
        assert name in cli.usage()
        assert f"`{name}`" in readme


def test_extra_conf_overrides_sizing_and_packages_override_extra_conf():
    extra_conf = {"spark.executor.memory": "8g", "spark.jars.packages": "g:own:1"}
    settings = session_settings(
        "etl",
        executor_cores=2,
        executor_memory="2g",
        extra_conf=extra_conf,
        packages="g:given:2",
    )
    assert settings == {
        "spark.app.name": "etl",
        "spark.executor.cores": "2",
        "spark.executor.memory": "8g",
        "spark.jars.packages": "g:given:2",
        "spark.ui.enabled": "false",
    }


def test_cli_end_to_end(spark, small_dir, tmp_path):
    path_args = "--input-path", small_dir, "--output-path", str(tmp_path)
    command = [sys.executable, "-m", "fleetlens", "run_outcomes", *path_args]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    output_df = spark.read.parquet(str(tmp_path / "run_outcomes"))
    assert_matches_sql(output_df, "run_outcomes", small_dir)


@pytest.mark.parametrize(
    "job_class",
    [load_job_class(COPY_JOB_CLASS), cli.make_builtin_job_class(JOBS["run_outcomes"])],
)
@pytest.mark.parametrize("source", ["/data", "s3a://example-bucket/data"])
def test_sets_pod_credentials_for_all_jobs_and_commit_protocol_for_s3a_paths(
    job_class, source
):
    args = ["--application-name=a", f"--input-path={source}", "--output-path=/results"]
    settings = cli.build_launch_settings(job_class.from_arguments(args))
    assert (
        settings["spark.hadoop.fs.s3a.aws.credentials.provider"]
        == POD_CREDENTIALS_PROVIDER
    )
    assert settings["spark.hadoop.fs.s3a.committer.name"] == "directory"
    assert (COMMIT_PROTOCOL_CONF.items() <= settings.items()) == source.startswith(
        "s3a"
    )
