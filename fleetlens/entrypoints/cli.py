"""CLI for running a built-in job by name, or any job class by its fully qualified name."""

import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from fleetlens.entrypoints.job import Job, LaunchError, Option, load_job_class
from fleetlens.plans.catalog import JOBS
from fleetlens.session import open_session
from fleetlens.sources.object_store import ObjectStore, is_object_store
from fleetlens.sources.output import Output

EXIT_OK, EXIT_JOB_FAILED, EXIT_NOT_STARTED = range(3)

Jobs = Mapping[str, Callable[..., DataFrame]]

_log = logging.getLogger(__name__)


def _true_or_false(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(text)
    return text == "true"


def make_builtin_job_class(function: Callable[..., DataFrame]) -> type[Job]:
    """Wrap a built-in job function in a job class, exposing keyword-only parameters as options."""
    name = function.__name__
    parameters = inspect.signature(function).parameters
    keyword_params = [p for p in parameters.values() if p.kind is p.KEYWORD_ONLY]

    class BuiltinJob(Job):
        application_name = Option(
            "name of the Spark application", required=False, default=name
        )
        input_path = Option("folder that holds the input tables")
        output_path = Option("folder in which the job keeps its tables")

        def run(self, spark: SparkSession) -> DataFrame:
            kwargs = {p.name: getattr(self, p.name) for p in keyword_params}
            if "output_dir" in parameters:
                return function(spark, self.input_path, self.output_path, **kwargs)
            report_df = function(spark, self.input_path, **kwargs)
            return Output(spark, self.output_path).publish(name, report_df)

    for parameter in keyword_params:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        convert = _true_or_false if param_type is bool else param_type
        option = Option(
            f"default: {parameter.default}", False, parameter.default, convert
        )
        setattr(BuiltinJob, parameter.name, option)
    BuiltinJob.__name__, BuiltinJob.__doc__ = name, function.__doc__
    return BuiltinJob


def build_launch_settings(job: Job) -> dict[str, str]:
    """Merge the job's settings over the pod credentials and directory committer settings.

    The commit protocol needs extra JARs, so it is only enabled if an option is an object store URI.
    """
    use_committer = any(is_object_store(getattr(job, name)) for name in job.options())
    return ObjectStore().session_settings(use_committer) | job.settings()


def usage(jobs: Jobs = JOBS, package: str = "fleetlens") -> str:
    """Return the usage message, with a one-line summary of each built-in job."""
    lines = [
        f"  {name:30}{job.__doc__.splitlines()[0]}"
        for name, job in sorted(jobs.items())
    ]
    return "\n".join(
        [f"usage: python -m {package} JOB|CLASS [--help] [OPTIONS]", "", *lines]
    )


def main(
    arguments: Sequence[str], jobs: Jobs = JOBS, package: str = "fleetlens"
) -> int:
    """Run the job named by the first argument with the remaining options; return the exit code."""
    if not arguments or arguments[0] in ("-h", "--help"):
        print(usage(jobs, package))
        return EXIT_OK if arguments else EXIT_NOT_STARTED
    name, *options = arguments
    try:
        job_class = (
            make_builtin_job_class(jobs[name]) if name in jobs else load_job_class(name)
        )
        job = job_class.from_arguments(options)
    except LaunchError as error:
        print(error, file=sys.stderr)
        return EXIT_NOT_STARTED
    try:
        with open_session(build_launch_settings(job)) as spark:
            result = job.run(spark)
            if result is not None:
                result.show()
    except Exception:
        _log.exception("%s failed", name)
        return EXIT_JOB_FAILED
    return EXIT_OK
