"""Base class for jobs, which implement ``run`` and declare options as class attributes."""

import argparse
import inspect
import pkgutil
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NoReturn, Self

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import session_settings


class LaunchError(Exception):
    """Raised when a job cannot be started, before any data is read or written."""


@dataclass(frozen=True)
class Option:
    """An option of a job. The attribute ``input_path`` is given as ``--input-path``."""

    help: str
    required: bool = True
    default: object = None
    convert: Callable[[str], object] = str


class _OptionParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise LaunchError(f"{self.prog}: {message}")


def _attach_option_values(arguments: Sequence[str], flags: Sequence[str]) -> list[str]:
    """Rewrite ``--flag value`` as ``--flag=value`` for known flags, so values can start with -."""
    normalized = []
    for argument in arguments:
        if normalized and normalized[-1] in flags:
            normalized[-1] += f"={argument}"
        else:
            normalized.append(argument)
    return normalized


class Job(ABC):
    """Base class for all jobs. On an instance, each option attribute holds its parsed value."""

    application_name = Option("name of the Spark application")

    @abstractmethod
    def run(self, spark: SparkSession) -> DataFrame | None:
        """Run the job and optionally return a DataFrame to show. An exception fails the job."""

    def settings(self) -> dict[str, str]:
        """Return the Spark session settings. Override this to size executors or add packages."""
        return session_settings(self.application_name)

    @classmethod
    def options(cls) -> dict[str, Option]:
        """Return declared and inherited options; subclasses override their base classes."""
        attributes = (
            item for base in reversed(cls.mro()) for item in vars(base).items()
        )
        return {name: value for name, value in attributes if isinstance(value, Option)}

    @classmethod
    def from_arguments(cls, arguments: Sequence[str]) -> Self:
        """Create a job from command-line arguments. A repeated option takes its last value."""
        parser = _OptionParser(
            cls.__name__, description=cls.__doc__, allow_abbrev=False
        )
        options = cls.options()
        flags = ["--" + name.replace("_", "-") for name in options]
        for flag, (name, option) in zip(flags, options.items()):
            parser.add_argument(
                flag,
                dest=name,
                type=option.convert,
                default=option.default,
                required=option.required,
                help=option.help.replace("%", "%%"),
            )
        parsed_args = parser.parse_args(_attach_option_values(arguments, flags))
        if inspect.isabstract(cls):
            raise LaunchError(f"{cls.__name__} is abstract")
        job = cls()
        vars(job).update(vars(parsed_args))
        return job


def load_job_class(dotted_name: str) -> type[Job]:
    """Import a job class by its fully qualified name."""
    try:
        resolved = pkgutil.resolve_name(dotted_name)
    except (ImportError, AttributeError, ValueError) as error:
        raise LaunchError(f"cannot load {dotted_name}: {error}") from error
    if not (inspect.isclass(resolved) and issubclass(resolved, Job)):
        raise LaunchError(f"{dotted_name} is not a job class")
    return resolved
