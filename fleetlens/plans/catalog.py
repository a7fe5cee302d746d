"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans.submissions",
    "plans.pods",
    "plans.runs",
    "plans.api",
    "plans.sessions",
    "plans.secrets",
    "plans.classes",
    "plans.storage",
    "models",
    "streaming",
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions by name. Each takes a session and an input directory."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(
    *(import_module(f"fleetlens.{package}.jobs") for package in JOB_PACKAGES)
)
