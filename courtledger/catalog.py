"""Job registry. A job takes a SparkSession and a dataset directory and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("analytics", "maintenance", "models", "plans", "quality", "streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job that can be run by name from the CLI."""
    if _JOBS.setdefault(function.__name__, function).__module__ != function.__module__:
        raise ValueError(f"Two jobs are named {function.__name__}")
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"courtledger.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
