"""Discover runnable jobs: functions named ``run_<job>`` that take a SparkSession and a directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("ingest", "reports", "models", "streaming", "plans")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions keyed by job name, ordered by module."""
    jobs = {}
    for package in (
        importlib.import_module(f"ambulytics.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_") and function.__module__ == module.__name__:
                    jobs[name.removeprefix("run_")] = function
    return jobs
