"""Registry of the jobs that run on a data directory, keyed by name.

A job is a public function whose first parameters are `spark` and `data_dir` and that returns a DataFrame.
Jobs that write tables also take `warehouse`, the directory where those tables are stored.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "medallion",
    "users",
    "privacy",
    "backup",
    "catalog",
    "streaming",
    "analytics",
    "sketches",
    "models",
)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by name, in JOB_PACKAGES order."""
    jobs = {}
    for package in (
        importlib.import_module(f"clickstrata.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs
