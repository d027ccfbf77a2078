"""Job definitions: functions that take a Spark session and a data directory and return a DataFrame.

Each job wires together sources, operators and sinks. Where a job's result can be expressed in plain
SQL, a reference query is stored alongside it, and the tests check the job against that query.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import walk_packages

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        import_module(info.name) for info in walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    leading_params = list(signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and leading_params == [
        "spark",
        "data_dir",
    ]
