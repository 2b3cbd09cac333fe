"""Job discovery and signature inspection."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from panelrank import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``plans`` and ``streaming`` whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def get_required_arguments(job: Callable[..., DataFrame]) -> list[str]:
    """Return the names of a job's required arguments, excluding ``spark`` and ``data_dir``."""
    return [
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default is p.empty
    ][2:]


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and leading_params == [
        "spark",
        "data_dir",
    ]
