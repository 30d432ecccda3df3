"""Discovery of jobs that require only a Spark session and the input tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "reports", "matching", "sketches", "learning", "streaming")


def _is_job_function(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "inputs"] and not function.__name__.startswith("_")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function callable as `job(spark, inputs)`, keyed by name."""
    jobs = {}
    for package in (import_module(f"{__package__}.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job_function(
                    function
                ):
                    jobs[name] = function
    return jobs
