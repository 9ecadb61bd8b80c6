"""Job discovery and signature inspection."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tillflow import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every function in `plans` and `streaming` that takes `(spark, input_dir, ...)`, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters after `spark` and `input_dir`."""
    return list(inspect.signature(job).parameters.values())[2:]


def get_standalone_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required parameters are `spark` and `input_dir`."""
    return {
        name: job
        for name, job in discover_jobs().items()
        if all(option.default is not option.empty for option in get_job_options(job))
    }
