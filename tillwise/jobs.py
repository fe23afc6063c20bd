"""Job discovery by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("tillwise.plans", "tillwise.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job packages that take ``spark, source`` first."""
    modules = (
        import_module(module_info.name)
        for package in _JOB_PACKAGES
        for module_info in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
