"""All jobs and ready-made queries by name, for the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

DOMAINS = (
    "intake",
    "items",
    "web",
    "traffic",
    "shoppers",
    "marketing",
    "ads",
    "logins",
    "orders",
    "payments",
    "operations",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """The functions that take input and output locations, by their name without ``_job``."""
    return {
        name.removesuffix("_job"): job
        for name, job in _discover_public_functions("jobs").items()
    }


def queries() -> dict[str, Callable[..., DataFrame]]:
    """The functions that take a session and a data folder."""
    return _discover_public_functions("queries")


def _discover_public_functions(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    modules = (
        import_module(f"shoppulse.{subject}.{module_name}") for subject in DOMAINS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
