"""Registry of all named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import (
    archive,
    corrections,
    identity,
    intake,
    loads,
    models,
    repairs,
    streams,
    trends,
)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by function name."""
    return get_public_functions(
        intake, loads, corrections, repairs, archive, trends, identity, models, streams
    )
