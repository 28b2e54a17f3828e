"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymart.queries import (
    activity,
    audits,
    estimates,
    loads,
    network,
    rates,
    steps,
    storage,
    streams,
    turnover,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    storage,
    streams,
    turnover,
    rates,
    audits,
    activity,
    network,
    estimates,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
