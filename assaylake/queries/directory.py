"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from assaylake.queries import (
    gold,
    governance,
    landing,
    models,
    profiling,
    quality,
    sales,
    shoppers,
    streams,
)

QUERY_MODULES = (
    landing,
    quality,
    profiling,
    gold,
    sales,
    shoppers,
    governance,
    streams,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first two parameters are ``spark`` and ``tables``."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }
