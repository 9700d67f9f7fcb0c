"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    images,
    loggers,
    messages,
    models,
    quality,
    steps,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``spark`` and ``folder`` first."""
    return {
        name: function
        for module in (
            messages,
            loggers,
            images,
            quality,
            weather,
            models,
            streams,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
