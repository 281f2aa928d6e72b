"""Registry of built-in queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlake.plans import (
    discussions,
    ingest,
    lake,
    posts,
    predictions,
    streams,
    warehouse,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: function
        for module in (
            ingest,
            lake,
            warehouse,
            posts,
            words,
            discussions,
            streams,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
