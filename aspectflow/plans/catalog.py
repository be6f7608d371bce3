"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aspectflow.plans import (
    complaints,
    evaluation,
    ingest,
    monitoring,
    registry,
    reports,
    scoring,
    storage,
    streams,
    text,
    training,
)

QUERY_MODULES = (
    ingest,
    text,
    scoring,
    storage,
    reports,
    complaints,
    monitoring,
    evaluation,
    training,
    registry,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
