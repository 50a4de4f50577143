"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termtally.queries import (
    classification,
    corpora,
    models,
    quality,
    stages,
    stored_runs,
    streams,
    terms,
    unlabelled,
    updates,
    variants,
)

MODULES = (
    stages,
    corpora,
    models,
    classification,
    variants,
    stored_runs,
    quality,
    terms,
    updates,
    unlabelled,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
