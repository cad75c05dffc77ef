"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

The input folder holds the tables in `schemas.INPUT_SCHEMAS` and is never modified. Queries that
write use an isolated store in the shared folder, seeded with the input folder's ledger and state.
Each of those is effectively a dry run of a job in `ledgerlake.jobs` or `ledgerlake.streaming`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import (
    cleaning,
    crawling,
    extraction,
    history,
    learning,
    scraping,
    streams,
    trading,
    upkeep,
)

_QUERY_MODULES = (
    scraping,
    extraction,
    cleaning,
    upkeep,
    crawling,
    history,
    trading,
    streams,
    learning,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
