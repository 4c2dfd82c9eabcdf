"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellgauge.plans import (
    csv_exports,
    lake_files,
    lake_rows,
    logs,
    reading_streams,
    readings,
    records,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            logs,
            csv_exports,
            records,
            readings,
            reading_streams,
            lake_rows,
            lake_files,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
