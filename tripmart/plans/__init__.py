"""Named queries that run each of the library's jobs against a folder of input tables.

Each public function in the modules below takes ``(spark, data_dir)`` and returns a DataFrame.
``data_dir`` holds one Parquet file or folder per table, such as ``raw_trips.parquet``. The queries
use the parameters in ``defaults`` and write to a new path in the cluster's shared folder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import (
    analytics,
    loading,
    maintenance,
    models,
    quality,
    reporting,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            reporting,
            quality,
            maintenance,
            analytics,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
