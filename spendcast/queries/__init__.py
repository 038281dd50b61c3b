"""Predefined queries over a directory of Parquet tables. Each query takes ``(spark, data_dir)``.

Queries apply the library to the retailer's tables and reporting dates. Any output is written to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendcast.queries import features, history, ingest, models, segments, updates

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, features, history, segments, models, updates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
