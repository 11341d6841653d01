"""Predefined queries over a directory of input tables.

Each is a function ``(spark, data_dir) -> DataFrame`` that passes the tables to operators and jobs.
A query that runs a job writes its outputs to a new directory under ``spark.checkpoint.dir`` and
returns the stored result. The ``sql`` directory holds equivalent DuckDB queries used in tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweir.plans import bridge, models, monitoring, runs, streams, topic, totals

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (totals, streams, topic, bridge, monitoring, runs, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
