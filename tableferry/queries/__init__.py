"""Built-in jobs for migrating a billing database.

Each job takes a session and a directory with one ``<table>.parquet`` per input table, and returns
a DataFrame. Jobs are thin wrappers that show how to use the library. Those that write output use
a new work directory under ``spark.checkpoint.dir``, so each run starts clean.

The ``*_sql`` modules contain equivalent DuckDB queries that the tests use for expected results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableferry.queries import (
    audits,
    conversions,
    exports,
    loads,
    migrations,
    reconciliation,
    schemas,
    staging,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    exports,
    staging,
    schemas,
    audits,
    conversions,
    loads,
    migrations,
    reconciliation,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
