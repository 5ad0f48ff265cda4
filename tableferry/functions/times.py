"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert to the session time zone first, which gives incorrect
results around daylight saving time transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def utc_from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def start_of_hour(timestamp: Column) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
