"""Helpers that reduce query plan size and avoid recomputation."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map from one literal. ``lit`` would add a plan expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive ``select`` columns so downstream filters and joins do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push the filter below a generator.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
