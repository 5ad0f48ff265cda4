"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from tableferry import CatalogFrames, LoadRefused
from tableferry.operators.catalog import COLUMNS_SCHEMA, TABLES_SCHEMA
from tableferry.session import create_small_df

LANDED_AT = datetime(2025, 3, 1)
STAGED_SCHEMA = (
    "record_id bigint, landed_at timestamp_ntz, location string, file_name string, "
    "record_text string"
)
POLLS_SCHEMA = "poll_id bigint, task_id bigint, polled_at timestamp_ntz, status string, progress_percent int"


def frame(spark, schema, rows):
    return create_small_df(spark, rows, schema)


def comparable(value):
    """Convert a value to a hashable form in which NaN equals NaN."""
    if isinstance(value, float) and math.isnan(value):
        return "not a number"
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def arrow_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df):
    return arrow_rows(df.toArrow())


def assert_rows(df, expected_rows):
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual = Counter(map(comparable, collect_rows(df)))
    expected = Counter(map(comparable, expected_rows))
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def make_staged_df(spark, files):
    """Build staged records from ``files``, which maps (location, file name) to the file's lines."""
    lines = [(*file, line) for file, content in files.items() for line in content]
    return frame(
        spark, STAGED_SCHEMA, [(n, LANDED_AT, *line) for n, line in enumerate(lines)]
    )


def make_catalog_dfs(spark, **tables):
    """Build a catalog from each table's (column, type) pairs, using its name as its location."""
    columns = [
        (table, ordinal, *column)
        for table, column_defs in tables.items()
        for ordinal, column in enumerate([("Op", "string"), *column_defs])
    ]
    return CatalogFrames(
        frame(spark, TABLES_SCHEMA, [(table, "billing", table) for table in tables]),
        frame(spark, COLUMNS_SCHEMA, columns),
    )


def make_tasks_and_polls(spark, exports):
    """Build one task and one poll per (table name, status, minute, ...) tuple in ``exports``."""
    tasks, polls = [], []
    for n, (name, status, minute, *_) in enumerate(exports):
        rule = {"rule-type": "selection", "object-locator": {"table-name": name}}
        tasks.append((n, LANDED_AT, json.dumps({"rules": [rule]})))
        polls.append((n, n, LANDED_AT + timedelta(minutes=minute), status, 100))
    schema = "task_id bigint, started_at timestamp_ntz, table_mappings string"
    return frame(spark, schema, tasks), frame(spark, POLLS_SCHEMA, polls)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def refused(reason):
    with pytest.raises(LoadRefused) as exc_info:
        yield
    assert exc_info.value.reason == reason
