"""Jobs that analyze export tasks, their table mapping rules and their status polls."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import exports, selection
from tableferry.operators.durations import forecast_durations
from tableferry.queries.inputs import read_table, read_tables

# The duration model is trained on tasks started before this date and evaluated on the rest.
FORECAST_FROM = date(2025, 2, 15)

log = logging.getLogger(__name__)


def classify_export_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each status poll as ready, failed or waiting."""
    polls = read_table(spark, data_dir, "task_polls")
    return exports.classify_exports(polls).select("poll_id", "task_id", "state")


def await_export_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll that marked each export task as ready or failed, and the wait time."""
    outcomes = exports.await_exports(
        *read_tables(spark, data_dir, "export_tasks", "task_polls")
    )
    return outcomes.select("task_id", "outcome", "decided_at", "wait_seconds", "polls")


def find_stalled_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending exports that have stopped making progress and would be polled indefinitely."""
    return exports.detect_stalled_exports(read_table(spark, data_dir, "task_polls"))


def extract_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table that each task's rules select for loading, or why none is selected."""
    selected = selection.resolve_selected_tables(
        read_table(spark, data_dir, "export_tasks")
    )
    return selected.select(
        "task_id", "status_code", "table_name", "rule_action", "error"
    )


def resolve_selection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tables that each task exports and flag the one that gets loaded."""
    return selection.resolve_covered_tables(
        *read_tables(spark, data_dir, "export_tasks", "catalog_tables")
    )


def report_migration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize table migration progress per source schema."""
    names = ("catalog_tables", "export_tasks", "task_polls", "staged_records")
    return exports.compute_migration_coverage(*read_tables(spark, data_dir, *names))


def predict_export_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for the holdout exports and log the model's error."""
    tasks, polls = read_tables(spark, data_dir, "export_tasks", "task_polls")
    model, predictions = forecast_durations(tasks, polls, FORECAST_FROM)
    log.info(
        "mean absolute log error on %s later tasks: %s for the model, %s for the median",
        *model.errors(predictions).first(),
    )
    return predictions


def evaluate_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the duration model's error on the holdout exports against a median baseline."""
    tasks, polls = read_tables(spark, data_dir, "export_tasks", "task_polls")
    model, predictions = forecast_durations(tasks, polls, FORECAST_FROM)
    return model.errors(predictions)
