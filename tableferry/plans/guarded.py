"""Validated loads that prevent conversion failures from silently becoming nulls."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import verify_row_count
from tableferry.functions.names import named
from tableferry.operators.cells import FIELD_COUNT, bind_records
from tableferry.operators.conform import ColumnPlan, conform, find_conversion_failures
from tableferry.plans.load import LOADED, load
from tableferry.sources.target import Target
from tableferry.storage import pin, materialize

log = logging.getLogger(__name__)


def load_if_readable(
    raw_df: DataFrame,
    plans: Sequence[ColumnPlan],
    target: Target,
    row_id: str = "record_id",
) -> DataFrame:
    """Validate all values, then create and load the target only if every conversion succeeds.

    Returns the failed values with their ``row_id`` and column. An empty result means the target
    was loaded.
    """
    failures = pin(find_conversion_failures(raw_df, plans, row_id))
    if failures.rows:
        log.warning(
            "%s: load refused over %d unreadable values", target.name, failures.rows
        )
    else:
        load(conform(raw_df, plans, keep=[row_id]), target)
    return failures.frame


def load_with_quarantine(
    records_df: DataFrame,
    plans: Sequence[ColumnPlan],
    target: Target,
    quarantine: Target,
) -> DataFrame:
    """Load valid records and quarantine the rest with their raw text and rejection reason.

    Returns each record's ``verdict``: ``loaded``, ``wrong_width``, or ``unreadable`` with its
    ``bad_columns``. The records are parsed and converted once for all three outputs.
    """
    target.require_absent()
    quarantine.require_absent()
    classified_df = materialize(_classify_records(records_df, plans))
    is_valid = F.col("verdict") == LOADED
    target_report = load(classified_df.filter(is_valid).select("row.*"), target)
    quarantine_report = load(classified_df.filter(~is_valid).drop("row"), quarantine)
    stored_rows = target_report.target_rows + quarantine_report.target_rows
    verify_row_count("target and quarantine", classified_df.count(), stored_rows)
    return classified_df.select("record_id", "file_name", "verdict", "bad_columns")


def _classify_records(records_df: DataFrame, plans: Sequence[ColumnPlan]) -> DataFrame:
    """Classify each record, keeping its typed ``row`` if valid and its ``record_text`` if not."""
    source_metadata = F.struct("record_id", "file_name", "record_text").alias("_origin")
    parsed_df = bind_records(records_df, [plan.name for plan in plans], source_metadata)
    converted_df = parsed_df.withColumn(
        "_row", F.struct(*(plan.loaded() for plan in plans))
    )
    bad_column_exprs = (
        F.when(
            F.isnotnull(named(plan.name)) & F.isnull(F.col("_row")[plan.name]),
            plan.name,
        )
        for plan in plans
        if not plan.stays_text
    )
    bad_columns = F.col("_bad_columns")
    verdict = (
        F.when(F.col(FIELD_COUNT) != len(plans) + 1, "wrong_width")
        .when(bad_columns != "", "unreadable")
        .otherwise(LOADED)
    )
    return converted_df.withColumn(
        "_bad_columns", F.concat_ws(",", *bad_column_exprs)
    ).select(
        "_origin.record_id",
        "_origin.file_name",
        verdict.alias("verdict"),
        F.when(verdict == "unreadable", bad_columns).alias("bad_columns"),
        F.when(verdict != LOADED, F.col("_origin.record_text")).alias("record_text"),
        F.when(verdict == LOADED, F.col("_row")).alias("row"),
    )
