"""Streaming jobs replayed over recorded data. Each returns its target after the stream ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.changes import to_initial_snapshot
from tableferry.plans.workflow import finish_tasks
from tableferry.queries.inputs import (
    POSTING_PLANS,
    new_destination,
    new_target,
    read_staged,
    read_table,
    read_tables,
    target_holding,
)
from tableferry.sources.exports import CollectedExports
from tableferry.sources.record_stage import find_entry
from tableferry.streaming import loads, monitors
from tableferry.streaming.runner import replay
from tableferry.streaming.workflow import launch_loads


def stream_migration_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each table once a poll reports its export complete, and return the resolved tasks."""
    tasks, polls = read_tables(spark, data_dir, "export_tasks", "task_polls")
    destination = new_destination(spark)
    sink = new_target(spark, "decided_tasks")
    staged, catalog = read_staged(spark, data_dir)
    exports = CollectedExports(staged)

    def finalize_tasks(resolved_tasks: DataFrame) -> DataFrame:
        return finish_tasks(resolved_tasks, exports, catalog, destination)

    replay(
        polls,
        "polled_at",
        lambda stream: launch_loads(stream, tasks, finalize_tasks, sink),
    )
    return sink.read().drop("decided_at")


def stream_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments incrementally as files arrive, without waiting for the full export."""
    staged, catalog = read_staged(spark, data_dir)
    entry = find_entry(catalog, "payments")
    target = new_target(spark, "payments")
    payment_records = staged.filter(F.col("location") == entry.location)
    replay(
        payment_records,
        "landed_at",
        lambda stream: loads.load_records(stream, entry, target),
    )
    return target.read()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the accounts target in sync with its source by merging CDC events as they arrive."""
    source, change_log = read_tables(
        spark, data_dir, "source_accounts", "account_changes"
    )
    target = target_holding(to_initial_snapshot(source), "accounts")
    replay(
        change_log,
        "landed_at",
        lambda df: loads.merge_change_stream(df, target, "account_id"),
    )
    return target.read()


def stream_export_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest status of each export task."""
    polls = read_table(spark, data_dir, "task_polls")
    sink = new_target(spark, "export_board")
    replay(polls, "polled_at", lambda stream: monitors.watch_exports(stream, sink))
    return sink.read()


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly change volume and replication lag to find a low-traffic cutover window."""
    change_log = read_table(spark, data_dir, "account_changes")
    timings = change_log.select("change_seq", "op", "committed_at", "landed_at")
    sink = new_target(spark, "replication_lag")
    replay(
        timings,
        "landed_at",
        lambda stream: monitors.watch_replication_lag(stream, sink),
    )
    return sink.read()


def stream_conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger conversion errors per hour and column so a bad export can be stopped early."""
    postings = read_table(spark, data_dir, "staged_postings")
    cast_plans = [plan for plan in POSTING_PLANS if not plan.stays_text]
    raw_df = postings.select("landed_at", *(plan.name for plan in cast_plans))
    sink = new_target(spark, "conversion_errors")
    replay(
        raw_df,
        "landed_at",
        lambda df: monitors.monitor_conversion_errors(df, cast_plans, sink),
    )
    return sink.read()
