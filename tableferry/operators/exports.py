"""Track export tasks using their status polls.

Tasks have a unique ``task_id`` and a ``started_at``. Polls have ``poll_id`` (rows that share one
are duplicates), ``task_id``, ``polled_at``, ``status`` and ``progress_percent``. A task that never
finishes has an unbounded number of polls, so this module never sorts raw polls in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.export_status import FAILED, READY, WAITING, export_state
from tableferry.functions.times import seconds_between
from tableferry.operators.cells import drop_blank_lines
from tableferry.operators.joins import lookup
from tableferry.operators.selection import resolve_selected_tables
from tableferry.storage import pin

STALL_SECONDS = 600


def classify_exports(polls_df: DataFrame) -> DataFrame:
    """Add a ``state`` column derived from each poll's status and progress."""
    return polls_df.withColumn(
        "state", export_state(F.col("status"), F.col("progress_percent"))
    )


def get_export_outcomes(tasks_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Add each task's ``outcome``, ``decided_at`` and ``wait_seconds``.

    The first terminal (not ``waiting``) poll determines the outcome; later polls are ignored.
    """
    return with_outcomes(tasks_df, get_first_terminal_polls(polls_df))


def await_exports(tasks_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return ``get_export_outcomes`` plus ``polls``, the distinct poll count up to the outcome."""
    terminal_polls = pin(get_first_terminal_polls(polls_df))
    should_count = F.isnull("decision") | (_poll_order() <= F.col("decision.poll"))
    poll_counts_df = (
        lookup(
            polls_df.select("task_id", "polled_at", "poll_id"),
            terminal_polls,
            "task_id",
            "left",
        )
        .filter(should_count)
        .groupBy("task_id")
        .agg(F.count_distinct("poll_id").alias("polls"))
    )
    outcomes_df = with_outcomes(tasks_df, terminal_polls.frame).join(
        poll_counts_df, "task_id", "left"
    )
    return outcomes_df.withColumn("polls", F.zeroifnull("polls"))


def detect_stalled_exports(
    polls_df: DataFrame, stall_seconds: int = STALL_SECONDS
) -> DataFrame:
    """Find waiting tasks whose status and progress have not changed for at least ``stall_seconds``.

    The final run of identical responses starts after the last poll that returned a different one.
    """
    responses_df = classify_exports(
        polls_df.groupBy("task_id", "status", "progress_percent").agg(
            F.max(_poll_order()).alias("last_poll")
        )
    )
    # Rank terminal responses first so that any task with one is excluded from the report.
    recency_window = Window.partitionBy("task_id").orderBy(
        F.col("state") == WAITING, F.desc("last_poll")
    )
    latest_responses_df = (
        responses_df.withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= 2)
        .withColumn("run_after", F.lead("last_poll").over(recency_window))
        .filter((F.col("place") == 1) & (F.col("state") == WAITING))
        .select("task_id", "status", "progress_percent", "run_after")
    )
    return (
        lookup(
            polls_df.select("task_id", "polled_at", "poll_id"),
            latest_responses_df,
            "task_id",
        )
        .filter(F.isnull("run_after") | (_poll_order() > F.col("run_after")))
        .groupBy("task_id", "status", "progress_percent")
        .agg(
            F.min("polled_at").alias("stalled_since"),
            F.max("polled_at").alias("last_polled_at"),
            F.count_distinct("poll_id").alias("polls"),
        )
        .filter(
            seconds_between(F.col("stalled_since"), F.col("last_polled_at"))
            >= stall_seconds
        )
    )


def get_latest_status(polls_df: DataFrame) -> DataFrame:
    """Return each task's latest status and first poll time. Supports streaming input."""
    latest_poll = F.max(F.struct("polled_at", "poll_id", "status", "progress_percent"))
    return (
        polls_df.groupBy("task_id")
        .agg(latest_poll.alias("latest"), F.min("polled_at").alias("first_polled_at"))
        .select(
            "task_id",
            "latest.status",
            "latest.progress_percent",
            export_state(
                F.col("latest.status"), F.col("latest.progress_percent")
            ).alias("state"),
            "first_polled_at",
            F.col("latest.polled_at").alias("last_polled_at"),
        )
    )


def compute_migration_coverage(
    tables_df: DataFrame, tasks_df: DataFrame, polls_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Count tables per source schema that have a task, an export, only failures, or staged data."""
    table_outcomes_df = (
        get_export_outcomes(resolve_selected_tables(tasks_df), polls_df)
        .groupBy(F.lower("table_name").alias("table_name"))
        .agg(
            F.bool_or(F.col("outcome") == READY).alias("any_ready"),
            F.bool_or(F.col("outcome") == FAILED).alias("any_failed"),
        )
    )
    record_counts_df = drop_blank_lines(staged_df).groupBy("location").count()
    return (
        lookup(tables_df, record_counts_df, "location", "left")
        .join(table_outcomes_df, "table_name", "left")
        .groupBy("source_schema")
        .agg(
            F.count("*").alias("table_count"),
            F.count("any_ready").alias("with_task"),
            F.count_if("any_ready").alias("exported"),
            F.count_if(F.col("any_failed") & ~F.col("any_ready")).alias("failed"),
            F.count("count").alias("staged"),
        )
    )


def get_first_terminal_polls(polls_df: DataFrame) -> DataFrame:
    """Return each finished task's first terminal poll and its state as ``decision``.

    Supports streaming input.
    """
    first_poll = F.min(F.struct(_poll_order().alias("poll"), "state"))
    terminal_polls_df = classify_exports(polls_df).filter(F.col("state") != WAITING)
    return terminal_polls_df.groupBy("task_id").agg(first_poll.alias("decision"))


def with_outcomes(
    tasks_df: DataFrame, terminal_polls_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``get_export_outcomes`` columns using precomputed first terminal polls.

    An ``inner`` join excludes tasks that are still waiting.
    """
    decided_at = F.col("decision.poll.polled_at")
    wait_seconds = F.floor(seconds_between(F.col("started_at"), decided_at)).cast(
        "bigint"
    )
    return (
        tasks_df.join(terminal_polls_df, "task_id", how)
        .withColumns(
            {
                "outcome": F.coalesce("decision.state", F.lit(WAITING)),
                "decided_at": decided_at,
                "wait_seconds": wait_seconds,
            }
        )
        .drop("decision")
    )


def _poll_order() -> Column:
    return F.struct("polled_at", "poll_id")
