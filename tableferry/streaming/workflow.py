"""Launch each table's load as soon as a poll shows that its export is complete."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.export_status import READY
from tableferry.operators.exports import get_first_terminal_polls, with_outcomes
from tableferry.plans.workflow import TRANSIENT_OUTCOMES, TASK_REPORT_SCHEMA
from tableferry.sources.target import Target
from tableferry.storage import pin, materialize


def launch_loads(
    polls: DataFrame,
    tasks: DataFrame,
    finish_fn: Callable[[DataFrame], DataFrame],
    status_table: Target,
) -> DataStreamWriter:
    """Run ``finish_fn`` on tasks that reach a terminal status, and record their outcomes.

    ``finish_fn`` is usually ``finish_tasks``, which may be rerun after a crash. Tasks already in
    ``status_table`` count as processed, so later or duplicate polls never relaunch them. Only tasks
    with no complete export or a failed load are retried, on every micro-batch. Tasks that are
    still waiting add no overhead: they have neither state nor timers.
    """
    if not status_table.exists():
        status_table.create(
            DataType.fromDDL(f"{TASK_REPORT_SCHEMA}, decided_at timestamp_ntz")
        )

    def process_batch(terminal_polls: DataFrame, _batch_id: int) -> None:
        status_df = status_table.read()
        # Materialize first, because state is only committed once the whole micro-batch is read.
        new_tasks = with_outcomes(
            tasks,
            materialize(terminal_polls).join(status_df, "task_id", "anti"),
            how="inner",
        )
        retryable_df = status_df.filter(F.col("outcome").isin(*TRANSIENT_OUTCOMES))
        retry_tasks = tasks.join(
            retryable_df.select("task_id", "decided_at"), "task_id"
        )
        due_tasks = pin(
            new_tasks.unionByName(retry_tasks.withColumn("outcome", F.lit(READY)), True)
        )
        if due_tasks.rows:
            updates_df = finish_fn(due_tasks.frame).join(
                retryable_df, ["task_id", "outcome"], "anti"
            )
            decision_times = due_tasks.frame.select("task_id", "decided_at")
            status_table.merge(updates_df.join(decision_times, "task_id"), ["task_id"])

    return (
        get_first_terminal_polls(polls)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
