"""Helpers for writing streams to targets and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.changes import REMOVED
from tableferry.session import SHUFFLE_PARTITIONS, settings, shuffle_partitions
from tableferry.sources.target import Target
from tableferry.storage import new_work_folder

DELIVERIES = 3

_ROWS_PER_STATE_PARTITION = 250_000


def merge_into(
    stream: DataFrame, target: Target, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that merges each micro-batch's new and updated rows into ``target``.

    The target is created if missing. Spark reruns the last micro-batch after a crash, which is safe
    because merging by key is idempotent. The caller sets the checkpoint location and trigger.
    """
    if not target.exists():
        target.create(stream.drop(REMOVED).schema)
    writer = stream.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: target.merge(batch_df, key_cols))


def append_to(stream: DataFrame, target: Target) -> DataStreamWriter:
    """Like ``merge_into``, but append each micro-batch exactly once, even if it is retried."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. Batch IDs restart at 0 with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        target.append_once(batch_df, f"{query_id}-{batch_id}")

    if not target.exists():
        target.create(stream.schema)
    return stream.writeStream.foreachBatch(append_batch)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    arrival_col: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = DELIVERIES,
) -> None:
    """Replay a table through a streaming job, batched by equal time ranges of ``arrival_col``.

    The job stops after each batch and restarts from its checkpoint, as a scheduled job would.
    Use this to backfill a job's target or to test the job on historical data.
    """
    spark = df.sparkSession
    work_dir = new_work_folder(spark, "replay")
    input_dir = f"{work_dir}/inbox"
    row_count, min_ts, max_ts = df.agg(
        F.count("*"), F.min(arrival_col), F.max(arrival_col)
    ).first()
    writer = None
    for batch_filter in _time_range_filters(
        F.col(arrival_col), min_ts, max_ts, num_batches
    ):
        df.filter(batch_filter).write.mode("append").parquet(input_dir)
        writer = writer or job(spark.readStream.schema(df.schema).parquet(input_dir))
        with settings(
            spark, {SHUFFLE_PARTITIONS: _num_state_partitions(spark, row_count)}
        ):
            run_available_now(writer, f"{work_dir}/progress")


def _num_state_partitions(spark: SparkSession, row_count: int) -> int:
    """Limit state partitions: Spark never coalesces them and commits files for each per batch."""
    desired = max(
        row_count // _ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    return min(desired, shuffle_partitions(spark))


def _time_range_filters(
    ts_col: Column, min_ts: datetime | None, max_ts: datetime | None, num_ranges: int
) -> list[Column]:
    """Return time range predicates such that each row matches exactly one."""
    if min_ts == max_ts or num_ranges == 1:
        return [F.lit(True)]
    bounds = [
        _timestamp_literal(min_ts + (max_ts - min_ts) / num_ranges * i)
        for i in range(1, num_ranges)
    ]
    return [
        ts_col.isNull() | (ts_col < bounds[0]),
        *((ts_col >= start) & (ts_col < end) for start, end in pairwise(bounds)),
        ts_col >= bounds[-1],
    ]


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
