"""Streaming jobs that keep small status tables up to date during a migration.

None of them uses a watermark: a migration is finite, and late rows must never be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.fields import DELETE_FLAG, INSERT_FLAG, UPDATE_FLAG
from tableferry.functions.names import named
from tableferry.functions.times import seconds_between, start_of_hour
from tableferry.operators.conform import ColumnPlan
from tableferry.operators.exports import get_latest_status
from tableferry.sources.target import Target
from tableferry.streaming.runner import merge_into

_COUNTED_OPERATIONS = {
    "inserts": INSERT_FLAG,
    "updates": UPDATE_FLAG,
    "deletes": DELETE_FLAG,
}


def watch_exports(polls: DataFrame, board: Target) -> DataStreamWriter:
    """Upsert the latest status of each export task. The state store holds one row per task."""
    return merge_into(get_latest_status(polls), board, ["task_id"])


def watch_replication_lag(change_log: DataFrame, board: Target) -> DataStreamWriter:
    """Track change counts and replication lag per commit hour."""
    lag = F.greatest(
        seconds_between(F.col("committed_at"), F.col("landed_at")), F.lit(0)
    )
    hour = start_of_hour(F.col("committed_at"))
    counts = (
        F.count_if(F.col("op") == op).alias(name)
        for name, op in _COUNTED_OPERATIONS.items()
    )
    hourly_df = (
        _deduplicate_changes(
            change_log.select("change_seq", "op", "committed_at", "landed_at")
        )
        .select("op", hour.alias("hour_start"), lag.alias("lag"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("changes"),
            *counts,
            (F.sum("lag").cast("double") / F.count("*")).alias("mean_lag_seconds"),
            F.max("lag").cast("double").alias("max_lag_seconds"),
        )
    )
    return merge_into(hourly_df, board, ["hour_start"])


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate on ``change_seq``, keeping every key in state as changes can be resent any time.

    On a stream, ``dropDuplicates`` shuffles every duplicate. Each task therefore deduplicates its
    Arrow batches first, so that a frequently resent change cannot cause partition skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            change_seqs = batch.column("change_seq")
            yield batch.take(pc.index_in(change_seqs.unique(), change_seqs))

    return changes.mapInArrow(deduplicate_batches, changes.schema).dropDuplicates(
        ["change_seq"]
    )


def monitor_conversion_errors(
    raw_df: DataFrame,
    plans: Sequence[ColumnPlan],
    board: Target,
    arrival_col: str = "landed_at",
) -> DataStreamWriter:
    """Track the number of unparseable values per arrival hour and converted column.

    All columns are counted in a single aggregation, and only the hourly totals are unpivoted.
    """
    column_metrics = (
        F.struct(
            F.lit(plan.name).alias("column_name"),
            F.count("*").alias("records"),
            F.count(named(plan.name)).alias("filled"),
            F.count_if(plan.unreadable()).alias("unreadable"),
        )
        for plan in plans
        if not plan.stays_text
    )
    hourly_df = (
        raw_df.groupBy(start_of_hour(F.col(arrival_col)).alias("hour_start"))
        .agg(F.array(*column_metrics).alias("figures"))
        .select("hour_start", F.inline("figures"))
    )
    return merge_into(hourly_df, board, ["hour_start", "column_name"])
