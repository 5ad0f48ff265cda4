"""Process a source's change data capture (CDC) log.

The log has one row per change: ``change_seq`` (the sequence number; rows that share one are
duplicates), ``op`` and the full after-image of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.fields import DELETE_FLAG, INSERT_FLAG
from tableferry.functions.names import named
from tableferry.operators.key_ranges import with_slice
from tableferry.session import shuffle_partitions

# Tombstone column that tells ``Target.merge`` to delete the row's key.
REMOVED = "_removed"
# Target column that stores the sequence number of the last change applied to each row.
LAST_SEQ = "last_seq"


def to_initial_snapshot(df: DataFrame) -> DataFrame:
    """Add a null ``LAST_SEQ`` column to a full load so that changes can be merged into it."""
    return df.withColumn(LAST_SEQ, F.lit(None).cast("bigint"))


def net_changes(log_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the latest change per key for ``Target.merge``. Supports streaming input.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    change = F.struct(
        *map(named, columns),
        F.col("change_seq").alias(LAST_SEQ),
        F.col("op").eqNullSafe(DELETE_FLAG).alias(REMOVED),
    )
    latest_change = F.max_by(change, "change_seq").alias("_change")
    return (
        log_df.groupBy(named(key).alias("_key")).agg(latest_change).select("_change.*")
    )


def find_change_conflicts(
    log_df: DataFrame, snapshot_df: DataFrame, key: str
) -> DataFrame:
    """Find inserts of existing rows, and updates or deletes of missing rows.

    Each change is checked against the previous change for its key. To handle key skew, the log is
    split into even slices and ordered within each key and slice. The first change in a slice gets
    its predecessor from a second window over just one row per key and slice.
    """
    num_slices = shuffle_partitions(log_df.sparkSession)
    projected_df = log_df.select(named(key).alias("key"), "change_seq", "op")
    changes_df = with_slice(projected_df, "change_seq", "slice", num_slices).distinct()
    row_state = F.struct("change_seq", (F.col("op") != DELETE_FLAG).alias("exists"))

    initial_inserts_df = snapshot_df.select(
        named(key).alias("key"),
        F.lit(-1).alias("slice"),
        F.lit(None).cast("bigint").alias("change_seq"),
        F.lit(INSERT_FLAG).alias("op"),
    )
    key_window = Window.partitionBy("key").orderBy("slice")
    previous_slice_df = (
        changes_df.unionByName(initial_inserts_df)
        .groupBy("key", "slice")
        .agg(F.max(row_state).alias("last"))
        .select("key", "slice", F.lag("last").over(key_window).alias("handed_over"))
    )

    slice_window = Window.partitionBy("key", "slice").orderBy("change_seq")
    row_existed = F.coalesce("previous.exists", F.lit(False))
    conflict = (
        F.when(F.col("op") == INSERT_FLAG, F.when(row_existed, "insert_exists"))
        .when(row_existed, None)
        .when(F.col("op") == DELETE_FLAG, "delete_missing")
        .otherwise("update_missing")
    )
    return (
        changes_df.join(previous_slice_df, ["key", "slice"])
        .withColumn(
            "previous", F.coalesce(F.lag(row_state).over(slice_window), "handed_over")
        )
        .select(
            "change_seq",
            F.col("key").alias(key),
            conflict.alias("conflict"),
            F.col("previous.change_seq").alias("previous_seq"),
        )
        .filter(F.isnotnull("conflict"))
    )
