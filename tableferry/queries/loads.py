"""Jobs that write typed rows to a target in each of the load modes, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import LoadRefused, VerificationFailed, verify_row_count
from tableferry.operators.batching import BATCH_COLUMN, assign_batches
from tableferry.operators.conform import conform
from tableferry.plans.guarded import load_if_readable
from tableferry.plans.load import load, sample_rows
from tableferry.plans.resume import ResumableLoad
from tableferry.queries.inputs import (
    POSTING_PLANS,
    new_destination,
    new_target,
    read_accounts,
    read_table,
    target_holding,
)
from tableferry.session import shuffle_partitions
from tableferry.storage import new_work_folder

READ_RANGES = 16


def load_create_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders into a new target, verify that a second load is rejected, and return its rows."""
    orders = read_table(spark, data_dir, "orders")
    target = new_target(spark, "orders")
    load(orders, target)
    try:
        load(orders, target)
    except LoadRefused:
        return target.read()
    raise VerificationFailed("the target accepted a second load")


def load_replace_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and reload the inconsistent accounts target, then return its rows."""
    source_df, target_df = read_accounts(spark, data_dir)
    target = target_holding(target_df, "accounts")
    load(source_df, target, "replace")
    return target.read()


def load_append_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source accounts to the existing target and return its rows."""
    source_df, target_df = read_accounts(spark, data_dir)
    target = target_holding(target_df, "accounts")
    load(source_df, target, "append")
    return target.read()


def load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings only if every value can be cast, and return any values that cannot."""
    postings = read_table(spark, data_dir, "staged_postings")
    return load_if_readable(postings, POSTING_PLANS, new_target(spark, "postings"))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the posting batches, resume in a new run, and return the target's rows."""
    postings = read_table(spark, data_dir, "staged_postings")
    typed_df = conform(postings, POSTING_PLANS, keep=["record_id"])
    destination = new_destination(spark)
    progress_dir = new_work_folder(spark, "progress")

    def create_load() -> ResumableLoad:
        return ResumableLoad(
            typed_df, "record_id", destination.table("postings"), progress_dir
        )

    initial_load = create_load()
    initial_load.run(max_batches=initial_load.plan.batches // 2)
    create_load().run()
    verify_row_count(
        "batches written after the load was complete", 0, create_load().run()
    )
    return destination.table("postings").read()


def assign_write_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to a write batch so that no transaction exceeds the row limit."""
    batches = assign_batches(
        read_table(spark, data_dir, "staged_postings").select("record_id")
    )
    return batches.rows.select(
        "record_id",
        F.col(BATCH_COLUMN).alias("batch_no"),
        F.lit(len(batches.numbers)).cast("bigint").alias("batch_count"),
    )


def scan_target_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target accounts in parallel, using balanced, independent ID ranges."""
    accounts = read_table(spark, data_dir, "target_accounts")
    # The row hash acts as a salt, so a hot key can be spread across several partitions.
    partition_columns = ["account_id", F.hash(*accounts.columns)]
    num_partitions = max(READ_RANGES, shuffle_partitions(spark))
    sorted_df = accounts.repartitionByRange(
        num_partitions, *partition_columns
    ).sortWithinPartitions("account_id")
    return target_holding(sorted_df, "accounts").read_in_ranges(
        "account_id", READ_RANGES
    )


def sample_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary target accounts, with all columns, for manual inspection."""
    return sample_rows(read_table(spark, data_dir, "target_accounts"))
