"""Jobs that reconcile a target with its source, repair it and sync it for cutover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import changes, reconcile
from tableferry.plans import sync
from tableferry.queries.inputs import (
    new_destination,
    read_accounts,
    read_table,
    read_tables,
    target_holding,
)

KEY = "account_id"
KEYS_PER_RANGE = 1_000


def verify_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target account row counts and whether they match."""
    return reconcile.compare_counts(*read_accounts(spark, data_dir))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account rows whose occurrence counts differ between source and target."""
    return reconcile.diff_rows(*read_accounts(spark, data_dir))


def reconcile_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, duplicated or changed target accounts and the columns that differ."""
    return reconcile.diff_by_key(*read_accounts(spark, data_dir), KEY)


def reconcile_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, balances and match status per account ID range to find ranges to reload."""
    source, target = read_accounts(spark, data_dir)
    return reconcile.summarize_key_ranges(
        source, target, KEY, KEYS_PER_RANGE, total_of="balance"
    )


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ledger control totals per account and the cents truncated by the identifier rule."""
    postings = read_table(spark, data_dir, "staged_postings")
    return reconcile.compute_control_totals(
        postings, KEY, amount="amount", paid="paid_amount"
    )


def deduplicate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest row per account, quarantine the rest, and return the deduplicated table."""
    destination = new_destination(spark)
    deduped = destination.table("accounts")
    quarantine = destination.table("accounts_quarantine")
    target_df = read_table(spark, data_dir, "target_accounts")
    sync.deduplicate(target_df, KEY, "updated_at", deduped, quarantine)
    return deduped.read()


def repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mismatched accounts and return the target with the action applied to each row."""
    source, target_df = read_accounts(spark, data_dir)
    target = target_holding(target_df, "accounts")
    actions = sync.repair(source, target, KEY)
    return target.read().join(actions, KEY, "left").fillna({"action": "kept"})


def load_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts updated after the target's high-water mark and return the target."""
    source, target_df = read_accounts(spark, data_dir)
    target = target_holding(target_df, "accounts")
    sync.upsert_newer_rows(source, target, KEY, "updated_at")
    return target.read()


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts snapshot, apply the subsequent CDC events, and return the target."""
    source, change_log = read_tables(
        spark, data_dir, "source_accounts", "account_changes"
    )
    target = target_holding(changes.to_initial_snapshot(source), "accounts")
    sync.apply_changes(change_log, target, KEY)
    return target.read()


def check_change_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC events that conflict with the snapshot, indicating a gap or overlap between them."""
    source, change_log = read_tables(
        spark, data_dir, "source_accounts", "account_changes"
    )
    return changes.find_change_conflicts(change_log, source, KEY)
