"""Jobs that profile and validate staged data before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import audits, key_ranges, keys, profiling, readiness, shifts
from tableferry.operators.foreign_keys import KeyCandidates
from tableferry.queries.inputs import (
    POSTING_PLANS,
    read_staged,
    read_table,
    read_tables,
)

KEY_RANGES = 16


def audit_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per staged column that the default rules would null, truncate or round."""
    return audits.count_conversion_losses(*read_staged(spark, data_dir))


def check_target_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with strings that would exceed the target width and abort a load partway."""
    return audits.find_overflowing_columns(*read_staged(spark, data_dir))


def find_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with values that cast successfully but would be rejected by the database."""
    return readiness.detect_rejected_values(*read_staged(spark, data_dir))


def find_truncation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct strings in the postings that would collide after default truncation."""
    text_columns = [plan.name for plan in POSTING_PLANS if plan.stays_text]
    postings = read_table(spark, data_dir, "staged_postings")
    return audits.truncation_collisions(postings, text_columns)


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column: null count, distinct count, lengths and most frequent value."""
    return profiling.profile_columns(*read_staged(spark, data_dir))


def estimate_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap approximate distinct count per staged column to identify candidate keys."""
    return profiling.estimate_cardinality(*read_staged(spark, data_dir))


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lossless type for each column that would be loaded as a string."""
    return profiling.suggest_types(*read_staged(spark, data_dir))


def detect_shifted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged records whose fields appear to have shifted into adjacent columns."""
    return shifts.detect_shifted_records(*read_staged(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``posting_id`` values that would violate a primary key constraint on the postings."""
    return keys.find_primary_key_violations(
        read_table(spark, data_dir, "staged_postings"), "posting_id"
    )


def find_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that reference a nonexistent account."""
    postings, accounts = read_tables(
        spark, data_dir, "staged_postings", "source_accounts"
    )
    return keys.orphan_rows(postings, "account_id", accounts, "account_id")


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys: ID columns with at least 90% of their values in another."""
    candidates = KeyCandidates.staged(*read_staged(spark, data_dir))
    accounts = read_table(spark, data_dir, "source_accounts")
    return candidates.plus("source_accounts", accounts, "account_id").inclusions()


def find_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed account keys with enough postings to overload one writer or key range."""
    return keys.detect_hot_keys(
        read_table(spark, data_dir, "staged_postings"), "account_id"
    )


def estimate_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ID boundaries that split the accounts into ranges of roughly equal size."""
    accounts = read_table(spark, data_dir, "source_accounts")
    return key_ranges.describe_splits(accounts, "account_id", KEY_RANGES)
