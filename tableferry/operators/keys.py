"""Validate raw string key columns by their values after casting to integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.casts import to_integer
from tableferry.functions.names import named
from tableferry.operators.joins import lookup

# Minimum fraction of rows for a key to be reported as hot.
HOT_KEY_THRESHOLD = 0.005


def find_primary_key_violations(
    raw_df: DataFrame, key: str, row_id: str = "record_id"
) -> DataFrame:
    """Return duplicate keys, plus one null-key row covering all null or unparseable keys.

    ``spellings`` counts the distinct raw strings per key. An empty result means no violations.
    """
    raw_key = named(key)
    return (
        raw_df.select(
            to_integer(raw_key).alias(key), raw_key.alias("spelling"), named(row_id)
        )
        .groupBy(named(key))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("spelling").alias("spellings"),
            F.min(named(row_id)).alias("first_record_id"),
            F.max(named(row_id)).alias("last_record_id"),
        )
        .filter((F.col("records") > 1) | F.isnull(named(key)))
    )


def orphan_rows(
    raw_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    row_id: str = "record_id",
) -> DataFrame:
    """Return rows whose non-null foreign key is ``unreadable`` or has no parent (``unknown``)."""
    child_keys_df = raw_df.filter(F.isnotnull(named(foreign_key))).select(
        named(row_id),
        named(foreign_key).alias("raw_text"),
        to_integer(named(foreign_key)).alias(foreign_key),
    )
    parent_keys_df = parent_df.filter(F.isnotnull(named(parent_key))).select(
        named(parent_key).alias(foreign_key)
    )
    reason = F.when(F.isnull(named(foreign_key)), "unreadable").otherwise("unknown")
    return lookup(child_keys_df, parent_keys_df, foreign_key, "anti").withColumn(
        "reason", reason
    )


def detect_hot_keys(
    raw_df: DataFrame, key: str, share: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return keys that account for at least ``share`` of the rows with a parseable key.

    The counts are exact: partial aggregation collapses the hot keys before the shuffle, and the
    total reuses the same shuffle.
    """
    counts_df = raw_df.groupBy(to_integer(named(key)).alias(key)).agg(
        F.count("*").alias("rows")
    )
    valid_row_count = F.when(F.isnotnull(named(key)), F.col("rows"))
    total_rows = counts_df.select(F.sum(valid_row_count)).scalar()
    return counts_df.select(
        named(key),
        valid_row_count.alias("estimated_rows"),
        total_rows.alias("total_rows"),
    ).filter(F.try_divide("estimated_rows", "total_rows") >= share)
