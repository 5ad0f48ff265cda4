"""Streaming loads into target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.changes import net_changes
from tableferry.operators.conform import DEFAULT_RULES, LoadRules
from tableferry.plans.sync import get_source_columns
from tableferry.sources.catalogs import CatalogEntry
from tableferry.sources.record_stage import bind_entry, get_table_records
from tableferry.sources.target import Target
from tableferry.streaming.runner import append_to, merge_into


def load_records(
    staged_df: DataFrame,
    entry: CatalogEntry,
    target: Target,
    rules: LoadRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append one table's records from a staging stream, writing each batch exactly once.

    The stream is stateless, and the target contains only the table's own columns.
    """
    return append_to(
        bind_entry(entry, get_table_records(staged_df, entry)).typed(rules), target
    )


def merge_change_stream(
    change_log: DataFrame, target: Target, key: str
) -> DataStreamWriter:
    """Merge an unordered CDC stream into a target loaded with ``to_initial_snapshot``.

    Spark's state store holds the latest change for every changed key, including deletes, so a late
    change can neither overwrite a newer row nor restore a deleted one. The target is never read,
    so the cost of a micro-batch depends only on its own changes. There is no watermark because
    late changes must never be dropped; use the RocksDB state store if many keys change.
    """
    return merge_into(
        net_changes(change_log, key, get_source_columns(target)), target, [key]
    )
