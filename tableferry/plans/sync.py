"""Synchronize a loaded target with its source by writing only the rows that differ."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import VerificationFailed, verify_row_count
from tableferry.functions.names import named
from tableferry.operators.changes import LAST_SEQ, REMOVED, net_changes
from tableferry.operators.joins import lookup
from tableferry.operators.reconcile import (
    compare_contents,
    get_latest_per_key,
    plan_repairs,
    diff_rows,
)
from tableferry.plans.load import load
from tableferry.sources.target import Target
from tableferry.storage import pin

log = logging.getLogger(__name__)


def upsert_newer_rows(
    source: DataFrame,
    target: Target,
    key: str,
    watermark_column: str,
    since: str | None = None,
) -> None:
    """Upsert the source rows that changed after the target's high watermark.

    The watermark is a literal in the source filter, so predicate pushdown can skip older data.
    It is logged: if a database merge fails partway, pass it as ``since`` to the next run.
    """
    changed_at = named(watermark_column)
    watermark = since or target.read().agg(F.max(changed_at).cast("string")).first()[0]
    log.info("%s: merging rows changed after %s", target.name, watermark)
    if watermark is not None:
        source = source.filter(
            changed_at > F.lit(watermark).cast(source.schema[watermark_column].dataType)
        )
    target.merge(source, [key])


def apply_changes(change_log: DataFrame, target: Target, key: str) -> None:
    """Merge the latest change per key into a target loaded with ``to_initial_snapshot``."""
    target.merge(net_changes(change_log, key, get_source_columns(target)), [key])


def get_source_columns(target: Target) -> list[str]:
    """Return the names of the target columns that come from the source."""
    return [name for name in target.schema().fieldNames() if name != LAST_SEQ]


def repair(source: DataFrame, target: Target, key: str) -> DataFrame:
    """Repair only the mismatched keys, then verify that the target matches the source.

    Returns those keys with their ``action``: ``inserted``, ``replaced`` or ``deleted``.
    """
    actions = pin(plan_repairs(source, target.read(), key))
    if actions.rows:
        upserts = lookup(source, actions, key, "semi").withColumn(REMOVED, F.lit(False))
        keys_to_delete = actions.frame.filter(F.col("action") == "deleted")
        deletions = keys_to_delete.select(named(key), F.lit(True).alias(REMOVED))
        target.merge(upserts.unionByName(deletions, allowMissingColumns=True), [key])
        if not compare_contents(source, target.read()).first().matches:
            raise VerificationFailed(f"{target.name} still differs from its source")
    return actions.frame


def deduplicate(
    df: DataFrame, key: str, version_column: str, target: Target, quarantine: Target
) -> None:
    """Write the latest row per key to a new target, with its duplicate count in ``removed``.

    All other rows, including those with a null key, are quarantined as distinct rows with a
    ``copies`` count. Only keys with duplicates are reshuffled to build the quarantine.
    """
    target.require_absent()
    quarantine.require_absent()
    load_report = load(get_latest_per_key(df, key, version_column), target)
    latest_rows = target.read().filter(F.col("removed") > 0).drop("removed")
    duplicate_key_rows = lookup(df, latest_rows.select(named(key)), key, "semi")
    rejected_rows = diff_rows(
        duplicate_key_rows.union(df.filter(named(key).isNull())), latest_rows
    )
    copies = (F.col("source_count") - F.col("target_count")).alias("copies")
    load(rejected_rows.select(*map(named, df.columns), copies), quarantine)
    quarantined_count = quarantine.read().agg(F.sum("copies")).first()[0] or 0
    verify_row_count(
        "cleaned target and quarantine",
        df.count(),
        load_report.target_rows + quarantined_count,
    )
