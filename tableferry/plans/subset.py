"""Migrate a database subset for a pilot or phased migration, preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tableferry.errors import VerificationFailed
from tableferry.functions.names import named
from tableferry.operators.dependencies import with_ancestors
from tableferry.operators.joins import lookup
from tableferry.plans.load import load
from tableferry.plans.related import KeyedTable, group_into_load_waves
from tableferry.session import run_concurrently
from tableferry.sources.target import Destination, Target
from tableferry.storage import MaterializedFrame, pin


def migrate_subset(
    tables: Sequence[KeyedTable],
    sources: Mapping[str, DataFrame],
    root_filter: Column,
    parent_column: str,
    destination: Destination,
) -> dict[str, Target]:
    """Load the selected root table rows and their dependent rows, and return the new targets.

    ``tables`` must form a tree: the root has no references and every other table has exactly one.
    The root target receives the rows matching ``root_filter`` and their ancestors via
    ``parent_column``. Other targets receive rows that directly or transitively reference a selected
    row; dependents of rows included only as ancestors are excluded. The targets are read back to
    verify that every foreign key that resolves in the source also resolves in the targets.
    """
    (root, *_), *waves = group_into_load_waves(tables)
    if any(len(table.references) != 1 for table in tables if table is not root):
        raise ValueError("every table but the root needs exactly one reference")
    targets = {table.name: destination.table(table.name) for table in tables}
    for target in targets.values():
        target.require_absent()

    root_df = sources[root.name]
    tables_by_name = {table.name: table for table in tables}
    selected_keys = {root.name: pin(_values(root_df.filter(root_filter), root.key))}
    keys_with_ancestors = with_ancestors(
        root_df, root.key, parent_column, selected_keys[root.name]
    )
    load(_semi_join_values(root_df, root.key, keys_with_ancestors), targets[root.name])
    _verify_reference(targets[root.name], parent_column, root, targets, sources)

    def migrate(table: KeyedTable) -> None:
        ((foreign_key, parent),), target = table.references.items(), targets[table.name]
        load(
            _semi_join_values(sources[table.name], foreign_key, selected_keys[parent]),
            target,
        )
        _verify_reference(target, foreign_key, tables_by_name[parent], targets, sources)
        if any(table.name in other.references.values() for other in tables):
            selected_keys[table.name] = pin(_values(target.read(), table.key))

    for wave in waves:
        list(
            run_concurrently(
                root_df.sparkSession, migrate, wave, destination.tables_at_once
            )
        )
    return targets


def _values(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(named(column).alias("node")).dropna().distinct()


def _semi_join_values(
    rows: DataFrame, join_key: str, values: MaterializedFrame
) -> DataFrame:
    return lookup(rows, values.renamed(node=join_key), join_key, "semi")


def _verify_reference(
    child: Target,
    foreign_key: str,
    parent: KeyedTable,
    targets: Mapping[str, Target],
    sources: Mapping[str, DataFrame],
) -> None:
    parent_keys_df = _values(targets[parent.name].read(), parent.key)
    orphan_keys = pin(
        _values(child.read(), foreign_key).join(parent_keys_df, "node", "anti")
    )
    if (
        orphan_keys.rows
        and not _semi_join_values(
            sources[parent.name], parent.key, orphan_keys
        ).isEmpty()
    ):
        raise VerificationFailed(
            f"{child.name}.{foreign_key} refers to rows that were left behind"
        )
