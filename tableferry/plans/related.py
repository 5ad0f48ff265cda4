"""Migrate related tables while enforcing primary key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import VerificationFailed, verify_row_count
from tableferry.functions.fields import DELETE_FLAG, has_flag
from tableferry.functions.names import named
from tableferry.operators.catalog import CatalogFrames
from tableferry.operators.cells import bind_records
from tableferry.operators.conform import plan_columns
from tableferry.operators.joins import lookup
from tableferry.plans.load import LOADED, load
from tableferry.session import run_concurrently
from tableferry.sources.catalogs import CatalogEntry
from tableferry.sources.record_stage import find_entry, get_table_records
from tableferry.sources.target import Destination, Target
from tableferry.storage import MaterializedFrame, pin, materialize


@dataclass(frozen=True)
class KeyedTable:
    """A table with a primary ``key`` and ``references`` mapping foreign keys to parent tables."""

    name: str
    key: str
    references: Mapping[str, str] = field(default_factory=dict)


def group_into_load_waves(tables: Sequence[KeyedTable]) -> list[list[KeyedTable]]:
    """Topologically sort tables into waves; tables in the same wave can load concurrently.

    Raises an error for a dependency cycle or an unlisted parent table.
    """
    tables_by_name = {table.name: table for table in tables}
    waves = []
    sorter = TopologicalSorter(
        {table.name: table.references.values() for table in tables}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        if unlisted := [name for name in ready if name not in tables_by_name]:
            raise ValueError(
                f"references lead to tables that are not listed: {unlisted}"
            )
        waves.append([tables_by_name[name] for name in ready])
        sorter.done(*ready)
    return waves


def migrate_related(
    tables: Sequence[KeyedTable],
    sources: Mapping[str, DataFrame],
    staged_df: DataFrame,
    catalog: CatalogFrames,
    destination: Destination,
) -> DataFrame:
    """Load ``tables`` into new targets, parents first, and return each staged record's verdict.

    Tables in ``sources`` are loaded unchanged. The rest are resolved in the catalog, and their
    rejected records are written to ``<table>_quarantine`` with the first matching reason:
    ``no_key``; ``superseded`` by a later record with the same key; ``deleted``, if flagged as a
    delete; ``orphan``, if a foreign key fails conversion or is missing from the parent's target.
    Keys are compared after type conversion and verified by reading the targets back.
    """
    spark = staged_df.sparkSession
    waves = group_into_load_waves(tables)
    entries = {
        table.name: find_entry(catalog, table.name)
        for table in tables
        if table.name not in sources
    }
    if not entries:
        raise ValueError("at least one of the tables must be a staged one")
    quarantines = {name: destination.table(f"{name}_quarantine") for name in entries}
    targets = {table.name: destination.table(table.name) for table in tables}
    for target in [*targets.values(), *quarantines.values()]:
        target.require_absent()

    keys_by_table, verdict_dfs = {}, []

    def migrate(table: KeyedTable) -> tuple[str, MaterializedFrame]:
        target = targets[table.name]
        if entry := entries.get(table.name):
            records_df = get_table_records(staged_df, entry)
            classified_df = materialize(
                _classify_records(records_df, entry, table, keys_by_table)
            )
            is_valid = F.col("verdict") == LOADED
            target_report = load(classified_df.filter(is_valid).select("row.*"), target)
            quarantine_report = load(
                classified_df.filter(~is_valid).drop("row"), quarantines[table.name]
            )
            stored_rows = target_report.target_rows + quarantine_report.target_rows
            verify_row_count(
                f"target and quarantine of {table.name}",
                records_df.count(),
                stored_rows,
            )
            table_name_col = F.lit(table.name).alias("table_name")
            verdict_dfs.append(
                classified_df.select(
                    table_name_col, "record_id", "key_value", "verdict"
                )
            )
        else:
            load(sources[table.name], target)
        return table.name, _get_verified_keys(target, table, keys_by_table)

    for wave in waves:
        keys_by_table.update(
            run_concurrently(spark, migrate, wave, destination.tables_at_once)
        )
    return reduce(DataFrame.union, verdict_dfs)


def _classify_records(
    records_df: DataFrame,
    entry: CatalogEntry,
    table: KeyedTable,
    keys_by_table: Mapping[str, MaterializedFrame],
) -> DataFrame:
    """Classify each record, keeping its typed ``row`` if valid and its ``record_text`` if not."""
    plans = {plan.name: plan for plan in plan_columns(entry.columns)}
    source_metadata = F.struct(
        "landed_at", "record_id", "file_name", "record_text"
    ).alias("_origin")
    arrival_order = F.struct("_origin.landed_at", "_origin.record_id")
    parsed_df = bind_records(records_df, entry.column_names, source_metadata)
    parsed_df = parsed_df.withColumn("_key", plans[table.key].converted())
    duplicate_keys_df = (
        parsed_df.groupBy("_key")
        .agg(F.max(arrival_order).alias("_latest"), F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
        .drop("versions")
    )
    parsed_df = lookup(parsed_df, duplicate_keys_df, "_key", "left")
    is_orphan = F.lit(False)
    for index, (column, parent) in enumerate(table.references.items()):
        join_key = f"_reference_{index}"
        match_col = f"_parent_{index}"
        parent_keys = keys_by_table[parent].renamed(key=join_key, copies=match_col)
        parsed_df = lookup(
            parsed_df.withColumn(join_key, plans[column].converted()),
            parent_keys,
            join_key,
            "left",
        )
        is_orphan |= F.isnotnull(named(column)) & F.isnull(match_col)

    verdict = (
        F.when(F.isnull("_key"), "no_key")
        .when(arrival_order < F.col("_latest"), "superseded")
        .when(has_flag(F.col("_origin.record_text"), DELETE_FLAG), "deleted")
        .when(is_orphan, "orphan")
        .otherwise(LOADED)
    )
    is_valid = F.col("_verdict") == LOADED
    return parsed_df.withColumn("_verdict", verdict).select(
        "_origin.record_id",
        "_origin.file_name",
        F.col("_key").alias("key_value"),
        F.col("_verdict").alias("verdict"),
        F.when(~is_valid, F.col("_origin.record_text")).alias("record_text"),
        F.when(is_valid, F.struct(*(plan.loaded() for plan in plans.values()))).alias(
            "row"
        ),
    )


def _get_verified_keys(
    target: Target, table: KeyedTable, keys_by_table: Mapping[str, MaterializedFrame]
) -> MaterializedFrame:
    """Verify the target's primary and foreign key constraints, then return its primary keys."""
    target_df = target.read()

    def alias_as_key(column: str) -> Column:
        return named(column).alias("key")

    primary_keys = target_df.groupBy(alias_as_key(table.key)).agg(
        F.count("*").alias("copies")
    )
    primary_keys = pin(
        primary_keys, faults=F.count_if(F.isnull("key") | (F.col("copies") > 1))
    )
    if primary_keys.metrics["faults"]:
        raise VerificationFailed(
            f"{table.name}.{table.key} has null or repeated values"
        )
    for column, parent in table.references.items():
        foreign_keys_df = target_df.select(alias_as_key(column)).dropna()
        if not lookup(foreign_keys_df, keys_by_table[parent], "key", "anti").isEmpty():
            raise VerificationFailed(
                f"{table.name}.{column} has values that {parent} lacks"
            )
    return primary_keys
