"""Jobs that migrate source or staged tables into new target tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.cells import bind_records
from tableferry.operators.conform import (
    DEFAULT_RULES,
    LOSSLESS_RULES,
    LoadRules,
    conform,
    plan_columns,
)
from tableferry.plans import fleet, guarded, migrate, workflow
from tableferry.plans.related import KeyedTable, migrate_related
from tableferry.plans.subset import migrate_subset
from tableferry.queries.inputs import (
    POSTING_PLANS,
    new_destination,
    new_stage,
    new_target,
    read_staged,
    read_table,
    read_tables,
)
from tableferry.sources.database import SETTINGS_PREFIX, Database
from tableferry.sources.exports import CollectedExports
from tableferry.sources.record_stage import RecordStage, find_entry, get_table_records
from tableferry.sources.target import Destination
from tableferry.storage import is_local_mode, materialize

# Ordered largest first, so small tables use idle capacity while the large ones run.
SOURCE_SCHEMA = (
    "lineitem",
    "documents",
    "orders",
    "events",
    "part",
    "customer",
    "supplier",
    "nation",
    "region",
)
# Primary and foreign keys of the billing tables.
ACCOUNTS = KeyedTable("source_accounts", "account_id")
STAGED_DEPENDENTS = (
    KeyedTable("invoices", "invoice_id", {"account_id": ACCOUNTS.name}),
    KeyedTable("tickets", "ticket_id", {"account_id": ACCOUNTS.name}),
    KeyedTable("payments", "payment_id", {"invoice_id": "invoices"}),
)
PILOT_REGION = "WB"

log = logging.getLogger(__name__)


def migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the staged invoices with the default rules and return the target table."""
    return _migrate_staged(spark, data_dir, "invoices", DEFAULT_RULES)


def migrate_table_as_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate staged tickets with explicit ID columns and declared lengths; return the target."""
    rules = LoadRules(id_columns=("ticket_id", "account_id"), max_chars="declared")
    return _migrate_staged(spark, data_dir, "tickets", rules)


def export_and_migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the accounts via CSV with the default rules and return the target table."""
    return _export_and_migrate(spark, data_dir, "source_accounts", DEFAULT_RULES)


def migrate_rich_types_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the devices losslessly via CSV and return the target table."""
    return _export_and_migrate(spark, data_dir, "source_devices", LOSSLESS_RULES)


def migrate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid invoices, quarantine the rest, and return each record's load status."""
    staged, catalog = read_staged(spark, data_dir)
    entry = find_entry(catalog, "invoices")
    destination = new_destination(spark)
    return guarded.load_with_quarantine(
        get_table_records(staged, entry),
        plan_columns(entry.columns),
        destination.table("invoices"),
        destination.table("invoices_quarantine"),
    )


def migrate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate every staged table and report whether it was loaded or rejected."""
    return fleet.migrate_all_tables(
        *read_staged(spark, data_dir), new_destination(spark)
    )


def run_migration_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table for each completed export task and report every task's outcome."""
    tasks, polls = read_tables(spark, data_dir, "export_tasks", "task_polls")
    staged, catalog = read_staged(spark, data_dir)
    exports = CollectedExports(staged)
    return workflow.run_workflow(tasks, polls, exports, catalog, new_destination(spark))


def migrate_related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the billing tables, preserving referential integrity, and return load statuses."""
    sources = {ACCOUNTS.name: read_table(spark, data_dir, ACCOUNTS.name)}
    tables = [ACCOUNTS, *STAGED_DEPENDENTS]
    destination = new_destination(spark)
    return migrate_related(tables, sources, *read_staged(spark, data_dir), destination)


def migrate_account_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the pilot region's accounts along with their ancestors and dependent rows.

    Return the table name, ID and role of each migrated row.
    """
    account_fk = {"account_id": ACCOUNTS.name}
    devices = KeyedTable("source_devices", "device_id", account_fk)
    postings = KeyedTable("staged_postings", "record_id", account_fk)
    tables = [ACCOUNTS, devices, postings, *STAGED_DEPENDENTS]
    sources = {
        table.name: read_table(spark, data_dir, table.name) for table in tables[:3]
    }
    sources[postings.name] = conform(
        sources[postings.name], POSTING_PLANS, keep=["record_id"]
    )
    staged, catalog = read_staged(spark, data_dir)
    for entry in (find_entry(catalog, table.name) for table in STAGED_DEPENDENTS):
        raw_df = bind_records(
            get_table_records(staged, entry), entry.column_names, F.col("record_id")
        )
        sources[entry.name] = conform(
            raw_df, plan_columns(entry.columns), keep=["record_id"]
        )

    in_pilot_region = F.col("region_id") == PILOT_REGION
    targets = migrate_subset(
        tables, sources, in_pilot_region, "parent_id", new_destination(spark)
    )
    roles = {ACCOUNTS.name: F.when(in_pilot_region, "chosen").otherwise("ancestor")}

    def select_migrated_rows(table: KeyedTable) -> DataFrame:
        id_column = "record_id" if table in STAGED_DEPENDENTS else table.key
        role = roles.get(table.name, F.lit("dependent"))
        return targets[table.name].read().select(F.lit(table.name), id_column, role)

    return reduce(DataFrame.union, map(select_migrated_rows, tables)).toDF(
        "table_name", "row_id", "role"
    )


def migrate_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and migrate an entire schema and report the altered row count per table."""
    sources = {name: read_table(spark, data_dir, name) for name in SOURCE_SCHEMA}
    return fleet.migrate_schema(
        spark, sources, *new_stage(spark), new_destination(spark)
    )


def load_remote_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the attachments (binary, array and JSON columns) over JDBC and return the target.

    The session's ``spark.tableferry.target.*`` settings configure the database. Without them this
    is a dry run that writes to an embedded database in local mode, or a work folder on a cluster.
    """
    stage = RecordStage(*read_staged(spark, data_dir))

    def migrate_to(destination: Destination) -> DataFrame:
        target = destination.table("attachments")
        migrate.migrate_table(target.name, stage, target)
        return target.read()

    if database := Database.from_settings(spark):
        return migrate_to(database)
    log.warning("%s.url is not set, so this load is only a rehearsal", SETTINGS_PREFIX)
    if not is_local_mode(spark):
        return migrate_to(new_destination(spark))
    with Database.embedded(spark) as database:
        return materialize(migrate_to(database))


def _migrate_staged(
    spark: SparkSession, data_dir: str, name: str, rules: LoadRules
) -> DataFrame:
    target = new_target(spark, name)
    migrate.migrate_table(
        name, RecordStage(*read_staged(spark, data_dir)), target, rules
    )
    return target.read()


def _export_and_migrate(
    spark: SparkSession, data_dir: str, name: str, rules: LoadRules
) -> DataFrame:
    target = new_target(spark, name)
    migrate.export_and_migrate(
        read_table(spark, data_dir, name), *new_stage(spark), target, rules
    )
    return target.read()
