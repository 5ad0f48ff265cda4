"""Input schemas, table readers and per-run output locations for the built-in jobs."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.catalog import COLUMNS_SCHEMA, TABLES_SCHEMA, CatalogFrames
from tableferry.operators.conform import DeclaredColumn, plan_columns
from tableferry.sources.catalogs import FolderCatalog
from tableferry.sources.database import Database
from tableferry.sources.folder_target import FolderDestination
from tableferry.sources.stages import FileStage
from tableferry.sources.target import Destination, Target
from tableferry.storage import new_work_folder

# Source schema of the postings table. The export stores every column as a string.
POSTING_COLUMNS = (
    DeclaredColumn("posting_id", "decimal(38,10)"),
    DeclaredColumn("account_id", "decimal(38,10)"),
    DeclaredColumn("terminal_id", "char(6)"),
    DeclaredColumn("units", "int"),
    DeclaredColumn("amount", "decimal(12,2)"),
    DeclaredColumn("paid_amount", "decimal(12,2)"),
    DeclaredColumn("fx_rate", "float"),
    DeclaredColumn("posted_at", "timestamp"),
    DeclaredColumn("value_date", "date"),
    DeclaredColumn("voided_at", "timestamp"),
    DeclaredColumn("reversed", "boolean"),
    DeclaredColumn("external_ref", "varchar(64)"),
    DeclaredColumn("memo", "string"),
)
POSTING_PLANS = plan_columns(POSTING_COLUMNS)

_ACCOUNT = (
    "account_id bigint, parent_id bigint, region_id string, holder string, balance decimal(14,2), "
    "paid_amount decimal(12,2), active boolean, opened date, updated_at timestamp_ntz, notes string"
)
# Schemas of the inputs whose columns the jobs rely on. Other tables use their inferred schema.
SCHEMAS = {
    "staged_records": (
        "record_id bigint, location string, file_name string, landed_at timestamp_ntz, "
        "record_text string"
    ),
    "catalog_tables": TABLES_SCHEMA,
    "catalog_columns": COLUMNS_SCHEMA,
    "table_links": "child_table string, parent_table string",
    "export_tasks": (
        "task_id bigint, started_at timestamp_ntz, worker_class string, lob_mode string, "
        "estimated_rows bigint, avg_row_bytes int, table_mappings string"
    ),
    "task_polls": (
        "poll_id bigint, task_id bigint, polled_at timestamp_ntz, status string, "
        "progress_percent int"
    ),
    "source_accounts": _ACCOUNT,
    "target_accounts": _ACCOUNT,
    "account_changes": (
        "change_seq bigint, op string, committed_at timestamp_ntz, landed_at timestamp_ntz, "
        + _ACCOUNT
    ),
    "staged_postings": (
        "record_id bigint, landed_at timestamp_ntz, op string, "
        + ", ".join(f"{column.name} string" for column in POSTING_COLUMNS)
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_catalog(spark: SparkSession, data_dir: str) -> CatalogFrames:
    return CatalogFrames(
        *read_tables(spark, data_dir, "catalog_tables", "catalog_columns")
    )


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CatalogFrames]:
    """Read the staged records of all tables and the catalog that describes them."""
    return read_table(spark, data_dir, "staged_records"), read_catalog(spark, data_dir)


def write_staged(staged: DataFrame, catalog: CatalogFrames, data_dir: str) -> None:
    """Write the three tables that ``read_staged`` reads. They must not already exist."""
    staged.write.parquet(f"{data_dir}/staged_records.parquet")
    catalog.tables.write.parquet(f"{data_dir}/catalog_tables.parquet")
    catalog.columns.write.parquet(f"{data_dir}/catalog_columns.parquet")


def read_accounts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the source accounts and the previously loaded target accounts."""
    return read_tables(spark, data_dir, "source_accounts", "target_accounts")


def new_stage(spark: SparkSession) -> tuple[FileStage, str]:
    """Return a new stage with an empty catalog, and the directory path for its export files."""
    folder = new_work_folder(spark, "stage")
    return (
        FileStage(spark, FolderCatalog(spark, f"{folder}/catalog")),
        f"{folder}/files",
    )


def new_destination(spark: SparkSession) -> Destination:
    """Return the configured database with a unique table prefix, or else a new folder."""
    if database := Database.from_settings(spark):
        return replace(database, table_prefix=f"run_{uuid.uuid4().hex[:8]}_")
    return FolderDestination(spark, new_work_folder(spark, "targets"))


def new_target(spark: SparkSession, name: str) -> Target:
    """Return a target whose table does not exist yet."""
    return new_destination(spark).table(name)


def target_holding(df: DataFrame, name: str) -> Target:
    """Create a target seeded with a copy of ``df``, so that a job never modifies its input."""
    target = new_target(df.sparkSession, name)
    target.create(df.schema)
    target.append_in_bulk(df)
    return target
