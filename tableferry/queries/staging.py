"""Jobs that write, read and validate staged CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import cells, staged_files
from tableferry.operators.conform import LoadRules
from tableferry.plans import restage
from tableferry.queries.inputs import new_stage, read_staged, read_table, read_tables
from tableferry.storage import new_work_folder

SAMPLE_SIZE = 100


def export_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and register the accounts, then read the raw CSV fields back by table name."""
    stage, location = new_stage(spark)
    stage.export_table(
        read_table(spark, data_dir, "source_accounts"), "accounts", location
    )
    return stage.read_fields("accounts")


def stage_multiline_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip web pages containing quotes and newlines through CSV without truncation."""
    stage, location = new_stage(spark)
    stage.export_table(read_table(spark, data_dir, "pages"), "pages", location)
    return stage.read_table("pages").typed(LoadRules(max_chars=None))


def scan_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all staged files as CSV and read each record back as an array of string fields."""
    staged = read_table(spark, data_dir, "staged_records")
    return restage.write_and_scan_csv(staged, new_work_folder(spark, "stage"))


def restage_even_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each export folder as evenly sized files and return statistics for the new files."""
    staged = read_table(spark, data_dir, "staged_records")
    return restage.restage_evenly(staged, new_work_folder(spark, "stage")).drop(
        "folder"
    )


def bind_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged fields to catalog columns by position and return one row per cell."""
    staged, catalog = read_staged(spark, data_dir)
    cells_df = cells.bind_cells(staged, cells.get_staged_columns(staged, catalog))
    return cells_df.select("table_name", "record_id", "ordinal", "column_name", "value")


def count_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, records and required write transactions for each catalog entry."""
    staged, tables = read_tables(spark, data_dir, "staged_records", "catalog_tables")
    return staged_files.count_staged_rows(staged, tables)


def validate_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank lines, field count mismatches and non-insert operation flags per export file."""
    return staged_files.validate_files(*read_staged(spark, data_dir))


def find_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate export files that were redelivered under a different name."""
    return staged_files.find_repeated_files(
        read_table(spark, data_dir, "staged_records")
    )


def sample_records_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a uniform, deterministic sample of each export folder for dry runs or manual review."""
    return staged_files.sample_records(
        read_table(spark, data_dir, "staged_records"), SAMPLE_SIZE
    )
