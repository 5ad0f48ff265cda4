"""Jobs that derive target schemas and load order from the catalog and its foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import catalog, dependencies, readiness
from tableferry.queries.inputs import read_catalog, read_table, read_tables


def flag_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each table name is safe to use in a SQL statement."""
    tables = read_table(spark, data_dir, "catalog_tables")
    return catalog.flag_table_names(tables.select("table_name"))


def resolve_target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each table's name in the target database and count the tables that share it."""
    return readiness.derive_target_names(read_table(spark, data_dir, "catalog_tables"))


def map_catalog_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each business column to its load type and target type."""
    return catalog.map_catalog(read_table(spark, data_dir, "catalog_columns")).drop(
        "declared_type"
    )


def generate_target_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's CREATE TABLE statement, or the reason it cannot be generated."""
    return catalog.build_target_ddl(read_catalog(spark, data_dir))


def audit_identifier_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose target type is unintentionally changed by the identifier rule."""
    return catalog.find_accidental_identifiers(
        read_table(spark, data_dir, "catalog_columns")
    )


def order_tables_by_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign load waves in topological order, so each table follows the tables it references."""
    return dependencies.load_waves(
        *read_tables(spark, data_dir, "catalog_tables", "table_links")
    )


def group_tables_for_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that are connected by foreign keys and must cut over together."""
    tables, foreign_keys = read_tables(spark, data_dir, "catalog_tables", "table_links")
    return dependencies.cutover_groups(tables, foreign_keys)


def order_rows_parent_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's depth from its root account so parents can be committed first."""
    accounts = read_table(spark, data_dir, "source_accounts")
    return dependencies.parent_first_layers(accounts, "account_id", "parent_id")
