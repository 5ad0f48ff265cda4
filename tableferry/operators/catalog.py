"""Catalog-wide name validation, type mapping and CREATE TABLE generation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.fields import FLAG_COLUMN
from tableferry.functions.names import is_valid_table_name
from tableferry.functions.planning import with_pushdown_barrier
from tableferry.functions.type_rules import (
    IDENTIFIER_SUBSTRING,
    is_identifier,
    with_mapped_types,
)
from tableferry.operators.joins import lookup

# The schema of the target database in which tables are created.
TARGET_SCHEMA = "public"
TABLES_SCHEMA = "table_name string, source_schema string, location string"
COLUMNS_SCHEMA = (
    "table_name string, ordinal int, column_name string, declared_type string"
)


@dataclass(frozen=True)
class CatalogFrames:
    """Catalog DataFrames: uniquely named tables (``TABLES_SCHEMA``) and columns (``COLUMNS_SCHEMA``)."""

    tables: DataFrame
    columns: DataFrame

    def staged_in(self, staged_df: DataFrame) -> CatalogFrames:
        """Filter the catalog to tables whose location has staged records, and their columns.

        A catalog may list far more tables than are staged at a time. Filtering it first, with a
        single-column scan, usually makes it small enough to broadcast.
        """
        tables_df = lookup(
            self.tables, staged_df.select("location").distinct(), "location", "semi"
        )
        return CatalogFrames(
            tables_df, self.columns.join(tables_df, "table_name", "semi")
        )


def flag_table_names(tables_df: DataFrame, name_col: str = "table_name") -> DataFrame:
    """Add ``is_valid``, indicating whether the table name is safe to use in a SQL statement."""
    return tables_df.withColumn("is_valid", is_valid_table_name(F.col(name_col)))


def business_columns(columns_df: DataFrame) -> DataFrame:
    """Exclude the flag column at ordinal 0. Later columns with the same name are kept."""
    return columns_df.filter(
        (F.col("ordinal") != 0) | (F.lower("column_name") != FLAG_COLUMN)
    )


def map_catalog(columns_df: DataFrame) -> DataFrame:
    """Map each business column to a ``load_type`` and ``target_type``, both null if unsupported."""
    return with_mapped_types(
        business_columns(columns_df), is_identifier(F.col("column_name"))
    )


def find_accidental_identifiers(columns_df: DataFrame) -> DataFrame:
    """Find columns such as ``paid_amount`` whose type changes only because a word contains ``id``.

    ``plain_type`` is the target type they would get otherwise.
    """
    name = F.col("column_name")
    has_id_token = F.array_contains(F.split(F.lower(name), "_"), IDENTIFIER_SUBSTRING)
    types = with_pushdown_barrier(
        target_type=F.col("target_type"), plain_type=F.col("plain_type")
    )
    return (
        business_columns(columns_df)
        .filter(is_identifier(name) & ~has_id_token)
        .transform(with_mapped_types, identifier=F.lit(False))
        .withColumnRenamed("target_type", "plain_type")
        .transform(with_mapped_types, identifier=F.lit(True))
        .select("table_name", "ordinal", "column_name", "declared_type", types)
        .filter(~F.equal_null("target_type", "plain_type"))
    )


def build_layouts(catalog: CatalogFrames, typed: bool = False) -> DataFrame:
    """Return one row per table with ``table_name``, ``location`` and ordered business ``columns``.

    A column's array position determines its field position in a record, even if the ordinals have
    gaps. The array size is bounded by the table's width. ``typed`` adds load and target types.
    """
    columns_df = (
        map_catalog(catalog.columns) if typed else business_columns(catalog.columns)
    )
    struct_fields = ["ordinal", "column_name", "declared_type"]
    struct_fields += ["load_type", "target_type"] if typed else []
    sorted_columns = F.sort_array(F.collect_list("column"))
    return (
        columns_df.select("table_name", F.struct(*struct_fields).alias("column"))
        .unionByName(
            catalog.tables.select("table_name", "location"), allowMissingColumns=True
        )
        .groupBy("table_name")
        .agg(F.max("location").alias("location"), sorted_columns.alias("columns"))
        .filter(F.isnotnull("location"))
    )


def layout_problem() -> Column:
    """Return the validation error for a typed ``build_layouts`` row, or null if it is valid."""
    names = F.transform("columns.column_name", lambda name: F.lower(name))
    return (
        F.when(~is_valid_table_name(F.col("table_name")), "invalid_name")
        .when(F.array_size("columns") == 0, "no_columns")
        .when(
            F.exists("columns.target_type", lambda target_type: target_type.isNull()),
            "bad_type",
        )
        .when(
            F.array_size(F.array_distinct(names)) < F.array_size("columns"),
            "duplicate_column",
        )
    )


def build_target_ddl(catalog: CatalogFrames) -> DataFrame:
    """Return each table's PostgreSQL ``ddl``, or the ``problem`` that prevents generating it."""

    def format_column_definition(column: Column) -> Column:
        escaped_name = F.replace(column["column_name"], F.lit('"'), F.lit('""'))
        return F.format_string('"%s" %s', escaped_name, column["target_type"])

    table_name = F.regexp_replace("table_name", "^[0-9].*", '"$0"')
    definitions = F.array_join(F.transform("columns", format_column_definition), ", ")
    statement = F.format_string(
        f"CREATE TABLE {TARGET_SCHEMA}.%s (%s)", table_name, definitions
    )
    return (
        build_layouts(catalog, typed=True)
        .withColumn("problem", layout_problem())
        .select(
            "table_name", "problem", F.when(F.isnull("problem"), statement).alias("ddl")
        )
    )
