"""Map staged records from multiple tables to their catalog columns in a single pass.

A staged DataFrame has one row per record or blank line: ``record_id`` (unique, in file order),
``location``, ``file_name``, ``landed_at`` and ``record_text``. A cell is the value of one business
column in one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.functions.fields import split_raw_fields, unquote
from tableferry.functions.type_rules import is_identifier
from tableferry.operators.catalog import CatalogFrames, business_columns, map_catalog
from tableferry.operators.conform import DEFAULT_MAX_CHARS
from tableferry.operators.joins import lookup

# Composite key that identifies a business column in reports.
COLUMN_KEY = ["table_name", "ordinal", "column_name"]
FIELD_COUNT = "_field_count"


def drop_blank_lines(staged_df: DataFrame) -> DataFrame:
    return staged_df.filter(F.col("record_text") != "")


def bind_records(
    df: DataFrame, column_names: Sequence[str], *keep_cols: Column
) -> DataFrame:
    """Parse one table's records into ``keep_cols``, ``FIELD_COUNT`` and named string columns."""
    split_df = df.select(
        *keep_cols, split_raw_fields(F.col("record_text")).alias("_fields")
    )
    values = (
        unquote(F.get("_fields", i)).alias(name)
        for i, name in enumerate(column_names, start=1)
    )
    return split_df.select(
        "*", F.array_size("_fields").alias(FIELD_COUNT), *values
    ).drop("_fields")


def get_staged_columns(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Return the business columns of all staged tables with ``location`` and field ``position``."""
    position = F.row_number().over(Window.partitionBy("table_name").orderBy("ordinal"))
    staged_catalog = catalog.staged_in(staged_df)
    columns_df = business_columns(staged_catalog.columns).withColumn(
        "position", position
    )
    return columns_df.join(
        staged_catalog.tables.select("table_name", "location"), "table_name"
    )


def bind_cells(staged_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return one row per record and requested column, with ``record_id`` and ``value``.

    ``columns_df`` is a subset of the ``get_staged_columns`` output. Missing and empty fields are
    null. Each record is split only once, and is skipped if none of its columns are requested.
    """
    column_struct = F.struct(*columns_df.drop("table_name", "location").columns)
    tables_df = columns_df.groupBy("table_name", "location").agg(
        F.collect_list(column_struct).alias("columns")
    )
    return (
        lookup(drop_blank_lines(staged_df), tables_df, "location")
        .withColumn("fields", split_raw_fields(F.col("record_text")))
        .select("table_name", "record_id", "fields", F.inline("columns"))
        .withColumn("value", unquote(F.get("fields", F.col("position"))))
        .drop("fields")
    )


def explode_fields(staged_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per field with ``location``, ``keep_cols``, ``position`` and ``value``.

    Type-independent statistics are aggregated from these rows before ``join_stats_to_columns``
    joins them to the catalog, which avoids a record-level join.
    """
    fields = F.posexplode(split_raw_fields(F.col("record_text"))).alias(
        "position", "field"
    )
    return (
        drop_blank_lines(staged_df)
        .select("location", *keep_cols, fields)
        .select(
            "location", *keep_cols, "position", unquote(F.col("field")).alias("value")
        )
    )


def join_stats_to_columns(stats_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Join statistics keyed by ``location`` and ``position`` to the staged columns.

    Returns one row per column of each non-empty table. The ``figures`` struct is null if no record
    has a field at that position. ``flag_figures`` holds the statistics for position 0, which is
    present in every record.
    """
    stats_struct = F.struct(*stats_df.drop("location", "position").columns)
    stats_by_position = F.map_from_entries(
        F.collect_list(F.struct("position", stats_struct))
    )
    location_stats_df = stats_df.groupBy("location").agg(
        stats_by_position.alias("by_position")
    )
    return columns_df.join(location_stats_df, "location").select(
        *COLUMN_KEY,
        F.try_element_at("by_position", F.col("position")).alias("figures"),
        F.try_element_at("by_position", F.lit(0)).alias("flag_figures"),
    )


def normalize_identifiers(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Convert identifier cells to their load values: ``id_number`` if numeric, else ``id_text``."""
    columns_df = map_catalog(get_staged_columns(staged_df, catalog))
    is_numeric = F.col("load_type") == "bigint"
    return bind_cells(
        staged_df, columns_df.filter(is_identifier(F.col("column_name")))
    ).select(
        "table_name",
        "record_id",
        "ordinal",
        F.when(is_numeric, casts.to_integer(F.col("value"))).alias("id_number"),
        F.when(~is_numeric, F.substring("value", 1, DEFAULT_MAX_CHARS)).alias(
            "id_text"
        ),
    )
