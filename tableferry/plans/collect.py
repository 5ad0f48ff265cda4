"""Read a catalog and its exports into DataFrames for jobs that process all tables together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import LoadRefused
from tableferry.operators.catalog import COLUMNS_SCHEMA, TABLES_SCHEMA, CatalogFrames
from tableferry.session import run_concurrently, create_small_df
from tableferry.sources.catalogs import Catalog, CatalogEntry
from tableferry.sources.exports import ExportFolders
from tableferry.sources.large_files import unclosed_quote

_MAX_CONCURRENT_LOOKUPS = 16


def collect_catalog(spark: SparkSession, catalog: Catalog) -> CatalogFrames:
    """Return the catalog as table and column DataFrames, with lowercase table names.

    Lossless exports are rejected because their fields contain markers that only a single-table
    load strips.
    """

    def fetch_entry(name: str) -> CatalogEntry:
        return replace(catalog.lookup(name), name=name.lower())

    entries = list(
        run_concurrently(spark, fetch_entry, catalog.names(), _MAX_CONCURRENT_LOOKUPS)
    )
    if lossless_tables := [
        entry.name for entry in entries if entry.csv_format.keeps_empty
    ]:
        raise LoadRefused(
            "lossless_export",
            f"migrate {', '.join(lossless_tables)} one by one instead",
        )
    table_rows = ((entry.name, None, entry.location) for entry in entries)
    column_rows = (
        (entry.name, ordinal, *column)
        for entry in entries
        for ordinal, column in enumerate(entry.columns, start=1)
    )
    return CatalogFrames(
        create_small_df(spark, table_rows, TABLES_SCHEMA),
        create_small_df(spark, column_rows, COLUMNS_SCHEMA),
    )


def collect_stage(
    spark: SparkSession, catalog: Catalog
) -> tuple[DataFrame, CatalogFrames]:
    """Return all exported records as one staged DataFrame, plus the ``collect_catalog`` result."""
    catalog_frames = collect_catalog(spark, catalog)
    staged_df, truncated_files = ExportFolders().fetch(catalog_frames.tables)
    if staged_df is None:
        raise LoadRefused("no_data", "no entry of the catalog has a folder")
    if truncated_files:
        raise unclosed_quote(truncated_files[0])
    return staged_df, catalog_frames
