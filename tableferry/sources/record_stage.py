"""Read tables by name from exports staged in a single DataFrame of records."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tableferry.functions.fields import field_count
from tableferry.functions.names import require_valid_table_name
from tableferry.operators.catalog import CatalogFrames, business_columns
from tableferry.operators.cells import FIELD_COUNT, bind_records, drop_blank_lines
from tableferry.operators.conform import DeclaredColumn
from tableferry.operators.joins import lookup
from tableferry.sources.catalogs import CatalogEntry, declared_columns, unknown_table
from tableferry.sources.csv_files import ROWS_PER_FILE, CsvFormat, record_width
from tableferry.sources.stages import StagedTable, read_entry, validate_record_width
from tableferry.storage import new_work_folder

# For tables with at least this fraction of all records, a direct scan is cheaper than a copy.
_DIRECT_SCAN_FRACTION = 1 / 8


class RecordStage:
    """A stage backed by one DataFrame of exported records and two catalog DataFrames."""

    def __init__(self, staged_df: DataFrame, catalog: CatalogFrames):
        self._staged = staged_df
        self._catalog = catalog

    def read_table(self, name: str) -> StagedTable:
        """Write the table's records to CSV files in the shared folder and read them back.

        Records are counted during the write so that a load can detect a row count mismatch.
        """
        spark = self._staged.sparkSession
        entry = find_entry(self._catalog, name)
        folder = new_work_folder(spark, "stage")
        observation = Observation()
        records_df = get_table_records(self._staged, entry).observe(
            observation,
            F.min_by("record_text", "record_id").alias("first"),
            F.max(field_count(F.col("record_text"))).alias("widest"),
            F.count("*").alias("rows"),
        )
        records_df.select("record_text").write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).text(folder)
        validate_record_width(entry, record_width(observation.get["first"]))
        csv_format = CsvFormat(
            field_slots=max(observation.get["widest"] or 0, entry.record_width) + 1
        )
        csv_entry = CatalogEntry(
            name, folder, entry.columns, csv_format, observation.get["rows"]
        )
        return read_entry(spark, csv_entry)


def find_entry(catalog: CatalogFrames, name: str) -> CatalogEntry:
    """Look up a table's entry in the catalog DataFrames."""
    table_filter = F.col("table_name") == require_valid_table_name(name)
    entries = catalog.tables.filter(table_filter).select("location").collect()
    if not entries:
        raise unknown_table(name)
    columns = business_columns(catalog.columns.filter(table_filter)).collect()
    columns.sort(key=lambda column: column.ordinal)
    return CatalogEntry(name, entries[0].location, _declared(columns))


def get_table_records(staged_df: DataFrame, entry: CatalogEntry) -> DataFrame:
    return drop_blank_lines(staged_df).filter(F.col("location") == entry.location)


def bind_entry(entry: CatalogEntry, records_df: DataFrame) -> StagedTable:
    """Like ``read_entry``, but parse records from a DataFrame instead of files."""
    return StagedTable(
        entry, bind_records(records_df, entry.column_names).drop(FIELD_COUNT)
    )


def split_by_table(
    staged_df: DataFrame, layouts_df: DataFrame, total_rows: int
) -> Iterator[tuple[CatalogEntry, DataFrame]]:
    """Yield each table's catalog entry and records, avoiding a full scan per table.

    The few tables with a large fraction of ``total_rows`` are yielded first and scanned directly.
    While they load, a single pass writes the remaining records partitioned by location. Each
    layout's ``staged_rows`` is the expected row count for that table's load.
    """
    reader = staged_df.sparkSession.read.schema("record_text string")
    is_large = F.col("staged_rows") >= total_rows * _DIRECT_SCAN_FRACTION
    for entry in map(_entry_from_layout, layouts_df.filter(is_large).collect()):
        yield entry, get_table_records(staged_df, entry)

    small_tables_df = layouts_df.filter(~is_large).withColumn(
        "folder", safe_folder_name("location")
    )
    root = None
    for layout in small_tables_df.toLocalIterator():
        root = root or _write_partitioned_by_folder(
            staged_df, small_tables_df.select("location", "folder").distinct()
        )
        yield _entry_from_layout(layout), reader.parquet(
            f"{root}/folder={layout.folder}"
        )


def safe_folder_name(location_column: str) -> Column:
    """Hash a location into a folder name that is free of special characters."""
    return F.substring(F.sha2(location_column, 256), 1, 32)


def _write_partitioned_by_folder(staged_df: DataFrame, folders_df: DataFrame) -> str:
    root = new_work_folder(staged_df.sparkSession, "stage")
    matched_df = lookup(drop_blank_lines(staged_df), folders_df, "location")
    matched_df.select("folder", "record_text").write.partitionBy("folder").parquet(root)
    return root


def _entry_from_layout(layout: Row) -> CatalogEntry:
    name = layout.table_name
    columns = _declared(layout.columns)
    return CatalogEntry(
        name, layout.location, columns, exported_rows=layout.staged_rows
    )


def _declared(columns: list[Row]) -> tuple[DeclaredColumn, ...]:
    return declared_columns(
        (column.column_name, column.declared_type) for column in columns
    )
