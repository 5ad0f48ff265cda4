"""Staging areas from which exported tables can be read by name."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import LoadRefused
from tableferry.functions.fields import FLAG_COLUMN
from tableferry.functions.staged_text import to_declared_type
from tableferry.operators.conform import (
    DEFAULT_RULES,
    LoadRules,
    bind_columns,
    conform,
    drop_op_flag,
    plan_columns,
)
from tableferry.sources import csv_files
from tableferry.sources.catalogs import (
    Catalog,
    CatalogEntry,
    already_registered_error,
    declared_columns,
)
from tableferry.sources.csv_files import DEFAULT_FORMAT, CsvFormat
from tableferry.sources.large_files import read_first_record
from tableferry.storage import MetadataFileStore


@dataclass(frozen=True)
class StagedTable:
    """A catalog entry and its records, as string columns named according to the entry."""

    entry: CatalogEntry
    text: DataFrame

    def typed(self, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
        """Return the rows conformed to the target schema according to ``rules``."""
        return conform(self.text, plan_columns(self.entry.columns, rules))


class Stage(Protocol):
    def read_table(self, name: str) -> StagedTable:
        """Read a table. Reject an invalid or unknown name, or a first record with too few fields."""


class FileStage:
    """A stage backed by CSV files at the locations registered in a catalog.

    Spark's reader makes a single pass but assigns each multi-line file to one task. Enable
    ``in_blocks`` for exports made up of a few very large files; the resulting rows are the same.
    """

    def __init__(self, spark: SparkSession, catalog: Catalog, in_blocks: bool = False):
        self._spark = spark
        self._in_blocks = in_blocks
        self.catalog = catalog

    def export_table(
        self,
        df: DataFrame,
        name: str,
        location: str,
        csv_format: CsvFormat = DEFAULT_FORMAT,
    ) -> CatalogEntry:
        """Write a full table export to a new folder and register it in the catalog.

        The entry is registered last, so loads never see an incomplete export.
        """
        if name in self.catalog:
            raise already_registered_error(name)
        columns = declared_columns(
            (field.name, to_declared_type(field)) for field in df.schema
        )
        location = MetadataFileStore(self._spark, location).qualified(location)
        exported_rows = csv_files.write_full_load(df, location, csv_format)
        entry = CatalogEntry(name, location, columns, csv_format, exported_rows)
        self.catalog.register(entry)
        return entry

    def read_fields(self, name: str) -> DataFrame:
        """Read the export as string columns with catalog names, including the operation flag."""
        entry = self._checked_entry(name)
        fields_df = _read_fields(self._spark, entry, self._in_blocks)
        return fields_df.toDF(FLAG_COLUMN, *entry.column_names)

    def read_table(self, name: str) -> StagedTable:
        entry = self._checked_entry(name)
        return read_entry(self._spark, entry, self._in_blocks)

    def _checked_entry(self, name: str) -> CatalogEntry:
        """Look up a table's catalog entry.

        For external exports, use the first record to validate the width and detect the line ending.
        """
        entry = self.catalog.lookup(name)
        if _is_own_export(entry):
            return entry
        first_record = read_first_record(self._spark, entry.location)
        validate_record_width(entry, csv_files.record_width(first_record))
        if first_record and first_record.endswith("\r"):
            return replace(entry, csv_format=replace(entry.csv_format, line_end="\r\n"))
        return entry


def read_entry(
    spark: SparkSession, entry: CatalogEntry, in_blocks: bool = False
) -> StagedTable:
    """Read an entry's files, drop the operation flag and map fields to columns by position."""
    fields_df = drop_op_flag(_read_fields(spark, entry, in_blocks))
    return StagedTable(entry, bind_columns(fields_df, entry.column_names))


def validate_record_width(entry: CatalogEntry, first_record_width: int | None) -> None:
    """Reject an export whose first record has too few fields.

    An export without the operation flag would otherwise load with values shifted by one column.
    """
    if first_record_width is not None and first_record_width < entry.record_width:
        raise LoadRefused(
            "too_narrow",
            f"the first record of {entry.name} has {first_record_width} fields, "
            f"but its catalog entry needs {entry.record_width}",
        )


def _is_own_export(entry: CatalogEntry) -> bool:
    """Return whether ``export_table`` wrote the export; only it stores a catalog row count."""
    return entry.exported_rows is not None


def _read_fields(
    spark: SparkSession, entry: CatalogEntry, in_blocks: bool
) -> DataFrame:
    return csv_files.read_fields(
        spark, entry.location, entry.record_width, entry.csv_format, in_blocks
    )
