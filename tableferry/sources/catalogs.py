"""Catalogs that map table names to their export locations and columns."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.errors import LoadRefused
from tableferry.functions.fields import FLAG_COLUMN
from tableferry.functions.names import quote_identifier, require_valid_table_name
from tableferry.operators.conform import DeclaredColumn
from tableferry.sources.csv_files import DEFAULT_FORMAT, CsvFormat
from tableferry.storage import MetadataFileStore


@dataclass(frozen=True)
class CatalogEntry:
    """Exported table metadata. ``columns`` is in field order and excludes the operation flag."""

    name: str
    location: str
    columns: tuple[DeclaredColumn, ...]
    csv_format: CsvFormat = DEFAULT_FORMAT
    exported_rows: int | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def record_width(self) -> int:
        return 1 + len(self.columns)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> CatalogEntry:
        data = json.loads(text)
        data["columns"] = declared_columns(data["columns"])
        data["csv_format"] = CsvFormat(**data["csv_format"])
        return cls(**data)


def declared_columns(
    pairs: Iterable[tuple[str, str | None]],
) -> tuple[DeclaredColumn, ...]:
    return tuple(DeclaredColumn(*pair) for pair in pairs)


def unknown_table(name: str) -> LoadRefused:
    return LoadRefused("unknown_table", f"the catalog has no table {name!r}")


def already_registered_error(name: str) -> LoadRefused:
    return LoadRefused("entry_exists", f"the catalog already has a table {name!r}")


class Catalog(Protocol):
    def __contains__(self, name: str) -> bool:
        """Return whether ``name`` is registered. Raise an error if the name is invalid."""

    def names(self) -> list[str]:
        """Return the names of all entries."""

    def register(self, entry: CatalogEntry) -> None:
        """Add an entry. Raise ``LoadRefused`` if its name is already registered."""

    def lookup(self, name: str) -> CatalogEntry:
        """Return the entry for ``name``. Raise an error if the name is invalid or unknown."""


class FolderCatalog:
    """Stores one JSON file per entry in a shared folder, for clusters without a metastore."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = MetadataFileStore(spark, folder)

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        file_names = self._files.names_in(self._folder)
        return [
            name.removesuffix(".json") for name in file_names if name.endswith(".json")
        ]

    def register(self, entry: CatalogEntry) -> None:
        if entry.name in self:
            raise already_registered_error(entry.name)
        self._files.write(self._path(entry.name), entry.to_json())

    def lookup(self, name: str) -> CatalogEntry:
        if name not in self:
            raise unknown_table(name)
        return CatalogEntry.from_json(self._files.read(self._path(name)))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{require_valid_table_name(name).lower()}.json"


class MetastoreCatalog:
    """Wraps a database in the session catalog, where export tools usually register their files.

    For tables registered by other tools, only the location and column list are read.
    """

    _ENTRY_PROPERTY = "tableferry.entry"

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = database

    def __contains__(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self._table(name))

    def names(self) -> list[str]:
        tables = self._spark.sql(f"SHOW TABLES IN {quote_identifier(self._database)}")
        return [row.tableName for row in tables.filter("NOT isTemporary").collect()]

    def register(self, entry: CatalogEntry) -> None:
        if entry.name in self:
            raise already_registered_error(entry.name)
        table = self._table(entry.name)
        # Spark CSV tables allow neither nested types nor duplicate column names, so use string
        # columns, give the flag a unique name and store the full entry as a table property.
        column_names = [FLAG_COLUMN, *entry.column_names]
        while column_names[0] in map(str.lower, column_names[1:]):
            column_names[0] += "_"
        self._spark.catalog.createTable(
            table,
            path=entry.location,
            source="csv",
            schema=StructType(
                [StructField(name, StringType()) for name in column_names]
            ),
            **entry.csv_format.options(),
        )
        self._spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{self._ENTRY_PROPERTY}' = :entry)",
            args={"entry": entry.to_json()},
        )

    def lookup(self, name: str) -> CatalogEntry:
        if name not in self:
            raise unknown_table(name)
        table = self._table(name)
        details = json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        if entry_json := details.get("table_properties", {}).get(self._ENTRY_PROPERTY):
            return CatalogEntry.from_json(entry_json)
        # Unlike the table schema, DESCRIBE preserves varchar and char lengths.
        column_rows = self._spark.sql(f"DESCRIBE {table}").head(len(details["columns"]))
        partition_columns = details.get("partition_columns", ())
        columns = [
            row[:2] for row in column_rows if row.col_name not in partition_columns
        ]
        if columns and columns[0][0].lower() == FLAG_COLUMN:
            del columns[0]
        return CatalogEntry(
            details["table_name"], details["location"], declared_columns(columns)
        )

    def _table(self, name: str) -> str:
        return f"{quote_identifier(self._database)}.{quote_identifier(require_valid_table_name(name))}"
