"""Migrate relational tables between databases with Spark: export, convert, load and verify."""

from tableferry.errors import LoadRefused, MigrationError, VerificationFailed
from tableferry.operators.catalog import CatalogFrames
from tableferry.operators.conform import DEFAULT_RULES, LOSSLESS_RULES, LoadRules
from tableferry.plans.fleet import migrate_all_tables, migrate_schema
from tableferry.plans.load import LoadReport, load
from tableferry.plans.migrate import export_and_migrate, migrate_table
from tableferry.plans.related import KeyedTable, migrate_related
from tableferry.plans.resume import ResumableLoad
from tableferry.plans.subset import migrate_subset
from tableferry.plans.workflow import run_workflow
from tableferry.sources.catalogs import CatalogEntry, FolderCatalog, MetastoreCatalog
from tableferry.sources.csv_files import CsvFormat
from tableferry.sources.database import Database
from tableferry.sources.exports import CollectedExports, ExportFolders
from tableferry.sources.folder_target import FolderDestination
from tableferry.sources.record_stage import RecordStage
from tableferry.sources.stages import FileStage

__all__ = [
    "DEFAULT_RULES",
    "LOSSLESS_RULES",
    "CatalogEntry",
    "CatalogFrames",
    "CollectedExports",
    "CsvFormat",
    "Database",
    "ExportFolders",
    "FileStage",
    "FolderCatalog",
    "FolderDestination",
    "KeyedTable",
    "LoadRefused",
    "LoadReport",
    "LoadRules",
    "MetastoreCatalog",
    "MigrationError",
    "RecordStage",
    "ResumableLoad",
    "VerificationFailed",
    "export_and_migrate",
    "load",
    "migrate_all_tables",
    "migrate_related",
    "migrate_schema",
    "migrate_subset",
    "migrate_table",
    "run_workflow",
]
