"""Command-line interface: ``python -m tableferry`` or ``spark-submit tableferry/__main__.py``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError
from tableferry.operators.conform import DEFAULT_MAX_CHARS, LOSSLESS_RULES, LoadRules
from tableferry.plans.collect import collect_catalog, collect_stage
from tableferry.plans.load import LOAD_MODES
from tableferry.plans.migrate import migrate_table
from tableferry.plans.workflow import run_workflow
from tableferry.queries import all_jobs
from tableferry.queries.inputs import read_tables, write_staged
from tableferry.sources.catalogs import Catalog, FolderCatalog, MetastoreCatalog
from tableferry.sources.csv_files import DEFAULT_FORMAT, LOSSLESS_FORMAT
from tableferry.sources.database import SETTINGS_PREFIX, Database
from tableferry.sources.exports import ExportFolders
from tableferry.sources.folder_target import FolderDestination
from tableferry.sources.stages import FileStage
from tableferry.sources.target import Destination


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if it is rejected or fails verification."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tableferry").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tableferry {arguments.command}")
        .config("spark.ui.enabled", arguments.spark_ui)
        .getOrCreate()
    )
    try:
        arguments.action(spark, arguments)
    except MigrationError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source_df = spark.read.load(
        arguments.source, arguments.format, **dict(arguments.option)
    )
    csv_format = LOSSLESS_FORMAT if arguments.lossless else DEFAULT_FORMAT
    stage = FileStage(spark, _catalog(spark, arguments))
    entry = stage.export_table(
        source_df, arguments.table_name, arguments.location, csv_format
    )
    print(f"{entry.name}: {entry.exported_rows} rows exported to {entry.location}")


def _run_migrate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table_name = arguments.table_name
    stage = FileStage(spark, _catalog(spark, arguments), arguments.in_blocks)
    target = _destination(spark, arguments).table(table_name)
    report = migrate_table(table_name, stage, target, _rules(arguments), arguments.mode)
    for row in report.sample:
        print(row)
    print(
        f"{table_name}: {report.staged_rows} rows staged, {report.target_rows} rows in the target"
    )


def _run_collect(spark: SparkSession, arguments: argparse.Namespace) -> None:
    write_staged(*collect_stage(spark, _catalog(spark, arguments)), arguments.data_dir)


def _run_workflow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tasks_df, polls_df = read_tables(
        spark, arguments.data_dir, "export_tasks", "task_polls"
    )
    catalog = collect_catalog(spark, _catalog(spark, arguments))
    destination = _destination(spark, arguments)
    _write_or_show(
        run_workflow(tasks_df, polls_df, ExportFolders(), catalog, destination),
        arguments,
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(all_jobs()[arguments.job](spark, arguments.data_dir), arguments)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=False)


def _catalog(spark: SparkSession, arguments: argparse.Namespace) -> Catalog:
    if arguments.catalog_folder:
        return FolderCatalog(spark, arguments.catalog_folder)
    return MetastoreCatalog(spark, arguments.catalog_database)


def _destination(spark: SparkSession, arguments: argparse.Namespace) -> Destination:
    if arguments.target_folder:
        return FolderDestination(spark, arguments.target_folder)
    if database := Database.from_settings(spark):
        return database
    raise MigrationError(f"give --target-folder, or set {SETTINGS_PREFIX}.url")


def _rules(arguments: argparse.Namespace) -> LoadRules:
    if arguments.lossless:
        return replace(LOSSLESS_RULES, on_error=arguments.on_error)
    id_columns = "substring" if arguments.id_columns is None else arguments.id_columns
    return LoadRules(id_columns, arguments.max_chars, arguments.on_error)


def _parse_max_chars(text: str) -> int | str | None:
    if text.isdecimal() and int(text) > 0:
        return int(text)
    if text not in ("declared", "all"):
        raise argparse.ArgumentTypeError(
            "expected a positive number, 'declared' or 'all'"
        )
    return None if text == "all" else text


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    catalog, table, target, data, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    catalog_group = catalog.add_mutually_exclusive_group(required=True)
    catalog_group.add_argument(
        "--catalog-folder", help="a folder of JSON catalog entries"
    )
    catalog_group.add_argument(
        "--catalog-database", help="a database of the session's metastore"
    )
    table.add_argument("--table-name", "--table_name", required=True)
    table.add_argument(
        "--lossless", action="store_true", help="change no value and no type"
    )
    target.add_argument(
        "--target-folder", help=f"instead of the database at {SETTINGS_PREFIX}.url"
    )
    data.add_argument(
        "--data-dir", required=True, help="a folder with a <table>.parquet per table"
    )
    output.add_argument(
        "--output", help="a new Parquet folder; otherwise a few rows are shown"
    )

    parser = argparse.ArgumentParser(prog="tableferry")
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    export = subparsers.add_parser(
        "export", parents=[table, catalog], help="stage a table as CSV"
    )
    export.set_defaults(action=_run_export)
    export.add_argument(
        "--format", default="parquet", help="the Spark data source to read"
    )
    export.add_argument("--source", help="its path, if it has one")
    export.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    export.add_argument("--location", required=True, help="a new folder for the files")

    migrate = subparsers.add_parser(
        "migrate", parents=[table, catalog, target], help="load a staged table"
    )
    migrate.set_defaults(action=_run_migrate)
    migrate.add_argument("--mode", choices=LOAD_MODES, default="create")
    migrate.add_argument(
        "--id-columns", nargs="*", help="instead of all whose name contains 'id'"
    )
    migrate.add_argument(
        "--max-chars", type=_parse_max_chars, default=DEFAULT_MAX_CHARS
    )
    migrate.add_argument("--on-error", choices=("null", "fail"), default="null")
    migrate.add_argument(
        "--in-blocks", action="store_true", help="share huge files among tasks"
    )

    collect = subparsers.add_parser(
        "collect",
        parents=[catalog, data],
        help="gather all exports into the tables that jobs read",
    )
    collect.set_defaults(action=_run_collect)

    workflow = subparsers.add_parser(
        "workflow",
        parents=[catalog, data, target, output],
        help="load every finished export",
    )
    workflow.set_defaults(action=_run_workflow)

    jobs = all_jobs()
    run = subparsers.add_parser(
        "run",
        parents=[data, output],
        help="run a ready-made job",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.set_defaults(action=_run_job)
    run.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    return parser
