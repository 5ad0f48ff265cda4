"""Migrate multiple tables in one run.

All tables are validated in shared passes. Each valid table needs a separate write job because it
has its own schema. Writes run concurrently so that large tables do not block small ones.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import LoadRefused, VerificationFailed
from tableferry.operators.audits import check_staged_tables
from tableferry.operators.catalog import CatalogFrames
from tableferry.operators.joins import lookup
from tableferry.operators.reconcile import compare_contents, count_altered_rows
from tableferry.plans.load import LOADED
from tableferry.plans.migrate import export_and_migrate, migrate_staged
from tableferry.session import run_concurrently, create_small_df
from tableferry.sources.catalogs import CatalogEntry
from tableferry.sources.ledger import CompletedLoad, LoadLedger
from tableferry.sources.record_stage import bind_entry, split_by_table
from tableferry.sources.stages import FileStage, StagedTable
from tableferry.sources.target import Destination, Target
from tableferry.storage import pin

LOAD_FAILED = "load_failed"

log = logging.getLogger(__name__)


def migrate_all_tables(
    staged_df: DataFrame,
    catalog: CatalogFrames,
    destination: Destination,
    tasks_df: DataFrame | None = None,
) -> DataFrame:
    """Migrate each catalog entry that has records to a new target and return a per-table report.

    ``status`` is ``loaded``, a rejection reason, or ``load_failed``. A rejected or failed load
    leaves no target behind and does not stop other tables. ``target_rows`` and ``null_values`` are
    counted by reading the target back.

    Loads are recorded in the destination's ledger, with the ``task_id`` from ``tasks_df`` if given.
    Targets marked unfinished in the ledger are reloaded; other existing targets are never modified.
    """
    spark = staged_df.sparkSession
    ledger = destination.ledger()
    is_loadable = F.isnull("problem")
    checks_df = check_staged_tables(staged_df, catalog)
    loadable_rows = F.zeroifnull(F.sum(F.when(is_loadable, F.col("staged_rows"))))
    check_results, task_id_by_table = pin(checks_df, due_rows=loadable_rows), {}
    if tasks_df is not None:
        loadable_tasks_df = lookup(
            tasks_df,
            check_results.part(is_loadable, "table_name"),
            "table_name",
            "semi",
        )
        task_id_by_table = dict(
            loadable_tasks_df.select("table_name", "task_id").collect()
        )

    def migrate(table: tuple[CatalogEntry, DataFrame]) -> tuple:
        entry, records_df = table
        target = destination.table(entry.name)
        task_id = task_id_by_table.get(entry.name)
        return entry.name, *_migrate_idempotently(
            bind_entry(entry, records_df), target, ledger, task_id
        )

    tables = split_by_table(
        staged_df,
        check_results.frame.filter(is_loadable),
        check_results.metrics["due_rows"],
    )
    reports_df = create_small_df(
        spark,
        run_concurrently(spark, migrate, tables, destination.tables_at_once),
        "table_name string, result string, target_rows bigint, null_values bigint",
    )
    return check_results.frame.join(reports_df, "table_name", "left").select(
        "table_name",
        F.coalesce("problem", "result").alias("status"),
        "staged_rows",
        "target_rows",
        "null_values",
    )


def _migrate_idempotently(
    staged_table: StagedTable, target: Target, ledger: LoadLedger, task_id: int | None
) -> tuple[str, int | None, int | None]:
    """Load one table and return its status, with the target's row and null counts on success."""
    if ledger.is_unfinished(target.name):
        log.warning(
            "%s: an earlier load never finished, so it starts again", target.name
        )
        target.drop()
    elif target.exists():
        return "target_exists", None, None
    ledger.start(target.name)
    try:
        report = migrate_staged(staged_table, target, count_nulls=True)
    except LoadRefused as exc:
        ledger.abandon(target.name)
        return exc.reason, None, None
    except (VerificationFailed, PySparkException, Py4JJavaError):
        log.exception("%s: the load failed", target.name)
        target.drop()
        ledger.abandon(target.name)
        return LOAD_FAILED, None, None
    ledger.complete(CompletedLoad(target.name, report.target_rows, task_id))
    return LOADED, report.target_rows, report.null_values


def migrate_schema(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    stage: FileStage,
    staging_root: str,
    destination: Destination,
) -> DataFrame:
    """Export and migrate every source table, then reconcile each target with its source.

    ``altered_rows`` counts source rows with no identical target row. Unchanged tables are
    detected without a shuffle.
    """

    def migrate_and_reconcile(name: str) -> tuple:
        source_df = sources[name]
        target = destination.table(name.lower())
        export_and_migrate(source_df, stage, f"{staging_root}/{target.name}", target)
        source_rows, target_rows, contents_match = compare_contents(
            source_df, target.read()
        ).first()
        if contents_match:
            return target.name, source_rows, target_rows, 0
        return target.name, *count_altered_rows(source_df, target.read()).first()

    return create_small_df(
        spark,
        run_concurrently(
            spark, migrate_and_reconcile, sources, destination.tables_at_once
        ),
        "table_name string, source_rows bigint, target_rows bigint, altered_rows bigint",
    )
