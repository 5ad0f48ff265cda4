"""End-to-end workflow: await each export task, resolve its table, and load that table once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableferry.functions.export_status import READY
from tableferry.functions.names import is_valid_table_name
from tableferry.operators.catalog import CatalogFrames
from tableferry.operators.exports import get_export_outcomes
from tableferry.operators.joins import lookup
from tableferry.operators.selection import resolve_selected_tables
from tableferry.plans.fleet import LOAD_FAILED, migrate_all_tables
from tableferry.plans.load import LOADED
from tableferry.session import run_concurrently, create_small_df
from tableferry.sources.exports import ExportSource
from tableferry.sources.target import Destination
from tableferry.storage import materialize

TASK_REPORT_SCHEMA = (
    "task_id bigint, table_name string, outcome string, loaded_rows bigint"
)
# Outcomes that may change on retry, because files are still arriving or a failure is transient.
TRANSIENT_OUTCOMES = ("no_data", "unclosed_quote", LOAD_FAILED)


def run_workflow(
    tasks: DataFrame,
    polls: DataFrame,
    exports: ExportSource,
    catalog: CatalogFrames,
    destination: Destination,
) -> DataFrame:
    """Load the table of every completed export and return each task's ``outcome``.

    If several tasks exported the same table, the first to finish loads it and the others report
    ``target_exists``. The workflow is safe to rerun at any time, even after a crash: it reads only
    the exports not marked as loaded in the destination's ledger, replaces partially loaded targets,
    and reports previous loads unchanged.
    """
    return finish_tasks(
        get_export_outcomes(tasks, polls), exports, catalog, destination
    )


def finish_tasks(
    awaited: DataFrame,
    exports: ExportSource,
    catalog: CatalogFrames,
    destination: Destination,
) -> DataFrame:
    """Like ``run_workflow``, but for tasks whose export outcome is already known."""
    requests = materialize(build_load_requests(awaited))
    first_task = F.min(F.struct("decided_at", "task_id"))["task_id"].alias("first_task")
    first_requests = (
        requests.dropna(subset="table_name").groupBy("table_name").agg(first_task)
    )
    locations = catalog.tables.select("table_name", "location")
    requested_tables = materialize(locations.join(first_requests, "table_name"))

    completed_loads = _get_completed_loads(requested_tables, destination)
    pending = CatalogFrames(
        requested_tables.join(completed_loads, "table_name", "anti"), catalog.columns
    )
    results = completed_loads.unionByName(
        _migrate_pending_tables(exports, pending, destination), allowMissingColumns=True
    )
    loading_task_id = F.when(F.col("is_earlier"), F.col("loaded_by")).otherwise(
        F.col("first_task")
    )
    outcome = F.coalesce(
        "obstacle",
        F.when(F.isnull("first_task"), "unknown_table")
        .when(F.isnull("status"), "no_data")
        .when(F.col("status") != LOADED, F.col("status"))
        .when(F.col("task_id") == loading_task_id, LOADED)
        .otherwise("target_exists"),
    )
    table_results = requested_tables.drop("location").join(
        results, "table_name", "left"
    )
    return lookup(requests, table_results, "table_name", "left").select(
        "task_id",
        F.col("spelled_name").alias("table_name"),
        outcome.alias("outcome"),
        F.when(outcome == LOADED, F.col("target_rows")).alias("loaded_rows"),
    )


def build_load_requests(awaited: DataFrame) -> DataFrame:
    """Return each task's validated ``table_name``, or its skip reason in ``obstacle``."""
    name = F.col("table_name")
    skip_reason = (
        F.when(F.col("outcome") != READY, F.col("outcome"))
        .when(name.isNull(), "no_name")
        .when(~is_valid_table_name(name), "invalid_name")
    )
    return resolve_selected_tables(awaited).select(
        "task_id",
        "decided_at",
        F.when(F.col("outcome") == READY, name).alias("spelled_name"),
        skip_reason.alias("obstacle"),
        F.when(skip_reason.isNull(), F.lower(name)).alias("table_name"),
    )


def _get_completed_loads(
    requested_tables: DataFrame, destination: Destination
) -> DataFrame:
    """Return the ledger's completed loads for the requested tables whose target still exists."""
    spark = requested_tables.sparkSession
    schema = "table_name string, target_rows bigint, loaded_by bigint"
    if loads := destination.ledger().completed():
        loads = (
            create_small_df(spark, loads, schema)
            .join(requested_tables, "table_name", "semi")
            .collect()
        )

    def keep_if_target_exists(load: Row) -> Row | None:
        return load if destination.table(load.table_name).exists() else None

    existing_loads = filter(
        None,
        run_concurrently(
            spark, keep_if_target_exists, loads, destination.tables_at_once
        ),
    )
    status_columns = {"status": F.lit(LOADED), "is_earlier": F.lit(True)}
    return create_small_df(spark, existing_loads, schema).withColumns(status_columns)


def _migrate_pending_tables(
    exports: ExportSource, pending: CatalogFrames, destination: Destination
) -> DataFrame:
    """Migrate pending tables with staged data and return their ``status`` and ``target_rows``."""
    staged, truncated_locations = exports.fetch(pending.tables)
    is_truncated = (
        F.col("location").isin(*truncated_locations)
        if truncated_locations
        else F.lit(False)
    )
    results = pending.tables.filter(is_truncated).selectExpr(
        "table_name", "'unclosed_quote' AS status"
    )
    if staged is not None:
        loadable_tables = pending.tables.filter(~is_truncated).withColumnRenamed(
            "first_task", "task_id"
        )
        reports = migrate_all_tables(
            staged,
            CatalogFrames(loadable_tables, pending.columns),
            destination,
            loadable_tables,
        )
        results = results.unionByName(reports, allowMissingColumns=True)
    return results.drop("staged_rows", "null_values")
