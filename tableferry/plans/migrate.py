"""Migrate a single table from its source or staged files and verify the target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.errors import verify_row_count
from tableferry.operators.conform import DEFAULT_RULES, LoadRules
from tableferry.plans.load import SAMPLE_ROWS, LoadMode, LoadReport, load
from tableferry.sources.csv_files import DEFAULT_FORMAT, LOSSLESS_FORMAT
from tableferry.sources.stages import FileStage, Stage, StagedTable
from tableferry.sources.target import Target


def migrate_table(
    table_name: str,
    stage: Stage,
    target: Target,
    rules: LoadRules = DEFAULT_RULES,
    mode: LoadMode = "create",
) -> LoadReport:
    """Load the exported table ``table_name`` into ``target``.

    The catalog provides the file location and schema. All checks that can reject the load run
    before the target is modified. The report contains the staged and target row counts and a
    sample of rows read back from the target.
    """
    return migrate_staged(
        stage.read_table(table_name), target, rules, mode, SAMPLE_ROWS
    )


def migrate_staged(
    staged_table: StagedTable,
    target: Target,
    rules: LoadRules = DEFAULT_RULES,
    mode: LoadMode = "create",
    sample_size: int = 0,
    count_nulls: bool = False,
) -> LoadReport:
    """Load a staged table that is already resolved in the catalog. See ``migrate_table``."""
    entry = staged_table.entry
    report = load(staged_table.typed(rules), target, mode, sample_size, count_nulls)
    if entry.exported_rows is not None:
        verify_row_count(
            f"staged files of {entry.name}", entry.exported_rows, report.staged_rows
        )
    return report


def export_and_migrate(
    source_df: DataFrame,
    stage: FileStage,
    location: str,
    target: Target,
    rules: LoadRules = DEFAULT_RULES,
) -> LoadReport:
    """Export ``source_df`` to ``location`` under the target's name, then migrate that export."""
    csv_format = LOSSLESS_FORMAT if rules.source_types else DEFAULT_FORMAT
    stage.export_table(source_df, target.name, location, csv_format)
    return migrate_table(target.name, stage, target, rules)
