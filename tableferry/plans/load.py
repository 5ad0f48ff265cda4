"""Write typed rows to a target and verify the row count."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, Row

from tableferry.errors import verify_row_count
from tableferry.sources.target import Target

LoadMode = Literal["create", "replace", "append"]
LOAD_MODES = ("create", "replace", "append")
# Status reported for a successfully loaded table or record.
LOADED = "loaded"
# Number of loaded rows to read back for manual inspection.
SAMPLE_ROWS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Input row count and post-load target metrics for a single load."""

    table_name: str
    staged_rows: int
    target_rows: int
    null_values: int | None = None
    sample: Sequence[Row] = field(default=(), repr=False)


def load(
    rows: DataFrame,
    target: Target,
    mode: LoadMode = "create",
    sample: int = 0,
    count_nulls: bool = False,
) -> LoadReport:
    """Write ``rows`` in batches, then verify the target's row count.

    ``create`` fails if the target exists, so a rerun cannot duplicate data. ``replace`` drops the
    target first. ``append`` preserves existing rows. Rows are counted during the write, so the
    input is read only once. ``sample`` rows are read back into the report, and ``count_nulls``
    adds the target's null count.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode is one of {LOAD_MODES}, not {mode!r}")
    existing_rows = 0
    if mode == "append":
        existing_rows = target.count()
    else:
        if mode == "replace":
            target.drop()
        target.create(rows.schema)
    written_rows = target.append(rows)
    target_rows, null_values = (
        target.count_with_nulls() if count_nulls else (target.count(), None)
    )
    log.info(
        "%s: %d rows written, %d rows in the target",
        target.name,
        written_rows,
        target_rows,
    )
    verify_row_count(f"target {target.name}", existing_rows + written_rows, target_rows)
    sampled_rows = target.sample(sample).collect() if sample else ()
    return LoadReport(target.name, written_rows, target_rows, null_values, sampled_rows)


def sample_rows(
    rows: DataFrame, count: int = SAMPLE_ROWS, order_by: str | None = None
) -> DataFrame:
    """Return up to ``count`` arbitrary rows, or the first by ``order_by`` for reproducibility."""
    return (rows if order_by is None else rows.orderBy(order_by)).limit(count)
