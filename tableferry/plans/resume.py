"""Resumable loads that can be interrupted at any point without losing or duplicating rows."""

from __future__ import annotations

import json
import math
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import LoadRefused, verify_row_count
from tableferry.functions.names import named
from tableferry.operators.batching import BATCH_COLUMN, WAVE_BATCHES, Batches
from tableferry.operators.joins import lookup
from tableferry.sources.target import Target
from tableferry.storage import MaterializedFrame, MetadataFileStore, pin

# Target average fill ratio. Leaves headroom because hash partitioning fills batches unevenly.
_BATCH_FILL_FACTOR = 0.9
_MAX_PLAN_ATTEMPTS = 12


class LoadProgress(NamedTuple):
    """A checkpoint covering the first ``batches`` batches of a load, totalling ``rows`` rows."""

    batches: int
    rows: int


class ResumableLoad:
    """Load ``rows`` with a unique ``key`` into a new target that retains the key column.

    Rows are hash-partitioned into batches by key, so every run produces the same batches regardless
    of input layout and no copy of the input is needed. Batches are written in waves, ordered by
    batch number. ``progress_folder`` stores the plan and a ledger with one checkpoint per completed
    wave. A run that failed mid-wave is detected from the target's row count, and its committed
    batches are then identified by their keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        target: Target,
        progress_folder: str,
        wave_batches: int = WAVE_BATCHES,
    ):
        self._rows = rows
        self._key = key
        self._target = target
        self._folder = progress_folder
        self._wave_batches = wave_batches
        self._files = MetadataFileStore(rows.sparkSession, progress_folder)

    @cached_property
    def plan(self) -> LoadProgress:
        """Total batch and row counts, computed on the first run and persisted for later runs."""
        path = f"{self._folder}/plan.json"
        if not self._files.exists(path):
            self._target.require_absent()
            self._files.write(path, json.dumps(self._make_plan()._asdict()))
        return LoadProgress(**json.loads(self._files.read(path)))

    def progress(self) -> LoadProgress:
        """Return the latest checkpoint recorded in the ledger."""
        entries = self._files.names_in(f"{self._folder}/ledger")
        checkpoints = (LoadProgress(*map(int, entry.split("-"))) for entry in entries)
        return max(checkpoints, default=LoadProgress(0, 0))

    def run(self, max_batches: int | None = None) -> int:
        """Write the pending batches and return the number written.

        ``max_batches`` stops the run early, for example at the end of a maintenance window. A wave
        left unfinished by an earlier run is completed even if it exceeds this limit.
        """
        plan, checkpoint = self.plan, self.progress()
        if not self._target.exists():
            self._target.create(self._rows.schema)
        batched_df = self._with_batches(self._rows, plan.batches)
        end_batch = (
            plan.batches if max_batches is None else checkpoint.batches + max_batches
        )
        target_rows = self._target.count()
        num_recovered = 0
        if target_rows != checkpoint.rows:
            unrecorded_batches = self._unrecorded_batches(checkpoint)
            verify_row_count(
                self._target.name,
                checkpoint.rows + unrecorded_batches.metrics["rows"],
                target_rows,
            )
            batched_df = lookup(batched_df, unrecorded_batches, BATCH_COLUMN, "anti")
            end_batch = max(end_batch, unrecorded_batches.metrics["last"] + 1)
            num_recovered = unrecorded_batches.rows
        pending_batches = range(checkpoint.batches, min(end_batch, plan.batches))
        if pending_batches:
            target_rows = self._write(
                Batches.within(batched_df, pending_batches), target_rows
            )
            verify_row_count(self._target.name, target_rows, self._target.count())
        if end_batch >= plan.batches:
            verify_row_count(self._target.name, plan.rows, target_rows)
        return len(pending_batches) - num_recovered

    def _write(self, batches: Batches, target_rows: int) -> int:
        for wave in batches.waves(self._wave_batches):
            target_rows += self._target.append_batches(wave)
            self._record(LoadProgress(wave.numbers.stop, target_rows))
        return target_rows

    def _record(self, checkpoint: LoadProgress) -> None:
        """Write a checkpoint, encoded in the file name so that it cannot be partially written."""
        self._files.write(
            f"{self._folder}/ledger/{checkpoint.batches}-{checkpoint.rows}", ""
        )

    def _make_plan(self) -> LoadProgress:
        """Find a batch count that keeps every batch within the row limit. Only keys are read."""
        max_batch_rows = self._target.batch_rows
        total_rows = self._rows.count()
        num_batches = math.ceil(total_rows / (max_batch_rows * _BATCH_FILL_FACTOR))
        for _ in range(_MAX_PLAN_ATTEMPTS):
            if (
                self._sizes(self._rows, num_batches)
                .filter(F.col("count") > max_batch_rows)
                .isEmpty()
            ):
                return LoadProgress(num_batches, total_rows)
            num_batches = math.ceil(num_batches * 1.5)
        raise LoadRefused(
            "duplicate_key", f"one value of {self._key} fills more than a batch"
        )

    def _unrecorded_batches(self, checkpoint: LoadProgress) -> MaterializedFrame:
        """Return batches fully committed to the target but not yet recorded in the ledger."""
        target_sizes_df = self._sizes(self._target.read(), self.plan.batches)
        complete_df = target_sizes_df.intersect(
            self._sizes(self._rows, self.plan.batches)
        )
        unrecorded_df = complete_df.filter(F.col(BATCH_COLUMN) >= checkpoint.batches)
        return pin(
            unrecorded_df, rows=F.zeroifnull(F.sum("count")), last=F.max(BATCH_COLUMN)
        )

    def _with_batches(self, rows: DataFrame, num_batches: int) -> DataFrame:
        return rows.withColumn(
            BATCH_COLUMN,
            F.pmod(F.xxhash64(named(self._key)), F.lit(max(num_batches, 1))),
        )

    def _sizes(self, rows: DataFrame, num_batches: int) -> DataFrame:
        return self._with_batches(rows, num_batches).groupBy(BATCH_COLUMN).count()
