"""Classify export task status responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READY = "ready"
FAILED = "failed"
WAITING = "waiting"

# Values reported by the export service when a full load completes or fails.
COMPLETE_STATUS = "stopped"
COMPLETE_PERCENT = 100
FAILED_STATUS = "failed"


def export_state(status: Column, progress_percent: Column) -> Column:
    """Return ``ready``, ``failed`` or ``waiting``, never null. Comparisons are exact."""
    is_complete = (status == COMPLETE_STATUS) & (progress_percent == COMPLETE_PERCENT)
    return (
        F.when(is_complete, READY)
        .when(status == FAILED_STATUS, FAILED)
        .otherwise(WAITING)
    )
