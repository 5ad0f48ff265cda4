"""Target table and destination interfaces used by load jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import LoadRefused
from tableferry.functions.names import named, require_valid_table_name
from tableferry.operators.batching import Batches, assign_batches
from tableferry.sources.ledger import LoadLedger


class Target(ABC):
    """A table without keys, defaults or constraints that is written in bounded batches."""

    def __init__(self, name: str, batch_rows: int):
        self.name = require_valid_table_name(name)
        self.batch_rows = batch_rows

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table with all columns nullable. Raise ``LoadRefused`` if it exists."""

    @abstractmethod
    def drop(self) -> None:
        """Drop the table, including its data and schema, if it exists."""

    def append(self, df: DataFrame) -> int:
        """Append in separately committed batches of at most ``batch_rows``; return the row count."""
        return self.append_batches(assign_batches(df, self.batch_rows))

    def append_in_bulk(self, df: DataFrame) -> int:
        """Like ``append``, but with the largest commits the target supports."""
        return self.append(df)

    @abstractmethod
    def append_once(self, df: DataFrame, delivery_id: str) -> None:
        """Append a delivery idempotently. Retries never duplicate rows, even after a crash."""

    @abstractmethod
    def append_batches(self, batches: Batches) -> int:
        """Like ``append``, but with caller-defined batches. Each batch is committed atomically."""

    @abstractmethod
    def merge(self, changes_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``changes_df``, replacing all existing rows that have a matching key.

        ``changes_df`` must have one row per key; key matching is null-safe. Rows flagged in the
        optional ``REMOVED`` column are applied as deletes. The merge is idempotent.
        """

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def read_in_ranges(self, key_column: str, num_ranges: int) -> DataFrame:
        """Read all rows, split into independent, roughly equal-sized ranges of an integer key."""

    def schema(self) -> StructType:
        return self.read().schema

    def count(self) -> int:
        return self.read().count()

    def count_with_nulls(self) -> tuple[int, int]:
        """Return the row count and the total null count across all columns."""
        df = self.read()
        count_exprs = (F.count(named(name)) for name in df.columns)
        row_count, *non_null_counts = df.agg(F.count("*"), *count_exprs).first()
        return row_count, row_count * len(non_null_counts) - sum(non_null_counts)

    def sample(self, num_rows: int) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows."""
        return self.read().limit(num_rows)

    def require_absent(self) -> None:
        if self.exists():
            raise LoadRefused("target_exists", f"the target {self.name} exists already")

    def _missing(self) -> LoadRefused:
        return LoadRefused("target_missing", f"the target {self.name} does not exist")


class Destination(Protocol):
    """A store of target tables, up to ``tables_at_once`` of which may be loaded concurrently."""

    tables_at_once: int

    def table(self, name: str) -> Target:
        """Return a handle to the named table, whether or not it exists. Reject invalid names."""

    def table_names(self) -> list[str]:
        """Return the names of all existing target tables."""

    def ledger(self) -> LoadLedger:
        """Return the current load ledger for this destination."""
