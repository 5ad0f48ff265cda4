"""A durable log of table loads, needed because an existing target may be only partially loaded.

Each event is encoded in the name of an empty file, so it cannot be partially written, and a single
directory listing gives the status of all tables:

    orders.1.started
    orders.2.loaded.1500.42        1,500 rows, for export task 42
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from tableferry.storage import MetadataFileStore

_STARTED = "started"
_LOADED = "loaded"
_ABANDONED = "abandoned"


class CompletedLoad(NamedTuple):
    table_name: str
    rows: int
    task_id: int | None = None


class LoadLedger:
    """A snapshot of the ledger at construction time, plus events added through this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = MetadataFileStore(spark, folder)
        name_parts = (name.split(".") for name in self._files.names_in(folder))
        events = sorted(
            (int(seq_num), table_name, event)
            for table_name, seq_num, *event in name_parts
            if table_name
        )
        self._latest = {
            table_name: (seq_num, event) for seq_num, table_name, event in events
        }

    def completed(self) -> list[CompletedLoad]:
        return [
            CompletedLoad(table_name, *map(int, payload))
            for table_name, (_, (status, *payload)) in self._latest.items()
            if status == _LOADED
        ]

    def is_unfinished(self, table_name: str) -> bool:
        """Return whether a load started but never ended. If so, it wrote any data in the target."""
        return table_name in self._latest and self._latest[table_name][1] == [_STARTED]

    def start(self, table_name: str) -> None:
        self._add(table_name, _STARTED)

    def complete(self, load: CompletedLoad) -> None:
        self._add(
            load.table_name,
            _LOADED,
            *(str(value) for value in load[1:] if value is not None),
        )

    def abandon(self, table_name: str) -> None:
        """Record that a load ended without leaving a target table."""
        self._add(table_name, _ABANDONED)

    def _add(self, table_name: str, *event: str) -> None:
        seq_num = self._latest.get(table_name, (0,))[0] + 1
        self._files.write(
            f"{self._folder}/{table_name}.{seq_num}.{'.'.join(event)}", ""
        )
        self._latest[table_name] = seq_num, list(event)
