"""Fetch records for the exports that are ready to load, without scanning the others."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup
from tableferry.session import create_small_df
from tableferry.sources.large_files import BlockReader
from tableferry.storage import MetadataFileStore, pin

# Maximum number of locations to push down as a filter so the scan can skip the rest.
_MAX_FILTER_LOCATIONS = 100


class FetchResult(NamedTuple):
    """Staged records, if any, and the locations with a file truncated inside a quoted field."""

    staged: DataFrame | None
    cut_off: Sequence[str] = ()


class ExportSource(Protocol):
    def fetch(self, tables: DataFrame) -> FetchResult:
        """Return all records for each ``location`` in ``tables``. May include other records."""


class CollectedExports:
    """Export source backed by a single DataFrame. Its distinct locations are computed once."""

    def __init__(self, staged: DataFrame):
        self._staged = staged
        self._locations = pin(staged.select("location").distinct())

    def fetch(self, tables: DataFrame) -> FetchResult:
        matched_df = lookup(
            tables.select("location"), self._locations, "location", "semi"
        )
        locations = [row.location for row in matched_df.head(_MAX_FILTER_LOCATIONS + 1)]
        if len(locations) > _MAX_FILTER_LOCATIONS:
            return FetchResult(self._staged)
        return FetchResult(
            self._staged.filter(F.col("location").isin(locations))
            if locations
            else None
        )


class ExportFolders:
    """Export source that rereads the CSV files in each table's folder on every fetch.

    Supports LF and CRLF. A file in a subfolder is assigned to its nearest ancestor location and
    keeps the subfolder in its ``file_name``. Missing folders yield no records.
    """

    def fetch(self, tables: DataFrame) -> FetchResult:
        spark = tables.sparkSession
        locations = (
            row.location for row in tables.select("location").toLocalIterator()
        )
        uri_aliases = _find_existing_folders(spark, locations)
        if not uri_aliases:
            return FetchResult(None)
        reader = BlockReader(spark, sorted(uri_aliases))

        def resolve_folder(folder: str) -> Iterable[tuple[str, str, str]]:
            root = folder
            while root and root not in uri_aliases:
                root = root.rpartition("/")[0]
            return (
                (folder, location, folder[len(root) + 1 :])
                for location in uri_aliases[root]
            )

        folder_rows = (
            row
            for folder in set(map(_parent_folder, reader.paths))
            for row in resolve_folder(folder)
        )
        text = F.col("record_text")
        without_cr = F.when(
            text.endswith("\r"), F.left(text, F.length(text) - 1)
        ).otherwise(text)
        staged = lookup(
            reader.records().withColumnRenamed("location", "folder"),
            create_small_df(
                spark, folder_rows, "folder string, location string, subfolder string"
            ),
            "folder",
        ).select(
            "record_id",
            "landed_at",
            "location",
            F.concat("subfolder", "file_name").alias("file_name"),
            without_cr.alias("record_text"),
        )
        truncated = {
            loc
            for path in reader.cut_off
            for _, loc, _ in resolve_folder(_parent_folder(path))
        }
        return FetchResult(staged, sorted(truncated))


def _find_existing_folders(
    spark: SparkSession, locations: Iterable[str]
) -> dict[str, set[str]]:
    """Map each existing folder's full URI to its location aliases, listing each parent once."""
    by_parent = defaultdict(lambda: defaultdict(set))
    for location in locations:
        parent, slash, name = location.rstrip("/").rpartition("/")
        is_root = parent.endswith(":/") or not slash
        by_parent[location if is_root else parent + slash]["" if is_root else name].add(
            location
        )
    uri_aliases = defaultdict(set)
    for parent, requested in by_parent.items():
        store = MetadataFileStore(spark, parent)
        for name in requested.keys() & (
            ["", *store.names_in(parent)] if store.exists(parent) else []
        ):
            uri_aliases[store.qualified(parent + name).rstrip("/")] |= requested[name]
    return dict(uri_aliases)


def _parent_folder(path: str) -> str:
    return unquote(path[: path.rindex("/") + 1])
