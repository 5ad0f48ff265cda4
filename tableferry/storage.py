"""Shared cluster storage for work directories, metadata files and intermediate results.

Data that must survive executor loss is written under ``spark.checkpoint.dir``, in one directory
per application. The library only deletes intermediate tables that it wrote in the same run and no
longer needs; use the storage system's lifecycle rules to expire old directories.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass, replace
from functools import cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tableferry.functions.names import quote_identifier
from tableferry.session import settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SLOT_BYTES = 8


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks of the session run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running locally."""
    if (
        root := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tableferry-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/tableferry/{app_id}/{label}-{uuid.uuid4().hex}"


def literal_path(uri: str) -> str:
    """Decode a URI from a file listing and escape it so Spark does not treat it as a glob."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(uri))


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet under the shared root and read it back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. A checkpoint,
    however, does not support column pruning and retains the planner's size estimate, which
    iterative joins multiply until planning takes hours.
    """
    return _materialize_to(new_work_folder(frame.sparkSession, "interim"), frame)


def _materialize_to(path: str, frame: DataFrame) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    def part(self, condition: Column, *columns: str) -> MaterializedFrame:
        """Filter rows and select columns, keeping the original metrics as upper bounds."""
        return replace(self, frame=self.frame.filter(condition).select(*columns))

    def renamed(self, **new_names: str) -> MaterializedFrame:
        names = (new_names.get(name, name) for name in self.frame.columns)
        return replace(self, frame=self.frame.toDF(*names))


def pin(frame: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize ``frame`` and collect its row count and size in the same pass.

    ``metrics`` are additional aggregates to collect. The size refers to the uncompressed values.
    """
    return _materialize_with_metrics(
        new_work_folder(frame.sparkSession, "interim"), frame, metrics
    )


class ScratchSpace:
    """Context manager that cleans up large intermediate tables to free disk space.

    A table's shuffle files are released as soon as it is written, since nothing is recomputed
    from them. All tables except those created by ``result`` are deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[tuple[MaterializedFrame, str]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*(table for table, _ in self._written))

    def pin(self, frame: DataFrame, **metrics: Column) -> MaterializedFrame:
        directory = new_work_folder(self._spark, "scratch")
        with settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            table = _materialize_with_metrics(directory, frame, metrics)
        self._written.append((table, directory))
        return table

    def result(self, frame: DataFrame) -> MaterializedFrame:
        """Materialize a table that is retained after the context exits."""
        with settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return pin(frame)

    def discard(self, *tables: MaterializedFrame) -> None:
        """Delete tables created by ``pin`` without waiting for the context to exit."""
        for table, directory in list(self._written):
            if any(table is to_delete for to_delete in tables):
                path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(directory)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )
                self._written.remove((table, directory))


def _materialize_with_metrics(
    path: str, frame: DataFrame, metrics: dict[str, Column]
) -> MaterializedFrame:
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.expr("count(*) AS _rows"),
        F.expr(f"sum({_row_size_expr(frame.schema)}) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized_df = _materialize_to(path, observed_df)
    stats = dict(observation.get)
    return MaterializedFrame(
        materialized_df, stats.pop("_rows"), stats.pop("_bytes") or 0, stats
    )


def _row_size_expr(schema: StructType) -> str:
    size_exprs = [f"{_SLOT_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        quoted_name = quote_identifier(field.name)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"coalesce(octet_length(CAST({quoted_name} AS STRING)), 0)"
            )
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted_name}), 0)")
    return _balanced_sum(size_exprs)


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree; a chain of hundreds of terms overflows the analyzer."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


class MetadataFileStore:
    """Reads and writes small marker and definition files on any file system Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path as it appears in file listings: with a scheme and no trailing slash."""
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, path: str) -> list[str]:
        """Return the entry names directly under ``path``, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        ]

    def read(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, text: str, overwrite: bool = False) -> None:
        stream = self._files.create(self._path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
