"""Target tables stored as Parquet folders, for migration dry runs or data lake loads.

    <root>/<table>/v1/_schema.json              marks the table as existing
    <root>/<table>/v1/appended/_step=1/         one file per batch
    <root>/<table>/v1/merged/_step=2/           changed rows, committed once _key.json is written
    <root>/<table>/v1/delivered/_step=3/        a delivery, committed once receipts/3-<id> exists
    <root>/<table>/v1/_dropped                  drop marker; recreating the table starts v2

Storage is append-only and merge-on-read. A merge writes only the changed rows, which supersede
older rows with the same key when the table is read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    StructField,
    StructType,
)

from tableferry.errors import LoadRefused
from tableferry.functions.names import TABLE_NAME_PATTERN, named
from tableferry.operators.batching import BATCH_COLUMN, BATCH_ROWS, Batches
from tableferry.operators.changes import REMOVED
from tableferry.operators.joins import lookup
from tableferry.operators.key_ranges import scan_in_ranges
from tableferry.sources.ledger import LoadLedger
from tableferry.sources.target import Target
from tableferry.storage import MetadataFileStore

# Compact a table after this many merges to keep reads cheap.
MERGES_BEFORE_COMPACTION = 200

_STEP = "_step"


@dataclass(frozen=True)
class FolderDestination:
    """A shared folder with one subfolder per table.

    By default, each batch is committed separately, as in a database. With ``commit_per_batch``
    disabled, each task commits all its rows at once, which avoids a shuffle and suits tables that
    will stay in a data lake.
    """

    spark: SparkSession
    root: str
    batch_rows: int = BATCH_ROWS
    merges_before_compaction: int = MERGES_BEFORE_COMPACTION
    tables_at_once: int = 8
    commit_per_batch: bool = True

    def table(self, name: str) -> FolderTarget:
        return FolderTarget(self, name)

    def table_names(self) -> list[str]:
        folders = MetadataFileStore(self.spark, self.root).names_in(self.root)
        names = (name for name in folders if re.fullmatch(TABLE_NAME_PATTERN, name))
        return [name for name in names if self.table(name).exists()]

    def ledger(self) -> LoadLedger:
        return LoadLedger(self.spark, f"{self.root}/load-ledger")


class FolderTarget(Target):
    def __init__(self, destination: FolderDestination, name: str):
        super().__init__(name, destination.batch_rows)
        self._destination = destination
        self._spark = destination.spark
        self._folder = f"{destination.root}/{name}"
        self._files = MetadataFileStore(destination.spark, destination.root)

    def exists(self) -> bool:
        return self._live_version() is not None

    def create(self, schema: StructType) -> None:
        self.require_absent()
        self._files.write(
            f"{self._new_version()}/_schema.json", schema.toNullable().json()
        )

    def drop(self) -> None:
        if version_dir := self._live_version():
            self._files.write(f"{version_dir}/_dropped", "")

    def append(self, df: DataFrame) -> int:
        if not self._destination.commit_per_batch:
            return self.append_in_bulk(df)
        return super().append(_align_to_schema(df, self.schema()))

    def append_in_bulk(self, df: DataFrame) -> int:
        version_dir, schema = self._definition()
        observation = Observation()
        observed_df = _align_to_schema(df, schema).observe(
            observation, F.count("*").alias("rows")
        )
        self._write_batches(observed_df, self._new_step(version_dir, "appended"))
        return observation.get["rows"]

    def append_batches(self, batches: Batches) -> int:
        return sum(
            self.append_in_bulk(wave.one_per_task().drop(BATCH_COLUMN))
            for wave in batches.waves()
        )

    def append_once(self, df: DataFrame, delivery_id: str) -> None:
        version_dir, schema = self._definition()
        if delivery_id not in self._deliveries(version_dir):
            step_dir = self._new_step(version_dir, "delivered")
            self._write_batches(_align_to_schema(df, schema), step_dir)
            self._files.write(
                f"{version_dir}/receipts/{step_dir.rpartition('=')[2]}-{delivery_id}",
                "",
            )

    def merge(self, changes_df: DataFrame, key_columns: Sequence[str]) -> None:
        version_dir, schema = self._definition()
        merge_dirs = self._merges(version_dir)
        if merge_dirs and (
            len(merge_dirs) >= self._destination.merges_before_compaction
            or self._key_of(merge_dirs[0]) != list(key_columns)
        ):
            self.compact()
            version_dir, schema = self._definition()
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        step_dir = self._new_step(version_dir, "merged")
        self._write_batches(
            _align_to_schema(changes_df, _add_field(schema, REMOVED, BooleanType())),
            step_dir,
        )
        self._files.write(f"{step_dir}/_key.json", json.dumps(list(key_columns)))

    def compact(self) -> None:
        """Rewrite the current rows as a new version, which becomes active once fully written."""
        df, version_dir = self.read(), self._new_version()
        self._write_batches(df, self._new_step(version_dir, "appended"))
        self._files.write(f"{version_dir}/_schema.json", df.schema.json())

    def read(self) -> DataFrame:
        version_dir, schema = self._definition()
        columns = [named(name) for name in schema.fieldNames()]
        append_dirs = self._steps(version_dir, "appended")
        merge_dirs = self._merges(version_dir)
        appended_df = self._scan(schema, f"{version_dir}/appended", append_dirs)
        if delivery_dirs := list(self._deliveries(version_dir).values()):
            appended_df = appended_df.union(
                self._scan(schema, f"{version_dir}/delivered", delivery_dirs)
            )
        if not merge_dirs:
            return appended_df.select(*columns)
        key_columns = self._key_of(merge_dirs[0])
        changes_df = self._scan(
            _add_field(schema, REMOVED, BooleanType()),
            f"{version_dir}/merged",
            merge_dirs,
        )
        # If the table has only received merges, a key seen once has no older rows to supersede.
        last_merge_df = (
            changes_df.groupBy(*map(named, key_columns))
            .agg(F.max(_STEP).alias("_last_merge"), F.count("*").alias("_merges"))
            .filter(F.lit(bool(append_dirs or delivery_dirs)) | (F.col("_merges") > 1))
            .drop("_merges")
        )
        stored_df = appended_df.unionByName(
            changes_df.filter(~F.col(REMOVED)).drop(REMOVED)
        )
        is_current = F.expr(f"_last_merge IS NULL OR {_STEP} >= _last_merge")
        joined_df = lookup(
            stored_df, last_merge_df, key_columns, "left", null_safe=True
        )
        return joined_df.filter(is_current).select(*columns)

    def schema(self) -> StructType:
        return self._definition()[1]

    def read_in_ranges(self, key_column: str, num_ranges: int) -> DataFrame:
        """Read by key range. Ranges use separate files if loaded in key order and never merged."""
        if self._merges(self._definition()[0]):
            return self.read().repartitionByRange(num_ranges, named(key_column))
        return scan_in_ranges(self.read(), key_column, num_ranges)

    def _write_batches(self, df: DataFrame, step_dir: str) -> None:
        """Write batch-sized files using ``maxRecordsPerFile``, avoiding a count or shuffle.

        The v2 committer publishes a task's files as soon as it ends, independently of other tasks.
        A retried task reuses the same file names.
        """
        writer = df.write.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        writer.option("maxRecordsPerFile", self.batch_rows).parquet(step_dir)

    def _scan(
        self, schema: StructType, base_path: str, step_dirs: list[str]
    ) -> DataFrame:
        reader = self._spark.read.schema(_add_field(schema, _STEP, IntegerType()))
        return (
            reader.option("basePath", base_path).parquet(*step_dirs)
            if step_dirs
            else reader.parquet()
        )

    def _definition(self) -> tuple[str, StructType]:
        version_dir = self._live_version()
        if version_dir is None:
            raise self._missing()
        schema_json = json.loads(self._files.read(f"{version_dir}/_schema.json"))
        return version_dir, StructType.fromJson(schema_json)

    def _live_version(self) -> str | None:
        for version in reversed(self._numbers(self._folder, "v")):
            version_dir = f"{self._folder}/v{version}"
            if self._files.exists(f"{version_dir}/_schema.json"):
                return (
                    None
                    if self._files.exists(f"{version_dir}/_dropped")
                    else version_dir
                )
        return None

    def _new_version(self) -> str:
        return f"{self._folder}/v{max(self._numbers(self._folder, 'v'), default=0) + 1}"

    def _steps(self, version_dir: str, step_type: str) -> list[str]:
        steps = self._numbers(f"{version_dir}/{step_type}", f"{_STEP}=")
        return [f"{version_dir}/{step_type}/{_STEP}={step}" for step in steps]

    def _new_step(self, version_dir: str, step_type: str) -> str:
        folders = (
            f"{version_dir}/{subdir}" for subdir in ("appended", "merged", "delivered")
        )
        existing_steps = [
            step for folder in folders for step in self._numbers(folder, f"{_STEP}=")
        ]
        return f"{version_dir}/{step_type}/{_STEP}={max(existing_steps, default=0) + 1}"

    def _merges(self, version_dir: str) -> list[str]:
        step_dirs = self._steps(version_dir, "merged")
        return [
            step_dir
            for step_dir in step_dirs
            if self._files.exists(f"{step_dir}/_key.json")
        ]

    def _deliveries(self, version_dir: str) -> dict[str, str]:
        receipts = (
            name.split("-", 1)
            for name in self._files.names_in(f"{version_dir}/receipts")
        )
        return {
            delivery_id: f"{version_dir}/delivered/{_STEP}={step}"
            for step, delivery_id in receipts
        }

    def _key_of(self, merge_dir: str) -> list[str]:
        return json.loads(self._files.read(f"{merge_dir}/_key.json"))

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        suffixes = (name.removeprefix(prefix) for name in self._files.names_in(folder))
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def _add_field(schema: StructType, name: str, data_type: DataType) -> StructType:
    return StructType([*schema, StructField(name, data_type)])


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``. Reject mismatches, which would break later reads."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if dict(df.dtypes) != expected_types:
        raise LoadRefused(
            "schema_mismatch", f"the target has {expected_types}, not {dict(df.dtypes)}"
        )
    return (
        df
        if df.columns == list(expected_types)
        else df.select(*map(named, expected_types))
    )
