"""Contract tests for all target implementations."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry import VerificationFailed, load
from tableferry.operators.batching import Batches
from tableferry.operators.changes import REMOVED
from tableferry.plans.load import sample_rows
from tests.helpers import assert_rows, frame, get_executed_plan, refused

SCHEMA = "key bigint, text string"
ROWS = [
    (1, "a"),
    (1, "a"),
    (2, ""),
    (3, None),
    (None, " no key\r\n"),
    (-(2**63), "x" * 40_000),
]


def test_create_rejects_existing_target_without_modifying_it(spark, destination):
    target = destination.table("1st")
    report = load(frame(spark, SCHEMA, ROWS), target, sample=10)
    assert (report.staged_rows, report.target_rows, len(report.sample)) == (6, 6, 6)
    with refused("target_exists"):
        load(frame(spark, SCHEMA, ROWS), destination.table("1st"))
    assert_rows(target.read(), ROWS)


def test_replace_overwrites_rows_and_schema(spark, destination):
    target = destination.table("t")
    load(frame(spark, SCHEMA, ROWS), target, "replace")
    report = load(spark.range(25), target, "replace", sample=10)
    assert (report.target_rows, len(report.sample)) == (25, 10)
    assert_rows(target.read(), zip(range(25)))
    assert target.read().schema["id"].nullable


def test_append_requires_existing_target_and_keeps_duplicates(spark, destination):
    target = destination.table("t")
    df = frame(spark, SCHEMA, ROWS)
    with refused("target_missing"):
        load(df, target, "append")
    load(df, target)
    report = load(df.select("text", "key"), destination.table("t"), "append")
    assert (report.staged_rows, report.target_rows) == (6, 12)
    assert_rows(target.read(), ROWS * 2)


def test_empty_input_creates_empty_target(spark, destination):
    target = destination.table("t")
    load(frame(spark, SCHEMA, []), target)
    target.merge(frame(spark, SCHEMA, []), ["key"])
    assert target.exists() and target.read().columns == ["key", "text"]
    assert_rows(target.read_in_ranges("key", 16), [])


def test_all_data_types_round_trip(spark, destination):
    schema = (
        'a smallint, b float, c double, d decimal(38,10), e decimal(5,2), `f."g` date, '
        "h timestamp_ntz, i binary, j array<string>, k struct<town:string>, l boolean"
    )
    large_decimal = Decimal("9" * 28 + ".0000000001")
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (
            1,
            0.5,
            float("nan"),
            large_decimal,
            Decimal("1.50"),
            date(1962, 1, 1),
            dst_gap_ts,
        )
        + (b"\x00", ["", None], {"town": None}, True),
        (None,) * 11,
    ]
    target = destination.table("t")
    load(frame(spark, schema, rows), target)
    assert target.read().dtypes == frame(spark, schema, []).dtypes
    assert_rows(target.read(), rows)


def test_merges_and_appends_apply_in_order(spark, destination, either_join):
    target = destination.table("t")
    load(frame(spark, SCHEMA, ROWS), target)
    changes = [
        (1, "b", False),
        (2, None, True),
        (None, None, True),
        (8, "c", False),
        (9, "", True),
    ]
    for _ in range(2):
        target.merge(frame(spark, f"{SCHEMA}, {REMOVED} boolean", changes), ["key"])
    target.append(frame(spark, SCHEMA, [(1, "later"), (8, "later")]))
    target.merge(frame(spark, SCHEMA, [(2, "back"), (8, "d")]), ["key"])
    assert_rows(
        target.read(),
        [(1, "b"), (1, "later"), (2, "back"), (3, None), (8, "d"), ROWS[-1]],
    )


@pytest.mark.parametrize("ranges", [1, 16])
def test_range_partitioned_read_returns_every_row_once(spark, destination, ranges):
    rows = [
        *ROWS,
        *((n**4, "") for n in range(30)),
        *[(16, "hot")] * 20,
        (2**63 - 1, "last"),
    ]
    target = destination.table("t")
    load(frame(spark, SCHEMA, rows), target)
    assert_rows(target.read_in_ranges("key", ranges), rows)


def test_task_retry_writes_rows_exactly_once(spark, destination):
    def fail_first_attempt(record_batches):
        from pyspark import TaskContext

        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    target = destination.table("t")
    load(
        spark.range(55, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint"),
        target,
    )
    assert_rows(target.read(), zip(range(55)))


def test_missing_rows_fail_verification(spark, folders, monkeypatch):
    target = folders.table("t")
    original_append = target.append
    monkeypatch.setattr(target, "append", lambda df: original_append(df.limit(4)) + 1)
    with pytest.raises(VerificationFailed, match="expected 5 rows, found 4"):
        load(spark.range(5), target)


def test_folder_batches_are_bounded_and_immutable(spark, folders):
    target = folders.table("t")
    load(spark.range(95, numPartitions=2), target)
    original_files = {
        path: path.read_bytes() for path in Path(folders.root).rglob("*.parquet")
    }
    assert max(pq.read_metadata(path).num_rows for path in original_files) == 10
    target.append(spark.range(3))
    target.merge(spark.range(3), ["id"])
    load(spark.range(1), target, "replace")
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_failed_write_leaves_no_partial_batches(spark, folders, monkeypatch):
    target = replace(folders, batch_rows=9_900).table("t")
    original_one_per_task = Batches.one_per_task

    def fail_last_full_batch(batches):
        def write_then_fail(record_batches):
            import time

            for record_batch in record_batches:
                yield record_batch
                if 25_000 in record_batch["id"].to_pylist():
                    time.sleep(3)
                    raise OSError("out of disk")

        return original_one_per_task(batches).mapInArrow(
            write_then_fail, batches.rows.schema
        )

    monkeypatch.setattr(Batches, "one_per_task", fail_last_full_batch)
    with pytest.raises(Exception, match="out of disk"):
        load(spark.range(30_000, numPartitions=1), target)
    batch_counts = dict(target.read().groupBy(F.expr("id div 9900")).count().collect())
    assert batch_counts and batch_counts.items() <= {0: 9_900, 1: 9_900, 3: 300}.items()


def test_append_once_is_idempotent(spark, destination):
    target = destination.table("t")
    load(spark.range(1), target)
    for idempotency_key in ("a-1", "a-2", "a-1"):
        target.append_once(spark.range(12), idempotency_key)
    assert_rows(target.read(), zip([0, *range(12), *range(12)]))
    assert destination.table_names() == ["t"] and "Exchange" not in get_executed_plan(
        target.read()
    )


def test_range_partitioned_read_prunes_files_in_sorted_folder(spark, folders):
    target = replace(folders, commit_per_batch=False).table("t")
    load(spark.range(160, numPartitions=2), target)
    result_df = target.read_in_ranges("id", 16)
    assert get_executed_plan(result_df).count("InMemoryFileIndex(1 paths)") == 16
    assert_rows(result_df, zip(range(160)))


def test_folder_rejects_schema_mismatch(spark, folders):
    target = folders.table("t")
    load(spark.range(1), target)
    with refused("schema_mismatch"):
        target.append(frame(spark, "id int", [(1,)]))


def test_folder_ignores_uncommitted_merge(spark, folders):
    target = folders.table("t")
    load(frame(spark, SCHEMA, ROWS), target)
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS key", "if(id = 3, raise_error('out of disk'), 'new') AS text"
    )
    with pytest.raises(Exception, match="out of disk"):
        target.merge(failing_df, ["key"])
    assert_rows(target.read(), ROWS)
    target.merge(frame(spark, SCHEMA, [(1, "b")]), ["key"])
    assert_rows(target.read(), [(1, "b"), *ROWS[2:]])


def test_folder_compacts_on_merge_threshold_or_merge_key_change(spark, folders):
    target = replace(folders, merges_before_compaction=2).table("t")
    load(frame(spark, SCHEMA, [(0, "a")]), target)
    for key in (1, 2, 0):
        target.merge(frame(spark, SCHEMA, [(key, f"v{key}")]), ["key"])
    target.merge(frame(spark, SCHEMA, [(5, "v1")]), ["text"])
    assert sorted(path.name for path in Path(folders.root, "t").iterdir()) == [
        "v1",
        "v2",
        "v3",
    ]
    assert_rows(target.read(), [(0, "v0"), (5, "v1"), (2, "v2")])


def test_sample_rows_applies_limit_and_ordering(spark):
    df = spark.range(30).select((-F.col("id")).alias("key"))
    assert sample_rows(df).count() == 10
    assert_rows(sample_rows(df, 2, order_by="key"), [(-29,), (-28,)])
