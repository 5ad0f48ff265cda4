"""Streaming tests for out-of-order events, duplicates and crashes before checkpointing."""

from datetime import datetime, timedelta
from functools import partial
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tableferry import CatalogEntry, CollectedExports, load
from tableferry.operators.changes import to_initial_snapshot
from tableferry.operators.conform import DeclaredColumn, plan_columns
from tableferry.plans.workflow import finish_tasks
from tableferry.sources.folder_target import FolderTarget
from tableferry.streaming import loads, monitors
from tableferry.streaming.runner import run_available_now, merge_into, replay
from tableferry.streaming.workflow import launch_loads
from tests import test_exports, test_reconcile
from tests.helpers import (
    LANDED_AT,
    POLLS_SCHEMA,
    STAGED_SCHEMA,
    assert_rows,
    make_catalog_dfs,
    frame,
    make_staged_df,
    make_tasks_and_polls,
)

# This hour falls in the daylight saving time gap in the session time zone.
HOUR = datetime(2024, 3, 10, 2)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a streaming job on each input batch, crashing and restarting after the second write."""

    def run_job(job, target, schema, batches, method="merge"):
        original_write = getattr(target, method)
        write_counter = count(1)

        def write_then_crash(*args):
            original_write(*args)
            if next(write_counter) == 2:
                raise ConnectionError("the machine is gone")

        monkeypatch.setattr(target, method, write_then_crash)
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = str(tmp_path / "progress")
        for batch_number, rows in enumerate(batches, start=1):
            frame(spark, schema, rows).write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(schema).parquet(input_dir)
            if batch_number == 2:
                with pytest.raises(
                    StreamingQueryException, match="the machine is gone"
                ):
                    run_available_now(job(stream_df, target), checkpoint_dir)
            run_available_now(job(stream_df, target), checkpoint_dir)
        return target.read()

    return run_job


def test_merges_cdc_stream_into_snapshot(spark, destination, feed):
    source_rows = test_reconcile.SOURCE
    change_log = test_reconcile.random_change_log()
    target = destination.table("t")
    load(to_initial_snapshot(frame(spark, test_reconcile.SCHEMA, source_rows)), target)
    result_df = feed(
        lambda stream_df, target: loads.merge_change_stream(stream_df, target, "key"),
        target,
        test_reconcile.LOG_SCHEMA,
        [change_log[:100], change_log[100:], change_log[:100]],
    )
    assert_rows(result_df, test_reconcile.replay_change_log(source_rows, change_log))


def test_loads_records_exactly_once(destination, feed):
    entry = CatalogEntry("t", "here", (DeclaredColumn("record_id", "int"),))
    lines = [
        ("here", "I,1.5"),
        ("here", ""),
        ("there", "I,2"),
        ("here", "I,1.5"),
        ("here", "D"),
    ]
    rows = [
        (n, LANDED_AT, location, "f", line) for n, (location, line) in enumerate(lines)
    ]
    result_df = feed(
        lambda stream_df, target: loads.load_records(stream_df, entry, target),
        destination.table("t"),
        STAGED_SCHEMA,
        [rows[:3], rows[3:]],
        method="append_once",
    )
    assert_rows(result_df, [(1,), (1,), (None,)])


def test_tracks_export_status(folders, feed):
    polls = test_exports.POLLS
    expected = [
        (
            history[0][1],
            *history[-1][3:],
            test_exports.POLL_OUTCOMES[history[-1][3:]],
            history[0][2],
            history[-1][2],
        )
        for history in filter(None, map(test_exports.history, range(150)))
    ]
    batches = [polls[:300], polls[300:], polls[:100]]
    status_df = feed(monitors.watch_exports, folders.table("t"), POLLS_SCHEMA, batches)
    assert_rows(status_df, expected)


def test_aggregates_replication_lag_by_hour(folders, feed):
    def make_change(seq, op, minute, lag_seconds):
        committed_at = HOUR + timedelta(minutes=minute)
        return seq, op, committed_at, committed_at + timedelta(seconds=lag_seconds)

    batches = [
        [make_change(4, "U", 60 * 24 * 9, 1), make_change(1, "I", 0, 0.25)],
        [make_change(2, "D", 59, 7200), make_change(1, "I", 0, 0.25)],
        [make_change(3, "u", 30, -5), make_change(2, "D", 59, 7200)] * 100,
    ]
    schema = "change_seq bigint, op string, committed_at timestamp_ntz, landed_at timestamp_ntz"
    assert_rows(
        feed(monitors.watch_replication_lag, folders.table("t"), schema, batches),
        [
            (HOUR, 3, 1, 0, 1, 7200.25 / 3, 7200.0),
            (HOUR + timedelta(9), 1, 0, 1, 0, 1.0, 1.0),
        ],
    )


def test_counts_conversion_errors_by_hour_and_column(folders, feed):
    column_plans = plan_columns([("units", "int"), ("due", "date"), ("note", "string")])
    next_hour = HOUR + timedelta(hours=1)
    late_row = (next_hour - timedelta(microseconds=1), "", None, "x")
    result_df = feed(
        lambda stream_df, target: monitors.monitor_conversion_errors(
            stream_df, column_plans, target
        ),
        folders.table("t"),
        "landed_at timestamp_ntz, units string, due string, note string",
        [
            [(next_hour, "1", "x", "x")],
            [late_row, (HOUR, "1.5", None, None)],
            [late_row],
        ],
    )
    assert_rows(
        result_df,
        [
            (HOUR, "units", 3, 3, 2),
            (HOUR, "due", 3, 0, 0),
            (next_hour, "units", 1, 1, 0),
            (next_hour, "due", 1, 1, 1),
        ],
    )


def test_launches_each_terminal_task_once(spark, folders, feed):
    tasks_df = frame(
        spark,
        "task_id bigint, started_at timestamp_ntz",
        [(n, HOUR) for n in (1, 2, 3)],
    )
    launches = []

    def fake_finish_tasks(terminal_df):
        launches.append(sorted(row.task_id for row in terminal_df.collect()))
        table_name = F.lit("t").alias("table_name")
        loaded_rows = F.col("wait_seconds").alias("loaded_rows")
        return terminal_df.select("task_id", table_name, "outcome", loaded_rows)

    batches = [
        [
            (1, 1, HOUR, "stopped", 100),
            (2, 2, HOUR, "running", 100),
            (3, 3, HOUR, None, None),
        ],
        [
            (1, 1, HOUR, "stopped", 100),
            (4, 2, HOUR, "failed", 0),
            (5, 9, HOUR, "failed", 0),
        ],
        [(6, 1, HOUR, "failed", 0), (7, 2, HOUR, "stopped", 100)],
    ]
    status_df = feed(
        lambda polls_df, status_table: launch_loads(
            polls_df, tasks_df, fake_finish_tasks, status_table
        ),
        folders.table("t"),
        POLLS_SCHEMA,
        batches,
    )
    assert launches == [[1], [2]]
    assert_rows(status_df, [(1, "t", "ready", 0, HOUR), (2, "t", "failed", 0, HOUR)])


def test_recovers_outcomes_after_crash_before_status_write_and_retries_failed_loads(
    spark, folders, tmp_path, monkeypatch
):
    exports = [("good", "stopped", 1), ("good", "stopped", 2), ("shaky", "stopped", 1)]
    tasks_df, polls_df = make_tasks_and_polls(spark, exports)
    files = {("good", "f"): ["I,1"], ("shaky", "f"): ["I,2"]}
    staged_exports = CollectedExports(make_staged_df(spark, files))
    catalog = make_catalog_dfs(spark, good=[("n", "int")], shaky=[("n", "int")])
    status_table = folders.table("board")
    input_dir = str(tmp_path / "inbox")
    original_append = FolderTarget.append

    def run_workflow():
        finish_fn = partial(
            finish_tasks, exports=staged_exports, catalog=catalog, destination=folders
        )
        stream_df = spark.readStream.schema(POLLS_SCHEMA).parquet(input_dir)
        run_available_now(
            launch_loads(stream_df, tasks_df, finish_fn, status_table),
            str(tmp_path / "progress"),
        )
        return status_table.read().select("task_id", "outcome", "loaded_rows")

    def append_with_data_loss(target, df):
        return original_append(target, df.filter(F.lit(target.name != "shaky")))

    polls_df.write.parquet(input_dir)
    final_outcomes = [(0, "loaded", 1), (1, "target_exists", None)]
    with monkeypatch.context() as append_patch:
        append_patch.setattr(FolderTarget, "append", append_with_data_loss)
        with monkeypatch.context() as merge_patch, pytest.raises(
            StreamingQueryException, match="gone"
        ):
            merge_patch.setattr(
                status_table,
                "merge",
                Mock(side_effect=ConnectionError("the machine is gone")),
            )
            run_workflow()
        assert_rows(run_workflow(), [*final_outcomes, (2, "load_failed", None)])
    polls_df.write.mode("append").parquet(input_dir)
    assert_rows(run_workflow(), [*final_outcomes, (2, "loaded", 1)])


@pytest.mark.parametrize("minutes", [[], [5, 5], [0, 1, 50, 99, None]])
def test_replay_delivers_every_row(spark, folders, minutes):
    rows = [
        (n, None if m is None else HOUR + timedelta(minutes=m))
        for n, m in enumerate(minutes)
    ]
    target = folders.table("t")
    events_df = frame(spark, "n int, at timestamp_ntz", rows)
    replay(events_df, "at", lambda stream_df: merge_into(stream_df, target, ["n"]))
    assert_rows(target.read(), rows)
