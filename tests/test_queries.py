"""Tests for each built-in job against its reference SQL or expected invariants."""

import importlib
import math
from collections import Counter

import duckdb
import pytest

from tableferry.queries import all_jobs
from tableferry.queries.audits_sql import PROFILE_STAGED_COLUMNS
from tableferry.queries.exports_sql import AWAIT_EXPORT_COMPLETION
from tableferry.queries.shared_sql import VALIDATED_CELLS
from tests.helpers import arrow_rows, comparable, get_executed_plan, collect_rows

JOBS = all_jobs()
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(name):
    sql_module = importlib.import_module(f"{JOBS[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def tables(data_dir):
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.fixture
def run(spark, data_dir):
    def run_job(name):
        result_df = JOBS[name](spark, str(data_dir))
        assert not [
            op for op in NON_SCALABLE_OPERATORS if op in get_executed_plan(result_df)
        ]
        return result_df

    return run_job


def to_row_multiset(table):
    """Return rows as a multiset, rounding floats since Spark and DuckDB means can differ slightly."""
    rows = (
        [float(f"{value:.13g}") if isinstance(value, float) else value for value in row]
        for row in arrow_rows(table)
    )
    return Counter(map(comparable, rows))


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(run, tables, name):
    actual = run(name).toArrow()
    expected = tables.sql(get_reference_sql(name)).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert to_row_multiset(actual) == to_row_multiset(expected)


def test_write_batches_cover_all_postings_within_row_limit(run, tables):
    record_ids, batches, batch_counts = zip(*collect_rows(run("assign_write_batches")))
    staged_ids = tables.sql("SELECT record_id FROM staged_postings").fetchall()
    assert sorted(zip(record_ids)) == sorted(staged_ids)
    assert set(batch_counts) == {len(staged_ids) // 9_900 + 1}
    assert (
        set(batches) <= set(range(batch_counts[0]))
        and max(Counter(batches).values()) <= 9_900
    )


def test_sample_is_subset_of_target_rows(run, tables):
    sample = to_row_multiset(run("sample_target_rows").toArrow())
    assert sample.total() == 10
    assert sample <= to_row_multiset(
        tables.sql("FROM target_accounts").to_arrow_table()
    )


def test_samples_every_staging_location(run, tables):
    records = tables.sql(
        "SELECT record_id, location, file_name, record_text FROM staged_records "
        "WHERE record_text <> ''"
    ).fetchall()
    sample = collect_rows(run("sample_records_per_table"))
    assert Counter(sample) <= Counter(records)
    counts = Counter(record[1] for record in records)
    assert Counter(row[1] for row in sample) == {
        location: min(n, 100) for location, n in counts.items()
    }


def test_cardinality_estimates_are_within_tolerance(run, tables):
    exact_counts = tables.sql(
        "SELECT table_name, ordinal, records - nulls, distinct_values "
        f"FROM ({PROFILE_STAGED_COLUMNS})"
    ).fetchall()
    estimates = collect_rows(run("estimate_column_cardinality").drop("column_name"))
    for actual, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_split_points_partition_accounts_evenly(run, tables):
    keys = sorted(tables.sql("SELECT account_id FROM source_accounts").fetchall())
    splits = sorted(collect_rows(run("estimate_split_points")))
    assert [split_no for split_no, *_ in splits] == list(range(1, 16))
    for split_no, bound, total_rows in splits:
        assert total_rows == len(keys)
        assert (
            abs(keys.index((bound,)) + 1 - total_rows * split_no / 16)
            <= total_rows / 1000 + 1
        )


def test_predicts_durations_for_all_holdout_tasks(run, tables):
    holdout = tables.sql(
        "SELECT task_id, CASE WHEN outcome = 'ready' AND wait_seconds > 0 THEN wait_seconds END "
        f"FROM ({AWAIT_EXPORT_COMPLETION}) JOIN export_tasks USING (task_id) "
        "WHERE started_at >= '2025-02-15'"
    ).fetchall()
    predictions = collect_rows(run("predict_export_duration"))
    assert sorted(row[:2] for row in predictions) == sorted(holdout)
    assert all(0 < row[2] < math.inf for row in predictions)
    errors = run("evaluate_duration_forecast").first()
    assert errors.model_error <= 0.5 * errors.baseline_error


def test_detects_shifts_in_records_with_extra_fields_and_many_parse_failures(
    run, tables
):
    extra_field_rows = tables.sql(
        f"WITH {VALIDATED_CELLS} SELECT table_name, record_id, count(*) FILTER (nulled) "
        "FROM judged_cells JOIN records USING (record_id) "
        "GROUP BY table_name, record_id HAVING max(len(fields)) > count(*) + 1"
    ).fetchall()
    clearly_shifted = {
        (table, record_id)
        for table, record_id, nulled in extra_field_rows
        if nulled >= 3
    }
    flagged = set(
        collect_rows(run("detect_shifted_fields").select("table_name", "record_id"))
    )
    assert clearly_shifted and clearly_shifted <= flagged <= {
        row[:2] for row in extra_field_rows
    }
