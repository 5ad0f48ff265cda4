"""Tests for the duration forecast and field shift detection models, evaluated on held-out data."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from tableferry.operators.durations import forecast_durations
from tableferry.operators.shifts import detect_shifted_records
from tests import models
from tests.helpers import (
    POLLS_SCHEMA,
    assert_rows,
    make_catalog_dfs,
    frame,
    collect_rows,
    make_staged_df,
)

TASKS_SCHEMA = (
    "task_id bigint, started_at timestamp_ntz, worker_class string, lob_mode string, "
    "estimated_rows bigint, avg_row_bytes int"
)
CUTOFF = date(2025, 2, 15)
EARLIER = datetime(2025, 2, 14, 23, 59)
LATER = datetime(2025, 2, 15)
EDGE_CASE_TASKS = [
    (LATER, None, None, None, None, None),
    (LATER, "unheard of", "none", 2**63 - 1, 2**31 - 1, None),
    (LATER, "small", "full", 0, -1, 0),
]


def random_tasks(count, started_at, seed):
    rng = random.Random(seed)
    for _ in range(count):
        worker, speed = rng.choice([("small", 1), ("medium", 2), ("large", 5)])
        lob_mode, slowdown = rng.choice([("none", 1), ("full", 3)])
        row_count, row_bytes = int(rng.lognormvariate(13, 1.3)), rng.randint(50, 500)
        seconds = int(
            60
            + row_count
            * row_bytes
            * slowdown
            / speed
            / 5e5
            * rng.lognormvariate(0, 0.2)
        )
        features = [
            None if rng.random() < 0.04 else x
            for x in (worker, lob_mode, row_count, row_bytes)
        ]
        yield started_at, *features, seconds


def run_forecast(spark, tasks):
    """Forecast durations for task tuples whose last field is seconds elapsed (None if unfinished)."""
    polls = [
        (n, n, task[0] + timedelta(seconds=task[-1]), "stopped", 100)
        for n, task in enumerate(tasks)
        if task[-1] is not None
    ]
    tasks_df = frame(
        spark, TASKS_SCHEMA, [(n, *task[:-1]) for n, task in enumerate(tasks)]
    )
    return forecast_durations(tasks_df, frame(spark, POLLS_SCHEMA, polls), CUTOFF)


def test_forecast_beats_median_baseline_without_label_leakage(spark):
    train = list(random_tasks(200, EARLIER, 1))
    holdout = list(random_tasks(200, LATER, 2))
    model, predictions_df = run_forecast(spark, train + holdout + EDGE_CASE_TASKS)
    finished_count, model_error, baseline_error = model.errors(predictions_df).first()
    assert finished_count == 200 and model_error < 0.4 * baseline_error
    predicted = dict(collect_rows(predictions_df.drop("actual_seconds")))
    assert len(predicted) == 203 and all(
        0 < seconds < math.inf for seconds in predicted.values()
    )
    _, unlabeled_df = run_forecast(
        spark, train + [(*task[:-1], None) for task in holdout] + EDGE_CASE_TASKS
    )
    assert dict(collect_rows(unlabeled_df.drop("actual_seconds"))) == pytest.approx(
        predicted
    )


def test_forecast_extrapolates_beyond_training_range(spark):
    train = list(random_tasks(200, EARLIER, 1))
    max_rows = max(task[3] or 0 for task in train)
    holdout = [
        (LATER, "small", "none", max_rows * scale, 500, None)
        for scale in (1, 100, 10_000)
    ]
    seconds = [
        row[2] for row in sorted(collect_rows(run_forecast(spark, train + holdout)[1]))
    ]
    assert all(
        30 < longer / shorter < 1000 for shorter, longer in zip(seconds, seconds[1:])
    )


@pytest.mark.parametrize(
    "durations, expected", [([], None), ([0], None), ([90], 90), ([9, 9], 9)]
)
def test_forecast_with_insufficient_training_data(spark, durations, expected):
    train = [(EARLIER, "small", "none", 10, 10, seconds) for seconds in durations]
    _, predictions_df = run_forecast(spark, train + EDGE_CASE_TASKS)
    assert_rows(predictions_df.drop("task_id"), [(None, expected)] * 3)


def test_forecast_with_constant_features(spark):
    train = [(EARLIER, None, None, None, None, seconds) for seconds in (10, 1000)]
    _, predictions_df = run_forecast(spark, train + EDGE_CASE_TASKS[:1])
    assert predictions_df.first().predicted_seconds == pytest.approx(100, rel=0.01)


def random_invoice(rng):
    """Generate a synthetic invoice with occasional empty or invalid values but no field shift."""
    day = date(2024, 1, 1) + timedelta(rng.randrange(365))
    values = [
        f"{rng.randrange(10**9, 10**10)}.0000000000",
        f"{rng.uniform(1, 900):.2f}",
        f"{rng.uniform(1, 900):.2f}",
        str(rng.randint(1, 12)),
        rng.choice("YN"),
        f"{day} 12:00:00",
        str(day),
        rng.choice(["", "paid late", "see note, attached"]),
    ]
    noise = ["", "n/a", "?", "2024-02-30", "1e3"]
    return [rng.choice(noise) if rng.random() < 0.02 else value for value in values]


@pytest.mark.parametrize("learn_from_other_records", [True, False])
def test_detects_shifted_records(spark, learn_from_other_records):
    rng = random.Random(8)
    expected_shifts, lines = {}, []
    for record_id in range(6000):
        values = random_invoice(rng)
        position = rng.randrange(5)
        random_draw = rng.random()
        if random_draw < 0.01:
            values.insert(position, rng.choice(["", "stray"]))
            expected_shifts[record_id] = 1
        elif random_draw < 0.02:
            del values[position]
            expected_shifts[record_id] = -1
        elif random_draw < 0.04:
            values = rng.choice([[], values[:3], values[:-1], [*values, "extra"]])
        if record_id in expected_shifts and record_id % 2:
            values = [*values, ""][:8]
        lines.append(models.format_csv_record(["I", *values]))
    training_lines = [
        models.format_csv_record(["I", *random_invoice(rng)]) for _ in range(3000)
    ]
    shifted_df = detect_shifted_records(
        make_staged_df(
            spark, {("t", "f"): lines, ("bare", "f"): ["I,1"], ("stray", "f"): ["I,1"]}
        ),
        make_catalog_dfs(spark, t=[(f"c{n}", "string") for n in range(8)], bare=[]),
        learn_from=(
            make_staged_df(spark, {("t", "f"): training_lines})
            if learn_from_other_records
            else None
        ),
    )
    flagged = set(collect_rows(shifted_df.select("record_id", "shift")))
    true_positives = len(flagged & expected_shifts.items())
    assert true_positives >= 0.97 * len(flagged) and true_positives >= 0.9 * len(
        expected_shifts
    )
