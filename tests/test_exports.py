"""Check export task monitoring against brute force on randomly generated status polls."""

import math
import random
from datetime import datetime, timedelta
from itertools import takewhile

import pytest

from tableferry.operators import exports
from tableferry.operators.catalog import TABLES_SCHEMA
from tests.helpers import POLLS_SCHEMA, assert_rows, frame, make_staged_df
from tests.test_selection import make_table_mappings, rule

# The poll timestamps overlap the daylight saving time gap in the session time zone.
STARTED_AT = datetime(2024, 3, 10, 1, 55, 0, 500_000)
POLL_OUTCOMES = {
    ("stopped", 100): "ready",
    ("failed", None): "failed",
    ("stopped", 99): "waiting",
    ("stopped", None): "waiting",
    ("STOPPED", 100): "waiting",
    ("failed ", 0): "waiting",
    ("running", 100): "waiting",
    (None, None): "waiting",
}


def random_polls(num_tasks=150):
    rng = random.Random(4)
    polls = []
    for task_id in range(num_tasks):
        common_response, rare_response = rng.sample(list(POLL_OUTCOMES), 2)
        for response in rng.choices(
            [common_response, rare_response], [5, 1], k=rng.randint(0, 9)
        ):
            polled_at = datetime(2024, 3, 10, 1, 50) + timedelta(
                minutes=5 * rng.randint(0, 6)
            )
            polls.append((len(polls), task_id, polled_at, *response))
    polls += polls[::5]
    rng.shuffle(polls)
    return polls


def history(task_id):
    task_polls = {poll for poll in POLLS if poll[1] == task_id}
    return sorted(task_polls, key=lambda poll: (poll[2], poll[0]))


POLLS = random_polls()


@pytest.fixture
def polls(spark):
    return frame(spark, POLLS_SCHEMA, POLLS)


def test_classifies_poll_outcomes(polls):
    assert_rows(
        exports.classify_exports(polls),
        [(*poll, POLL_OUTCOMES[poll[3:]]) for poll in POLLS],
    )


def test_await_exports_returns_first_terminal_outcome(spark, polls, either_join):
    expected = []
    for task_id in range(5, 155):
        task_polls = history(task_id)
        num_waits = len(
            list(
                takewhile(lambda poll: POLL_OUTCOMES[poll[3:]] == "waiting", task_polls)
            )
        )
        if num_waits == len(task_polls):
            expected.append((task_id, STARTED_AT, "waiting", None, None, num_waits))
        else:
            _, _, polled_at, *response = task_polls[num_waits]
            seconds = math.floor((polled_at - STARTED_AT).total_seconds())
            expected.append(
                (
                    task_id,
                    STARTED_AT,
                    POLL_OUTCOMES[tuple(response)],
                    polled_at,
                    seconds,
                    num_waits + 1,
                )
            )
    tasks_df = frame(
        spark, "task_id bigint, started_at timestamp_ntz", [row[:2] for row in expected]
    )
    assert_rows(exports.await_exports(tasks_df, polls), expected)


def test_detects_stalled_exports(polls, either_join):
    expected = []
    for task_polls in filter(None, map(history, range(150))):
        streak = list(
            takewhile(lambda poll: poll[3:] == task_polls[-1][3:], reversed(task_polls))
        )
        is_pending = all(POLL_OUTCOMES[poll[3:]] == "waiting" for poll in task_polls)
        if is_pending and streak[0][2] - streak[-1][2] >= timedelta(seconds=600):
            expected.append(
                (
                    task_polls[0][1],
                    *streak[0][3:],
                    streak[-1][2],
                    streak[0][2],
                    len(streak),
                )
            )
    assert len(expected) > 20
    assert_rows(exports.detect_stalled_exports(polls), expected)


def test_computes_migration_coverage_per_schema(spark):
    tables = [
        ("a", "s", "a"),
        ("b", "s", "a"),
        ("c", "s", "c"),
        ("d", None, "d"),
        ("e", "S", "e"),
    ]
    runs = [
        ("A", "failed"),
        ("a", "stopped"),
        ("A", "stopped"),
        ("B", "failed"),
        ("D", "running"),
    ]
    runs += [("%", "stopped"), ("", "stopped")]
    coverage_df = exports.compute_migration_coverage(
        frame(spark, TABLES_SCHEMA, tables),
        frame(
            spark,
            "task_id bigint, started_at timestamp_ntz, table_mappings string",
            [
                (n, STARTED_AT, make_table_mappings(rule(name)))
                for n, (name, _) in enumerate(runs)
            ],
        ),
        frame(
            spark,
            POLLS_SCHEMA,
            [(n, n, STARTED_AT, run[1], 100) for n, run in enumerate(runs)],
        ),
        make_staged_df(spark, {("a", "f"): ["I,1", "I,2"], ("c", "f"): [""]}),
    )
    assert_rows(
        coverage_df, [("s", 3, 2, 1, 1, 2), (None, 1, 1, 0, 0, 0), ("S", 1, 0, 0, 0, 0)]
    )
