"""Tests for reconciliation, repair and incremental sync against brute-force results on random rows."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tableferry import load
from tableferry.operators import changes, reconcile
from tableferry.plans import sync
from tests.helpers import assert_rows, frame

SCHEMA = "key bigint, text string, balance decimal(14,2), updated_at timestamp_ntz"
LOG_SCHEMA = f"change_seq bigint, op string, {SCHEMA}"
COLUMN_NAMES = ["key", "text", "balance", "updated_at"]
TIMESTAMPS = [None, *(datetime(2024, 3, 10, 2, 30, 0, micros) for micros in range(3))]
COLUMN_VALUE_CHOICES = [
    [None, "", "a", "A", "a ", "é", "é", "📦", "�"],
    [None, Decimal("-1.50")],
    TIMESTAMPS,
]


def random_row(rng, key):
    return (key, *(rng.choice(values) for values in COLUMN_VALUE_CHOICES))


def random_source_and_target(seed=5):
    rng = random.Random(seed)
    source_rows = [random_row(rng, key) for key in range(-60, 60)]
    target_rows = [random_row(rng, key) for key in (None, None, 500, 500, 501)]
    for row in source_rows:
        conflicting_row = random_row(rng, row[0])
        target_rows += rng.choice(
            [[row]] * 8 + [[], [row, row], [conflicting_row], [row, conflicting_row]]
        )
    return source_rows, target_rows


def random_change_log(seed=5):
    """Generate a shuffled change log with duplicate events and about a third of events on key 0."""
    rng = random.Random(seed)
    keys = [0] * 20 + list(range(40, 80))
    log = [
        (n**3, rng.choice("IUUDd"), *random_row(rng, rng.choice(keys)))
        for n in range(240)
    ]
    return rng.sample(log + log[::7], k=len(log) + len(log[::7]))


def replay_change_log(source_rows, log):
    rows_by_key = {row[0]: (*row, None) for row in source_rows}
    for seq, op, *row in sorted(log, key=lambda change: change[0]):
        rows_by_key[row[0]] = None if op == "D" else (*row, seq)
    return [row for row in rows_by_key.values() if row]


SOURCE, TARGET = random_source_and_target()
TARGET_ROWS_BY_KEY = {
    key: [row for row in TARGET if row[0] == key] for key, *_ in SOURCE + TARGET
}


@pytest.fixture
def sides(spark):
    return frame(spark, SCHEMA, SOURCE), frame(spark, SCHEMA, TARGET)


def test_compare_counts(sides):
    assert_rows(reconcile.compare_counts(*sides), [(len(SOURCE), len(TARGET), False)])
    assert_rows(
        reconcile.compare_counts(sides[0].limit(0), sides[1].limit(0)), [(0, 0, True)]
    )


def test_compare_contents_uses_multiset_equality(spark):
    first, second = SOURCE[:2]
    source_df = frame(spark, SCHEMA, [first, first, second])
    for rows, matches in ([second, first, first], True), (
        [first, second, second],
        False,
    ):
        target_df = frame(spark, SCHEMA, rows)
        assert_rows(reconcile.compare_contents(source_df, target_df), [(3, 3, matches)])
    assert_rows(
        reconcile.compare_contents(source_df.limit(0), source_df.limit(0)),
        [(0, 0, True)],
    )


def test_diff_rows(sides):
    source_counts = Counter(SOURCE)
    target_counts = Counter(TARGET)
    mismatches = (
        row
        for row in source_counts | target_counts
        if source_counts[row] != target_counts[row]
    )
    expected = [(*row, source_counts[row], target_counts[row]) for row in mismatches]
    assert_rows(reconcile.diff_rows(*sides), expected)


def test_diff_by_key(sides):
    source_by_key = {row[0]: row for row in SOURCE}
    expected = []
    for key, rows in TARGET_ROWS_BY_KEY.items():
        if key not in source_by_key or not rows:
            expected.append((key, "extra" if rows else "missing", len(rows), None))
        elif rows != [source_by_key[key]]:
            changed = [
                n
                for i, n in enumerate(COLUMN_NAMES)
                if any(r[i] != source_by_key[key][i] for r in rows)
            ]
            status = "duplicated" if len(rows) > 1 else "changed"
            expected.append((key, status, len(rows), ",".join(changed) or None))
    assert_rows(reconcile.diff_by_key(*sides, "key"), expected)


def test_summarize_key_ranges(sides):
    def get_range_start(key):
        return None if key is None else key // 3 * 3

    expected = []
    for start in set(map(get_range_start, TARGET_ROWS_BY_KEY)):
        range_rows = [
            [row for row in side if get_range_start(row[0]) == start]
            for side in (SOURCE, TARGET)
        ]
        totals = (sum(row[2] or 0 for row in rows) for rows in range_rows)
        expected.append(
            (
                start,
                *map(len, range_rows),
                *totals,
                Counter(range_rows[0]) == Counter(range_rows[1]),
            )
        )
    assert_rows(reconcile.summarize_key_ranges(*sides, "key", 3, "balance"), expected)


@pytest.mark.parametrize(
    "other",
    [
        (1, "", None, TIMESTAMPS[1]),
        (1, "null", None, TIMESTAMPS[1]),
        (1, None, None, TIMESTAMPS[2]),
    ],
)
def test_minimal_difference_causes_key_range_mismatch(spark, other):
    source_df, target_df = (
        frame(spark, SCHEMA, [row]) for row in [(1, None, None, TIMESTAMPS[1]), other]
    )
    summary_df = reconcile.summarize_key_ranges(
        source_df, target_df, "key", 1000, "balance"
    )
    assert_rows(summary_df, [(0, 1, 1, 0, 0, False)])


def test_control_totals(spark):
    rows = [("7", "1.005", "12.90"), (" 7.5", "x", "1e2")]
    rows += [("k", None, "-0.5"), (None, "2", "9" * 18)]
    raw_df = frame(spark, "account string, due string, paid string", rows)
    assert_rows(
        reconcile.compute_control_totals(raw_df, "account", "due", "paid"),
        [
            (7, 2, Decimal("1.01"), Decimal("112.90"), 12, Decimal("100.90")),
            (
                None,
                2,
                2,
                Decimal("-0.50"),
                10**18 - 1,
                Decimal("-999999999999999999.50"),
            ),
        ],
    )


def test_deduplication(sides, folders):
    def sort_key(row):
        return [(value is not None, value) for value in (row[3], *row)]

    latest_by_key = {
        key: max(rows, key=sort_key)
        for key, rows in TARGET_ROWS_BY_KEY.items()
        if rows and key is not None
    }
    cleaned = folders.table("cleaned")
    quarantine = folders.table("quarantine")
    sync.deduplicate(sides[1], "key", "updated_at", cleaned, quarantine)
    assert_rows(
        cleaned.read(),
        [
            (*row, len(TARGET_ROWS_BY_KEY[key]) - 1)
            for key, row in latest_by_key.items()
        ],
    )
    quarantined_counts = Counter(TARGET) - Counter(latest_by_key.values())
    assert_rows(
        quarantine.read(), [(*row, count) for row, count in quarantined_counts.items()]
    )


def test_repair(sides, destination):
    target = destination.table("t")
    load(sides[1], target)
    expected = [(key, "deleted") for key in (None, 500, 501)]
    mismatched_keys = (row[0] for row in SOURCE if TARGET_ROWS_BY_KEY[row[0]] != [row])
    expected += [
        (key, "replaced" if TARGET_ROWS_BY_KEY[key] else "inserted")
        for key in mismatched_keys
    ]
    assert_rows(sync.repair(sides[0], target, "key"), expected)
    assert_rows(target.read(), SOURCE)
    assert_rows(sync.repair(sides[0], target, "key"), [])


@pytest.mark.parametrize("mark", [None, TIMESTAMPS[2]])
def test_incremental_upsert(spark, sides, folders, mark):
    existing_rows = [(*row[:3], row[3] and mark) for row in TARGET]
    upserts = {row[0]: row for row in SOURCE if mark is None or (row[3] or mark) > mark}
    target = folders.table("t")
    load(frame(spark, SCHEMA, existing_rows), target)
    for _ in range(2):
        sync.upsert_newer_rows(sides[0], target, "key", "updated_at")
        assert_rows(
            target.read(),
            [
                *upserts.values(),
                *(row for row in existing_rows if row[0] not in upserts),
            ],
        )


def test_apply_changes_is_idempotent(spark, sides, destination):
    target = destination.table("t")
    load(changes.to_initial_snapshot(sides[0]), target)
    for _ in range(2):
        sync.apply_changes(frame(spark, LOG_SCHEMA, random_change_log()), target, "key")
        assert_rows(target.read(), replay_change_log(SOURCE, random_change_log()))


def test_change_conflicts(spark, sides):
    existing_keys = {row[0] for row in SOURCE}
    last_seq_by_key = {}
    expected = []
    for seq, op, key in sorted({change[:3] for change in random_change_log()}):
        if (op == "I") == (key in existing_keys):
            conflict = {"I": "insert_exists", "D": "delete_missing"}.get(
                op, "update_missing"
            )
            expected.append((seq, key, conflict, last_seq_by_key.get(key)))
        (existing_keys.discard if op == "D" else existing_keys.add)(key)
        last_seq_by_key[key] = seq
    change_log_df = frame(spark, LOG_SCHEMA, random_change_log())
    assert_rows(changes.find_change_conflicts(change_log_df, sides[0], "key"), expected)
