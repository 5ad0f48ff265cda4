"""Tests for jobs on tables related by foreign keys."""

import random
from datetime import timedelta
from graphlib import CycleError
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tableferry import KeyedTable, VerificationFailed, migrate_related, migrate_subset
from tableferry.operators.foreign_keys import KeyCandidates
from tableferry.plans import subset
from tableferry.plans.related import group_into_load_waves
from tests.helpers import (
    LANDED_AT,
    STAGED_SCHEMA,
    assert_rows,
    make_catalog_dfs,
    frame,
    make_staged_df,
)

TABLES = [
    KeyedTable("payments", "id", {"bill_id": "bills"}),
    KeyedTable("bills", "id", {"owner_id": "owners"}),
    KeyedTable("owners", "id"),
]


def test_rejects_unknown_parent_tables_and_cyclic_references():
    with pytest.raises(ValueError, match="owners"):
        group_into_load_waves(TABLES[:2])
    with pytest.raises(CycleError):
        group_into_load_waves([KeyedTable("a", "id", {"a_id": "a"})])


def test_loads_only_latest_non_orphan_records(spark, destination):
    # Each case is (table, landing day offset, record text, expected key, expected status).
    cases = [
        ("bills", 2, "I,7,1", 7, "loaded"),
        ("bills", 1, "U,7.5,1", 7, "superseded"),
        ("bills", 1, "I,8,1", 8, "superseded"),
        ("bills", 1, '"D",8', 8, "deleted"),
        ("bills", 1, "I,9,", 9, "loaded"),
        ("bills", 1, "I,10,2", 10, "orphan"),
        ("bills", 1, "I,11,x", 11, "orphan"),
        ("bills", 1, "D,x,2", None, "no_key"),
        ("payments", 1, "I,1,7.0", 1, "loaded"),
        ("payments", 1, "I,2,8", 2, "orphan"),
    ]
    records = [
        (n, LANDED_AT + timedelta(day), table, "f", text)
        for n, (table, day, text, *_) in enumerate(cases)
    ]
    key = ("id", "int")
    schemas = {
        "bills": [key, ("owner_id", "int")],
        "payments": [key, ("bill_id", "int")],
    }
    catalog = make_catalog_dfs(spark, **schemas)
    sources = {"owners": spark.range(1, 2)}
    staged_df = frame(spark, STAGED_SCHEMA, records).coalesce(1)
    status_df = migrate_related(TABLES, sources, staged_df, catalog, destination)
    assert_rows(status_df, [(case[0], n, *case[3:]) for n, case in enumerate(cases)])
    assert_rows(destination.table("bills").read(), [(7, 1), (9, None)])
    assert_rows(
        destination.table("payments_quarantine").read(),
        [(9, "f", 2, "orphan", "I,2,8")],
    )


@pytest.fixture
def sources(spark):
    """Return tables where owner 0's long ancestor chain ends in a cycle and owner 20 is an orphan."""
    owners = [*((n, n + 1) for n in range(9)), (9, 6), (20, 99), (21, 0), (22, None)]
    bills = [(1, 0), (1, 0), (2, 5), (None, 20), (3, None)]
    return {
        "owners": frame(spark, "id bigint, parent bigint", owners),
        "bills": frame(spark, "id bigint, owner_id bigint", bills),
        "payments": frame(
            spark, "id bigint, bill_id bigint", [(1, 1), (2, 2), (3, None)]
        ),
    }


def test_subset_includes_ancestors_but_not_their_dependents(sources, folders):
    targets = migrate_subset(
        TABLES, sources, F.col("id").isin(0, 20), "parent", folders
    )
    assert_rows(targets["owners"].read().select("id"), zip([*range(10), 20]))
    assert_rows(targets["bills"].read(), [(1, 0), (1, 0), (None, 20)])
    assert_rows(targets["payments"].read(), [(1, 1)])


def test_parent_missing_from_subset_fails_verification(sources, folders, monkeypatch):
    monkeypatch.setattr(
        subset, "with_ancestors", lambda rows, key, parent, start: start
    )
    with pytest.raises(VerificationFailed, match="owners.parent"):
        migrate_subset(TABLES, sources, F.col("id") == 0, "parent", folders)


def test_inclusion_dependencies_match_brute_force(spark):
    rng = random.Random(3)
    sizes = {"a": 3, "b": 20, "c": 30, "d": 0}
    keys_by_table = {
        name: rng.choices(range(12), k=size) for name, size in sizes.items()
    }
    files = {
        (table, "f"): ["I,x,1", *(f"I,{n}.0,{n}" for n in keys)]
        for table, keys in keys_by_table.items()
    }
    schema = [("id", "int"), ("units", "int")]
    candidates = KeyCandidates.staged(
        make_staged_df(spark, files),
        make_catalog_dfs(spark, **dict.fromkeys(keys_by_table, schema)),
    )
    keys_by_table["typed"], expected = list(range(1, 11)), []
    for (child, child_keys), (parent, parent_keys) in permutations(
        keys_by_table.items(), 2
    ):
        shared_keys = set(child_keys) & set(parent_keys)
        if child_keys and 10 * len(shared_keys) >= 9 * len(set(child_keys)):
            distinct_counts = (
                len(set(child_keys)),
                len(set(parent_keys)),
                len(shared_keys),
            )
            violations = sum(key not in shared_keys for key in child_keys), len(
                parent_keys
            ) - len(set(parent_keys))
            expected.append((child, parent, *distinct_counts, *violations))
    inclusions_df = candidates.plus("typed", spark.range(1, 11), "id").inclusions()
    assert_rows(
        inclusions_df.select("child_table", "parent_table", *inclusions_df.columns[6:]),
        expected,
    )
