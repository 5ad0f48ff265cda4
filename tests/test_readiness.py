"""Tests for target database compatibility checks. The corrupt values are synthetic."""

from tableferry.operators import readiness
from tests import models
from tests.helpers import assert_rows, make_catalog_dfs, frame, make_staged_df


def test_detects_rejected_values(spark):
    # Maps each declared type to (valid values, invalid values).
    cases = {
        "string": (["a", "x" * 30 + "\0", r"\u0000"], ["a\0"]),
        "array": ([r'["\\u0000"]', r'["\u0000"', "\0"], [r'[null, "a\u0000"]']),
        "map": (
            ['{"a": 1, "a": 2}', "null", r'"\\u0000"'],
            ["{'a': 1}", "{} x", r'"\\\u0000"'],
        ),
        "float": (["3.4028235e38", "-inf", "NaN"], ["-3.5e38", "1e-46"]),
        "double": (["1e300", "0", "\0"], []),
    }
    columns = [
        [*valid, *invalid, None, None, None][:6] for valid, invalid in cases.values()
    ]
    lines = [models.format_csv_record(["I", *values]) for values in zip(*columns)]
    rejected_df = readiness.detect_rejected_values(
        make_staged_df(spark, {("t", "f"): lines}),
        make_catalog_dfs(spark, t=[(name, name) for name in cases]),
    )
    assert_rows(
        rejected_df.drop("table_name", "ordinal"),
        [
            ("string", "zero_character", 1, 3),
            ("array", "zero_character", 1, 3),
            ("map", "invalid_json", 2, 3),
            ("map", "zero_character", 1, 5),
            ("float", "out_of_range", 2, 3),
        ],
    )


def test_derives_target_names_and_counts_collisions(spark, either_join):
    expected = [
        ("Orders", "orders", 2),
        ("orders", "orders", 2),
        ("1A", "1A", 1),
        ("1a", "1a", 1),
        ("x" * 63 + "1", "x" * 63, 2),
        ("x" * 63 + "2", "x" * 63, 2),
    ]
    tables_df = frame(
        spark, "table_name string", [("a b",), *(row[:1] for row in expected)]
    )
    assert_rows(readiness.derive_target_names(tables_df), expected)
