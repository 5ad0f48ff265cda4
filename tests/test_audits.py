"""Test data quality checks and profiling of staged data against brute-force results."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tableferry.functions.type_rules import resolve_types
from tableferry.operators import audits, cells, keys, profiling, staged_files
from tests import models, samples
from tests.helpers import (
    LANDED_AT,
    STAGED_SCHEMA,
    assert_rows,
    make_catalog_dfs,
    frame,
    collect_rows,
    make_staged_df,
)


def make_single_table_inputs(spark, columns, records):
    lines = [models.format_csv_record(["I", *values]) for values in records]
    return make_staged_df(spark, {("t", "f"): ["", *lines]}), make_catalog_dfs(
        spark, t=columns
    )


def test_bind_cells(spark, either_join):
    files = {
        ("t", "f"): ['x,"a,""b""", c ,surplus', "", "I", 'I,"",'],
        ("u", "f"): ["I,1"],
    }
    staged_df = make_staged_df(spark, {**files, ("bare", "f"): ["I,1"]})
    columns = [("op", None), ("b", "decimal")]
    catalog = make_catalog_dfs(spark, t=columns, bare=[], idle=[("a", "int")])
    cells_df = cells.bind_cells(staged_df, cells.get_staged_columns(staged_df, catalog))
    assert_rows(
        cells_df.select("record_id", "column_name", "value"),
        [(0, "op", 'a,"b"'), (0, "b", " c ")]
        + [(n, c, None) for n in (2, 3) for c in ("op", "b")],
    )


def test_normalize_identifiers(spark):
    columns = [("PAID", "decimal"), ("total", "int"), ("humidity", "numeric(4,1)")]
    result = cells.normalize_identifiers(
        *make_single_table_inputs(spark, columns, [["-1.9", "1", "0" * 31], []])
    )
    assert_rows(
        result.drop("table_name"),
        [
            (1, 1, -1, None),
            (1, 3, None, "0" * 30),
            (2, 1, None, None),
            (2, 3, None, None),
        ],
    )


def test_conversion_losses(spark):
    declared_types = (
        "small int bigint float boolean date timestamp binary array map string".split()
    )
    declared_types += [
        "decimal(5,2)",
        "decimal(1)",
        "decimal(2,2)",
        "decimal(38,0)",
        "decimal(12,2)",
    ]
    columns = [
        (f"c{n}", type_name)
        for n, type_name in enumerate([*declared_types, "decimal"], start=1)
    ]
    texts = [
        text for text in samples.ALL_SAMPLES + samples.random_numbers(2000) if text
    ]
    expected = []
    for ordinal, type_name in enumerate(declared_types, start=1):
        load_type = resolve_types(type_name, identifier=False)[0]
        results = [(text, models.convert(text, load_type)) for text in texts]
        parsed = [(text, value) for text, value in results if value is not None]
        n_truncated = sum(len(text) > 30 for text in texts if load_type == "string")
        is_exact_numeric = load_type in models.INTEGER_BITS or load_type.startswith(
            "decimal"
        )
        n_rounded = sum(
            is_exact_numeric and Decimal(t.strip(models.PADDING_CHARS)) != v
            for t, v in parsed
        )
        expected.append(
            (
                ordinal,
                load_type,
                len(texts),
                len(texts) - len(parsed),
                n_truncated,
                n_rounded,
            )
        )
    inputs = make_single_table_inputs(
        spark, columns, [[text] * len(columns) for text in [None, *texts]]
    )
    assert_rows(
        audits.count_conversion_losses(*inputs).drop("table_name", "column_name"),
        expected,
    )


def test_overflowing_columns(spark):
    columns = [("a", "char"), ("b", "varchar(29)"), ("c", "varchar(30)"), ("d", "int")]
    records = [
        ["📦   ", "x" * 29 + " y", "x" * 99, "123"],
        ["x\t", "x" * 99],
        [" xy"],
        [" xy"],
    ]
    assert_rows(
        audits.find_overflowing_columns(
            *make_single_table_inputs(spark, columns, records)
        ),
        [("t", 1, "a", 1, 3, 3, 2), ("t", 2, "b", 29, 1, 30, 2)],
    )


def test_truncation_collisions(spark):
    rows = [
        ("abc", "abc1"),
        ("abcd", "abc1"),
        ("abcd", "ab"),
        ("ABC", None),
        ("ab", "ab "),
    ]
    df = frame(spark, "a string, b string", rows)
    assert_rows(audits.truncation_collisions(df, ["a", "b"], 3), [("a", "abc", 2, 3)])


def test_column_profiles(spark):
    texts = samples.random_texts(600)
    records = [
        [text, "�" if n % 2 else "📦", ""][: n % 5] for n, text in enumerate(texts)
    ]
    expected = []
    for index in range(4):
        counts = Counter(
            values[index] for values in records if values[index:] and values[index]
        )
        lengths = [len(value) for value in counts] or [None]
        most_common = min(
            counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
        )
        n_nulls = 600 - counts.total()
        expected.append(
            (
                index + 1,
                600,
                n_nulls,
                len(counts),
                min(lengths),
                max(lengths),
                *most_common,
            )
        )
    inputs = make_single_table_inputs(
        spark, [(name, "string") for name in "abcd"], records
    )
    assert_rows(
        profiling.profile_columns(*inputs).drop("table_name", "column_name"), expected
    )


def test_cardinality_estimates(spark):
    records = [[str(n), str(n % 3000), "aA"[n % 2], ""] for n in range(40_000)]
    inputs = make_single_table_inputs(
        spark, [(name, "string") for name in "abcde"], records
    )
    estimates = sorted(collect_rows(profiling.estimate_cardinality(*inputs)))
    for (*_, n_non_null, estimate), exact in zip(
        estimates, [40_000, 3000, 2, 0, 0], strict=True
    ):
        assert n_non_null == (40_000 if exact else 0)
        assert estimate <= n_non_null and abs(estimate - exact) <= 0.05 * exact


def test_type_suggestions(spark):
    cases = [
        (["0", "1", ""], "bigint"),
        (["-0", "9" * 18], "bigint"),
        (["1", "9" * 19], "varchar(19)"),
        (["-123", "0.50"], "decimal(5,2)"),
        (["1", "01"], "varchar(2)"),
        (["1", "+2"], "varchar(2)"),
        (["2\n"], "varchar(2)"),
        (["1.", "2"], "varchar(2)"),
        (["1", " No "], "boolean"),
        (["2024-02-29", "1000-01-01"], "date"),
        (["2023-02-29"], "varchar(10)"),
        (["0999-01-01"], "varchar(10)"),
        (["2024-1-01", "📦"], "varchar(9)"),
        ([""], None),
    ]
    columns = [(f"c{n}", "string") for n in range(len(cases) + 1)] + [("typed", "int")]
    records = [[(values + [""] * 2)[n] for values, _ in cases] for n in range(3)]
    expected = [
        (n + 1, sum(map(bool, values)), dtype)
        for n, (values, dtype) in enumerate(cases)
    ]
    result = profiling.suggest_types(*make_single_table_inputs(spark, columns, records))
    assert_rows(
        result.drop("table_name", "column_name"), [*expected, (len(cases) + 1, 0, None)]
    )


def test_row_counts_and_file_validation(spark, either_join):
    files = {
        ("t", "a"): ['"I","1,2"', "", "I", "i,1,", ",1", "I ,1", "II,1"],
        ("t", "b"): [""],
        ("stray", "c"): ["U"],
    }
    staged_df = make_staged_df(spark, files)
    catalog = make_catalog_dfs(spark, t=[("a", "int")], idle=[])
    assert_rows(
        staged_files.count_staged_rows(staged_df, catalog.tables, batch_rows=3),
        [("t", 2, 6, 3), ("idle", 0, 0, 1)],
    )
    assert_rows(
        staged_files.validate_files(staged_df, catalog),
        [
            ("t", "a", "t", 6, 1, 1, 1, 4),
            ("t", "b", "t", 0, 1, 0, 0, 0),
            ("stray", "c", None, 1, 0, None, None, 1),
        ],
    )


def test_detects_duplicate_files(spark, either_join):
    lines = ["", *(f"I,{n % 50}" for n in range(300))]
    # Each entry is (location, file name, arrival day offset, lines).
    files = [
        ("t", "a", 2, lines),
        ("t", "c", 1, lines),
        ("t", "b", 1, lines),
        ("t", "reordered", 0, [*lines[:-2], lines[-1], lines[-2]]),
        ("t", "no blank line", 0, lines[1:]),
        ("u", "elsewhere", 0, lines),
        ("u", "blank 1", 0, [""]),
        ("u", "blank 2", 0, [""]),
    ]
    rows = [
        (
            line_no * (10 + n) * 100 + n,
            LANDED_AT + timedelta(day + line_no),
            location,
            name,
            line,
        )
        for n, (location, name, day, content) in enumerate(files)
        for line_no, line in enumerate(content)
    ]
    random.Random(1).shuffle(rows)
    assert_rows(
        staged_files.find_repeated_files(frame(spark, STAGED_SCHEMA, rows)),
        [("t", "a", "b", 300), ("t", "c", "b", 300), ("u", "blank 2", "blank 1", 0)],
    )


def test_sampling_is_uniform_and_deterministic(spark):
    staged_df = make_staged_df(
        spark, {("large", "f"): ["I", ""] * 2000, ("small", "f"): ["I", "I", ""]}
    )
    sample = collect_rows(staged_files.sample_records(staged_df, 100))
    assert Counter(row[1] for row in set(sample)) == {"large": 100, "small": 2}
    assert {row[3] for row in sample} == {"I"}
    assert 35 <= sum(row[0] < 2000 for row in sample) <= 65
    assert_rows(staged_files.sample_records(staged_df.repartition(70), 100), sample)


@pytest.fixture
def key_texts(spark):
    texts = ["7", " 7 ", "7.5", "7", "8", "9", "9", None, "x", ""]
    return frame(spark, "record_id bigint, key string", enumerate(texts))


def test_primary_key_violations(key_texts):
    expected = [(7, 4, 3, 0, 3), (9, 2, 1, 5, 6), (None, 3, 2, 7, 9)]
    assert_rows(keys.find_primary_key_violations(key_texts, "key"), expected)


def test_orphan_rows(spark, key_texts, either_join):
    parent_df = frame(spark, "id bigint", [(7,), (9,), (None,)])
    assert_rows(
        keys.orphan_rows(key_texts, "key", parent_df, "id"),
        [
            (4, "8", 8, "unknown"),
            (8, "x", None, "unreadable"),
            (9, "", None, "unreadable"),
        ],
    )


def test_hot_keys(key_texts):
    assert_rows(
        keys.detect_hot_keys(key_texts, "key", share=0.25), [(7, 4, 7), (9, 2, 7)]
    )
