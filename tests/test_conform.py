from datetime import datetime
from decimal import Decimal

import pytest

from tableferry import LoadRules
from tableferry.operators.conform import (
    TARGET_TYPE,
    bind_columns,
    conform,
    drop_op_flag,
    plan_columns,
    truncate_strings,
    find_conversion_failures,
)
from tests.helpers import assert_rows, frame, get_executed_plan, refused

COLUMNS = [
    ("account_id", "decimal(38,10)"),
    ("paid", "decimal(12,2)"),
    ("valid_from", "timestamp"),
    ("a.`note", "varchar(35)"),
    ("extras", "map<string,string>"),
]
LONG_TEXT = "x" * 40


@pytest.fixture
def text(spark):
    fields_df = frame(
        spark,
        "a string, b string, c string, d string, e string, f string, g string",
        [
            (
                "D",
                "12.0000000000",
                "12.90",
                "2024-01-02",
                LONG_TEXT,
                LONG_TEXT,
                "surplus",
            )
        ],
    )
    return bind_columns(drop_op_flag(fields_df), [name for name, _ in COLUMNS])


def test_conform_applies_default_rules(text):
    conformed_df = conform(text, plan_columns(COLUMNS))
    assert_rows(conformed_df, [(12, 12, "2024-01-02", LONG_TEXT[:30], LONG_TEXT)])
    assert [
        (field.name, field.metadata[TARGET_TYPE]) for field in conformed_df.schema
    ] == [
        ("account_id", "BIGINT"),
        ("paid", "BIGINT"),
        ("valid_from", "VARCHAR(30)"),
        ("a.`note", "VARCHAR(35)"),
        ("extras", "JSONB"),
    ]


@pytest.mark.parametrize("max_chars, kept", [("declared", 35), (None, 40), (3, 3)])
def test_conform_respects_id_columns_and_max_chars(text, max_chars, kept):
    rules = LoadRules(id_columns=["ACCOUNT_ID"], max_chars=max_chars)
    assert_rows(
        conform(text, plan_columns(COLUMNS, rules)),
        [(12, Decimal("12.90"), datetime(2024, 1, 2), LONG_TEXT[:kept], LONG_TEXT)],
    )


def test_fail_mode_raises_on_conversion_failure(spark):
    plans = plan_columns([("units", "int")], LoadRules(on_error="fail"))
    assert_rows(
        conform(frame(spark, "units string", [("1.5",), (None,)]), plans),
        [(1,), (None,)],
    )
    with pytest.raises(Exception, match="unreadable value in column units"):
        conform(frame(spark, "units string", [("many",)]), plans).collect()


def test_finds_conversion_failures(spark):
    rows = [(1, "x", "", "x"), (2, "1.5", None, "")]
    raw_df = frame(spark, "key int, units string, due string, note string", rows)
    plans = plan_columns([("units", "int"), ("due", "date"), ("note", "string")])
    assert_rows(
        find_conversion_failures(raw_df, plans, "key"),
        [(1, "units", "x"), (1, "due", "")],
    )
    assert_rows(find_conversion_failures(raw_df, plans[2:], "key"), [])


@pytest.mark.parametrize(
    "columns, reason",
    [
        ([], "no_columns"),
        ([("rate", "decimal")], "bad_type"),
        ([("a", "int"), ("A", "int")], "duplicate_column"),
    ],
)
def test_plan_columns_rejects_invalid_schemas(columns, reason):
    with refused(reason):
        plan_columns(columns)


@pytest.mark.parametrize(
    "options",
    [
        {"id_columns": "key"},
        {"max_chars": 0},
        {"on_error": "skip"},
        {"source_types": True},
    ],
)
def test_load_rules_reject_invalid_options(options):
    with pytest.raises(ValueError):
        LoadRules(**options)


def test_bind_columns_rejects_too_few_fields(spark):
    with refused("too_narrow"):
        bind_columns(spark.range(1), ["a", "b"])


def test_truncation_counts_code_points(spark):
    texts = [None, "", " " * 31, "a" * 29, "a" * 30, "📦" * 31, "a" * 29 + "é"]
    df = frame(spark, "n int, `the.text` string", enumerate(texts))
    assert_rows(
        truncate_strings(df), [(n, text and text[:30]) for n, text in enumerate(texts)]
    )


def test_conversion_is_one_projection_without_shuffle(spark):
    raw_df = spark.range(5).selectExpr("string(id) AS units", "string(id) AS note")
    plan = get_executed_plan(
        conform(raw_df, plan_columns([("units", "int"), ("note", "string")]))
    )
    assert (
        "Exchange" not in plan and "Python" not in plan and plan.count("Project") <= 2
    )
