import json
import random
import re

from tableferry.operators.catalog import TABLES_SCHEMA
from tableferry.operators.selection import (
    resolve_covered_tables,
    resolve_selected_tables,
)
from tests.helpers import assert_rows, frame, get_executed_plan

TASKS_SCHEMA = "task_id bigint, table_mappings string"


def rule(table, schema="s", action="include", kind="selection"):
    locator = {"schema-name": schema, "table-name": table}
    return {"rule-type": kind, "rule-action": action, "object-locator": locator}


def make_table_mappings(*rules):
    return json.dumps({"rules": rules})


def test_resolves_table_from_first_selection_rule(spark):
    valid_cases = [
        (make_table_mappings(rule("A"), rule("B"), None), "A", "include"),
        (
            f" \n{make_table_mappings(rule('%', kind='transformation'), 5, [], rule('é%'))}\t",
            "é%",
            "include",
        ),
        (make_table_mappings(rule("A", action="exclude"), rule("B")), "A", "exclude"),
        (make_table_mappings(rule(" ", schema=None, action=None)), " ", None),
        (
            make_table_mappings(
                *[rule("%", kind="transformation")] * 3000, rule("LAST")
            ),
            "LAST",
            "include",
        ),
    ]
    # Synthetic malformed table mappings.
    valid_json = make_table_mappings(rule("A"))
    error_cases = {
        "missing_mappings": [None, ""],
        "invalid_json": [
            " ",
            "{bad",
            valid_json[:-1],
            valid_json.replace('"', "'"),
            '{"rules": [],}',
            "NaN",
        ]
        + [
            valid_json + suffix
            for suffix in (" x", "]", ",1", ",1]", valid_json, "// note")
        ],
        "invalid_shape": [
            "null",
            '{"rules": {}}',
            make_table_mappings(None),
            make_table_mappings(None, rule("A")),
        ],
        "no_rules": [
            "{}",
            "5",
            '"text"',
            "[]",
            f"[{valid_json}]",
            '{"rules": null}',
            make_table_mappings(),
        ]
        + [valid_json.replace("rules", "Rules")],
        "no_selection_rule": [
            make_table_mappings(rule("A", kind="Selection")),
            make_table_mappings({}),
        ],
        "no_table_name": [
            make_table_mappings(rule(""), rule("B")),
            make_table_mappings(rule(None)),
            make_table_mappings({"rule-type": "selection"}, rule("B")),
            make_table_mappings({"rule-type": "selection", "object-locator": None}),
        ],
    }
    expected = [(doc, 200, name, action, None) for doc, name, action in valid_cases]
    expected += [
        (doc, 500, None, None, code)
        for code, docs in error_cases.items()
        for doc in docs
    ]
    tasks_df = frame(spark, "table_mappings string", [row[:1] for row in expected])
    assert_rows(resolve_selected_tables(tasks_df.repartition(2)), expected)


def test_wrong_types_and_duplicate_json_keys_do_not_fail_job(spark):
    # Synthetic malformed table mappings.
    docs = [
        '{"rules": [], "rules": []}',
        "[" * 5000 + "]" * 5000,
        '{"rules": 5}',
        "1" * 5000,
    ]
    docs += [
        make_table_mappings(rule(value, schema=value, action=value))
        for value in (5, [], {}, True)
    ]
    tasks_df = frame(spark, TASKS_SCHEMA, enumerate(docs)).repartition(2)
    assert_rows(
        resolve_selected_tables(tasks_df).select("status_code"), [(500,)] * len(docs)
    )
    assert_rows(
        resolve_covered_tables(tasks_df, frame(spark, TABLES_SCHEMA, [("5", "5", "")])),
        [],
    )


def test_duplicate_json_keys_use_last_value(spark):
    valid_json = make_table_mappings(5, rule("A"))
    docs = [
        valid_json.replace('"rule-type"', '"rule-id": 1, "rule-id": 2, "rule-type"'),
        valid_json.replace('"rule-type"', '"rule-type": "other", "rule-type"'),
        valid_json.replace('"table-name"', '"table-name": "B", "table-name"'),
        valid_json.replace('"rules"', '"rules": [], "rules"'),
    ]
    tasks_df = frame(spark, TASKS_SCHEMA, enumerate(docs))
    assert_rows(
        resolve_selected_tables(tasks_df).select("table_name"), [("A",)] * len(docs)
    )
    covered_df = resolve_covered_tables(
        tasks_df, frame(spark, TABLES_SCHEMA, [("a", "s", ""), ("b", "s", "")])
    )
    assert_rows(covered_df, [(n, "a", True) for n in range(len(docs))])


def test_table_name_filter_does_not_reparse_json(spark):
    selected_df = resolve_selected_tables(
        spark.range(1).selectExpr("string(id) AS table_mappings")
    )
    filtered_df = selected_df.filter("table_name IS NOT NULL")
    assert get_executed_plan(filtered_df).count("from_json") == get_executed_plan(
        selected_df
    ).count("from_json")


def test_wildcard_selection_matches_brute_force_reference(spark, either_join):
    rng = random.Random(2)

    def random_text(alphabet, max_tokens):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_tokens)))

    def matches(pattern, name):
        regex = ".*".join(map(re.escape, pattern.split("%")))
        return re.fullmatch(regex, name, re.ASCII | re.IGNORECASE | re.DOTALL)

    tokens = ["a", "A", "b", "_", ".", "\\", "\n", "é", "É", "📦", "long_prefix_"]
    pattern_tokens = tokens + ["%"] * 8
    tables = {
        random_text(tokens + ["%"], 4): rng.choice([None, random_text(tokens, 2)])
        for _ in range(300)
    }
    tasks, expected = [], []
    for task_id in range(300):
        actions = rng.choices(["include", "include", "exclude", "Include"], k=3)
        rules = [
            (
                random_text(pattern_tokens, 4),
                rng.choice(["%", random_text(pattern_tokens, 2)]),
                action,
            )
            for action in actions
        ]
        tasks.append(
            (
                task_id,
                make_table_mappings(
                    *(rule(*args) for args in rules), None, rule("%", 5)
                ),
            )
        )
        for name, schema in tables.items():
            matched_actions = {
                a for t, s, a in rules if matches(t, name) and matches(s, schema or "")
            }
            if "include" in matched_actions and "exclude" not in matched_actions:
                expected.append(
                    (task_id, name, name != "" and name == rules[0][0].lower())
                )
    tasks += [
        (-1, None),
        (-2, make_table_mappings(rule("%", "%")) + "x"),
        (-3, json.dumps([rule("%", "%")])),
    ]
    tables_df = frame(
        spark, TABLES_SCHEMA, [(name, schema, "") for name, schema in tables.items()]
    )
    covered_df = resolve_covered_tables(frame(spark, TASKS_SCHEMA, tasks), tables_df)
    assert_rows(covered_df, expected)
    assert any(launched for *_, launched in expected)
    assert "NestedLoop" not in get_executed_plan(
        covered_df
    ) and "Cartesian" not in get_executed_plan(covered_df)


def test_many_wildcards_do_not_backtrack(spark):
    tasks_df = frame(
        spark, TASKS_SCHEMA, [(1, make_table_mappings(rule("%a" * 30 + "%b")))]
    )
    tables_df = frame(
        spark, TABLES_SCHEMA, [("a" * 64, "s", ""), ("a" * 63 + "b", "s", "")]
    )
    assert_rows(
        resolve_covered_tables(tasks_df, tables_df), [(1, "a" * 63 + "b", False)]
    )
