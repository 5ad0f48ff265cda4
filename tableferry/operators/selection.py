"""Parse the JSON table mapping rules that define which tables an export task covers.

{"rules": [{"rule-type": "selection", "rule-action": "include",
            "object-locator": {"schema-name": "BILLING", "table-name": "INVOICES"}}]}
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tableferry.functions import wildcards
from tableferry.functions.json_text import (
    as_string,
    is_json,
    get_json_field,
    parse_document,
)
from tableferry.functions.planning import with_pushdown_barrier
from tableferry.operators.joins import join_many_to_many
from tableferry.session import shuffle_partitions
from tableferry.storage import pin

# JSON field names and recognized values in a rule document.
RULES = "rules"
RULE_TYPE = "rule-type"
RULE_ACTION = "rule-action"
OBJECT_LOCATOR = "object-locator"
SCHEMA_NAME = "schema-name"
TABLE_NAME = "table-name"
SELECTION = "selection"
INCLUDE = "include"
EXCLUDE = "exclude"

# Status codes indicating whether a document resolves to a table name.
STATUS_FOUND = 200
STATUS_NOT_FOUND = 500


def resolve_selected_tables(
    tasks_df: DataFrame, mappings_col: str = "table_mappings"
) -> DataFrame:
    """Add the ``table_name`` and ``rule_action`` of each document's first selection rule.

    That rule is used even if it excludes its table or has no table name. A document that yields no
    name gets ``status_code`` 500 and an ``error`` code instead of failing the job. For duplicate
    JSON keys, the last value is used.
    """
    document = F.col("_document")
    rule = F.col("_first_rule")
    has_table_name = F.col("_name") != ""
    rules_as_object = get_json_field(document, RULES, as_type="map<string,variant>")
    has_invalid_shape = (
        F.is_variant_null(document)
        | F.is_variant_null(rule)
        | rules_as_object.isNotNull()
    )
    error = (
        F.when(has_table_name, None)
        .when(F.zeroifnull(F.octet_length(mappings_col)) == 0, "missing_mappings")
        .when(document.isNull(), "invalid_json")
        .when(has_invalid_shape, "invalid_shape")
        .when(F.zeroifnull(F.array_size("_rules")) == 0, "no_rules")
        .when(rule.isNull(), "no_selection_rule")
        .otherwise("no_table_name")
    )
    result_columns = with_pushdown_barrier(
        status_code=F.when(has_table_name, STATUS_FOUND).otherwise(STATUS_NOT_FOUND),
        table_name=F.when(has_table_name, F.col("_name")),
        rule_action=F.when(
            has_table_name, as_string(get_json_field(rule, RULE_ACTION))
        ),
        error=error,
    )
    return _parse_mappings(tasks_df, mappings_col).select(
        *tasks_df.columns, result_columns
    )


def resolve_covered_tables(
    tasks_df: DataFrame, tables_df: DataFrame, mappings_col: str = "table_mappings"
) -> DataFrame:
    """Return every catalog table that a task's rules include and do not exclude.

    ``launched`` flags the table chosen by ``resolve_selected_tables``; the others would be exported
    but never loaded. An equi-join limits each pattern to the tables that contain its anchors.
    """
    include_rules = pin(
        _explode_include_rules(tasks_df, mappings_col), kinds=F.collect_set("kinds")
    )

    def matches_rule(rule: Column) -> Column:
        schema_matches = wildcards.matches_pattern(
            F.col("folded_schema"), rule["schema"]
        )
        return schema_matches & wildcards.matches_pattern(
            F.col("folded_table"), rule["table"]
        )

    # A rule may match every table, so repartition even a small catalog for full parallelism.
    tables_df = tables_df.repartition(
        shuffle_partitions(tables_df.sparkSession), "table_name"
    )
    return (
        join_many_to_many(
            _with_anchors(tables_df, include_rules.metrics["kinds"]),
            include_rules,
            "anchors",
        )
        .filter(
            matches_rule(F.col("inclusion")) & ~F.exists("exclusions", matches_rule)
        )
        .select(
            "task_id",
            "table_name",
            F.equal_null("table_name", "picked").alias("launched"),
        )
        .distinct()
    )


def _parse_mappings(tasks_df: DataFrame, mappings_col: str) -> DataFrame:
    """Add the parsed document, its rules, and the first selection or null rule with its table."""

    def is_null_or_selection(rule: Column) -> Column:
        return F.is_variant_null(rule) | _is_selection(rule)

    raw_json = F.col(mappings_col)
    document = F.coalesce(
        parse_document(raw_json),
        F.when(is_json(raw_json), _deduplicate_json_members(raw_json)),
    )
    return (
        tasks_df.withColumn("_document", document)
        .withColumn(
            "_rules",
            get_json_field(F.col("_document"), RULES, as_type="array<variant>"),
        )
        .withColumn("_first_rule", F.get(F.filter("_rules", is_null_or_selection), 0))
        .withColumn(
            "_name",
            as_string(get_json_field(F.col("_first_rule"), OBJECT_LOCATOR, TABLE_NAME)),
        )
    )


def _deduplicate_json_members(raw_json: Column) -> Column:
    """Parse a document with duplicate keys, which VARIANT rejects, keeping only the rule fields.

    Parsing JSON into a struct keeps the last value of each duplicate key.
    """
    locator_schema = f"struct<`{SCHEMA_NAME}`: variant, `{TABLE_NAME}`: variant>"
    rule_schema = f"`{RULE_TYPE}` variant, `{RULE_ACTION}` variant, `{OBJECT_LOCATOR}` {locator_schema}"
    raw_rules = F.from_json(raw_json, f"{RULES} array<string>")[RULES]
    rules = F.transform(raw_rules, lambda rule: F.from_json(rule, rule_schema))
    return F.parse_json(F.to_json(F.struct(rules.alias(RULES))))


def _is_selection(rule: Column) -> Column:
    return get_json_field(rule, RULE_TYPE, as_type="string") == SELECTION


def _explode_include_rules(tasks_df: DataFrame, mappings_col: str) -> DataFrame:
    """Return one row per task and include rule, with its anchors and all the task's exclusions."""
    patterns = with_pushdown_barrier(
        exclusions=_extract_patterns(EXCLUDE), inclusions=_extract_patterns(INCLUDE)
    )
    selected_table = F.lower(F.nullif("_name", F.lit(""))).alias("picked")
    # An exact table name is selective enough to skip the schema anchor, leaving fewer anchor kinds.
    table_pattern = F.col("inclusion.table")
    schema_pattern = F.when(
        wildcards.has_wildcard(table_pattern), F.col("inclusion.schema")
    )
    anchors = with_pushdown_barrier(
        schema=wildcards.extract_pattern_anchor(
            schema_pattern.otherwise(wildcards.WILDCARD)
        ),
        table=wildcards.extract_pattern_anchor(table_pattern),
    )
    return (
        _parse_mappings(tasks_df, mappings_col)
        .select("task_id", selected_table, patterns)
        .select(
            "task_id",
            "picked",
            "exclusions",
            F.explode("inclusions").alias("inclusion"),
        )
        .select("*", anchors)
        .withColumn("kinds", F.array("schema.kind", "table.kind"))
        .withColumn("anchors", F.xxhash64("kinds", "schema.text", "table.text"))
        .drop("schema", "table")
    )


def _extract_patterns(action: str) -> Column:
    """Extract distinct ``schema`` and ``table`` patterns from selection rules with this action."""

    def matches_action(rule: Column) -> Column:
        return (
            get_json_field(rule, RULE_ACTION, as_type="string") == action
        ) & _is_selection(rule)

    def parse_locator(rule: Column) -> Column:
        schema_pattern, table_pattern = (
            wildcards.fold_ascii(as_string(get_json_field(rule, OBJECT_LOCATOR, name)))
            for name in (SCHEMA_NAME, TABLE_NAME)
        )
        return F.struct(schema_pattern.alias("schema"), table_pattern.alias("table"))

    def is_complete(patterns: Column) -> Column:
        return patterns["schema"].isNotNull() & patterns["table"].isNotNull()

    return F.array_distinct(
        F.filter(
            F.transform(F.filter("_rules", matches_action), parse_locator), is_complete
        )
    )


def _with_anchors(
    tables_df: DataFrame, kind_pairs: Sequence[Sequence[Row]]
) -> DataFrame:
    """Explode each table into one row per anchor pair it contains, limited to ``kind_pairs``."""
    pair_literals = (
        F.array(*(F.struct(*map(F.lit, kind)) for kind in pair)) for pair in kind_pairs
    )
    normalized_df = tables_df.select(
        "table_name",
        wildcards.fold_ascii(F.coalesce("source_schema", F.lit(""))).alias(
            "folded_schema"
        ),
        wildcards.fold_ascii(F.col("table_name")).alias("folded_table"),
    )
    kind_pairs_array = F.array(*pair_literals).cast(
        f"array<array<{wildcards.ANCHOR_KIND}>>"
    )
    schema_anchors = wildcards.extract_name_anchors(
        F.col("folded_schema"), F.col("kinds")[0]
    )
    table_anchors = wildcards.extract_name_anchors(
        F.col("folded_table"), F.col("kinds")[1]
    )
    return (
        normalized_df.withColumn("kinds", F.explode(kind_pairs_array))
        .withColumn("in_schema", F.explode(schema_anchors))
        .withColumn("in_table", F.explode(table_anchors))
        .select(
            *normalized_df.columns,
            F.xxhash64("kinds", "in_schema", "in_table").alias("anchors"),
        )
    )
