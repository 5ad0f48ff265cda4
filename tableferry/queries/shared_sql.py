"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

ACCOUNT_COLUMN_NAMES = (
    "account_id",
    "parent_id",
    "region_id",
    "holder",
    "balance",
    "paid_amount",
    "active",
    "opened",
    "updated_at",
    "notes",
)
ACCOUNT_COLUMNS = ", ".join(ACCOUNT_COLUMN_NAMES)

_DIGITS = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_NUMBER = rf"{_DIGITS}([eE][+-]?[0-9]+)?"
_TIME = r"[ T]([01]?\d|2[0-3]):(\d\d?)(?::(\d\d?)(\.\d+)?(?:Z|([+-])(\d\d:\d\d))?)?"


def trimmed(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def as_integer(expr: str, sql_type: str = "BIGINT") -> str:
    integer_part = rf"regexp_replace({trimmed(expr)}, '^([+-]?)([0-9]*).*', '\10\2')"
    return (
        f"CASE WHEN regexp_full_match({trimmed(expr)}, '{_DIGITS}') "
        f"THEN TRY_CAST({integer_part} AS {sql_type}) END"
    )


def as_decimal(expr: str, precision: int, scale: int) -> str:
    """Build a decimal cast via a wider type, because DuckDB misses overflow caused by rounding."""
    return (
        f"CASE WHEN regexp_full_match({trimmed(expr)}, '{_NUMBER}') THEN TRY_CAST("
        f"TRY_CAST({trimmed(expr)} AS DECIMAL(38,{scale})) AS DECIMAL({precision},{scale})) END"
    )


def as_double(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({trimmed(expr)}, '{_NUMBER}[dDfF]?') "
        f"THEN TRY_CAST(rtrim({trimmed(expr)}, 'dDfF') AS DOUBLE) "
        f"WHEN regexp_full_match({trimmed(expr)}, '(?i)nan|[+-]?inf(inity)?') "
        f"THEN TRY_CAST({trimmed(expr)} AS DOUBLE) END"
    )


def as_boolean(expr: str) -> str:
    return (
        f"CASE WHEN lower({trimmed(expr)}) IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN lower({trimmed(expr)}) IN ('false', 'f', 'no', 'n', '0') THEN false END"
    )


def _extract_datetime_part(
    expr: str, time_pattern: str, group: int, default: str
) -> str:
    pattern = rf"(?s)^(\d\d\d\d)(?:-(\d\d?)(?:-(\d\d?)(?:{time_pattern})?)?)?$"
    return f"coalesce(nullif(regexp_extract({trimmed(expr)}, '{pattern}', {group}), ''), {default})"


def as_date(expr: str, time_pattern: str = "[ T].*") -> str:
    year, month, day = (
        _extract_datetime_part(expr, time_pattern, *args)
        for args in ((1, "NULL"), (2, "'1'"), (3, "'1'"))
    )
    return f"TRY_CAST(nullif({year}, '0000') || '-' || {month} || '-' || {day} AS DATE)"


def as_timestamp(expr: str) -> str:
    hour, minute, second = (
        _extract_datetime_part(expr, _TIME, group, "'0'") for group in (4, 5, 6)
    )
    fraction = _extract_datetime_part(expr, _TIME, 7, "''")
    sign = _extract_datetime_part(expr, _TIME, 8, "'+'")
    time_of_day = f"{hour} || ':' || {minute} || ':' || {second} || left({fraction}, 7)"
    unsigned_offset = _extract_datetime_part(expr, _TIME, 9, "'00:00'")
    utc_offset = f"({sign} || '1')::INT * ({unsigned_offset} || ':00')::INTERVAL"
    return f"({as_date(expr, _TIME)} + TRY_CAST({time_of_day} AS TIME) - {utc_offset})"


def as_bytes(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '([0-9a-fA-F]{{2}})*') THEN unhex({expr}) END"


def as_text_list(expr: str) -> str:
    return (
        f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'ARRAY' "
        f"""THEN from_json({expr}, '["VARCHAR"]') END END"""
    )


def cut(expr: str, length: int = 30) -> str:
    return f"left({expr}, {length})"


def valid_name(name: str) -> str:
    return f"regexp_full_match({name}, '[a-zA-Z0-9_]{{1,64}}')"


def target_type_of(declared: str, identifier: str) -> str:
    """Build SQL that maps a declared type (lowercase, without spaces) to its target type."""
    precision = rf"regexp_extract({declared}, '^decimal\((\d+)(,\d+)?\)$', 1)"
    scale = rf"coalesce(nullif(regexp_extract({declared}, ',(\d+)\)$', 1), ''), '0')"
    return rf"""CASE
        WHEN regexp_full_match({declared}, '(var)?char\(\d+\)') THEN upper({declared})
        WHEN {declared} = 'char' THEN 'CHAR(1)'
        WHEN {identifier} THEN CASE
            WHEN {declared} IN ('int', 'integer', 'bigint', 'long', 'numeric')
                OR {declared} LIKE 'decimal%' THEN 'BIGINT' ELSE 'VARCHAR(30)' END
        WHEN {declared} IN ('int', 'integer') THEN 'INTEGER'
        WHEN {declared} IN ('bigint', 'long') THEN 'BIGINT'
        WHEN {declared} IN ('small', 'smallint', 'tinyint') THEN 'SMALLINT'
        WHEN {declared} = 'double' THEN 'DOUBLE PRECISION'
        WHEN {declared} = 'float' THEN 'REAL'
        WHEN {declared} IN ('boolean', 'date') THEN upper({declared})
        WHEN regexp_full_match({declared}, 'timestamp(\(\d+\))?') THEN 'TIMESTAMP'
        WHEN {declared} = 'binary' THEN 'BYTEA'
        WHEN {declared} = 'array' OR {declared} LIKE 'array<%>' THEN 'TEXT[]'
        WHEN regexp_full_match({declared}, '(?s)(map|struct)(<.*>)?') THEN 'JSONB'
        WHEN {declared} LIKE 'decimal%' THEN CASE
            WHEN TRY_CAST({precision} AS INT)
                BETWEEN greatest(1, TRY_CAST({scale} AS DOUBLE)) AND 38
            THEN 'NUMERIC(' || {precision} || ',' || {scale} || ')' END
        ELSE 'VARCHAR(255)' END"""


# Cast expressions for the ledger's non-string columns.
POSTING_CONVERSIONS = {
    "posting_id": as_integer("posting_id"),
    "account_id": as_integer("account_id"),
    "units": as_integer("units", "INT"),
    "amount": as_decimal("amount", 12, 2),
    "paid_amount": as_integer("paid_amount"),
    "fx_rate": as_double("fx_rate"),
    "posted_at": as_timestamp("posted_at"),
    "value_date": as_date("value_date"),
    "reversed": as_boolean("reversed"),
}

# Shared CTEs. Each is named after its constant, except VALIDATED_CELLS (judged_cells).
BUSINESS_COLUMNS = f"""
business_columns AS (
    SELECT *,
           CASE WHEN target_type LIKE '%CHAR(%' THEN 'string'
                WHEN target_type LIKE 'NUMERIC%' THEN replace(target_type, 'NUMERIC', 'decimal')
                WHEN target_type IN ('REAL', 'DOUBLE PRECISION') THEN 'double'
                WHEN target_type = 'INTEGER' THEN 'int'
                WHEN target_type = 'BYTEA' THEN 'binary'
                WHEN target_type = 'TEXT[]' THEN 'array<string>'
                WHEN target_type = 'JSONB' THEN 'json'
                ELSE lower(target_type) END AS load_type
    FROM (
        SELECT *, {target_type_of("declared", "identifier")} AS target_type
        FROM (
            SELECT *,
                   replace(lower(declared_type), ' ', '') AS declared,
                   contains(lower(column_name), 'id') AS identifier,
                   row_number() OVER (PARTITION BY table_name ORDER BY ordinal) AS place
            FROM catalog_columns
            WHERE NOT (ordinal = 0 AND lower(column_name) = 'op')
        )
    )
)"""

RECORDS = """
records AS (
    SELECT *, list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM staged_records
    WHERE record_text <> ''
)"""

CELLS = f"""{BUSINESS_COLUMNS}, {RECORDS},
cells AS (
    SELECT c.*, r.record_id, r.fields[c.place + 1] AS value
    FROM catalog_tables t
    JOIN records r USING (location)
    JOIN business_columns c USING (table_name)
)"""

_SCALE = r"TRY_CAST(regexp_extract(load_type, ',(\d+)', 1) AS INT)"
_PRECISION = r"TRY_CAST(regexp_extract(load_type, '(\d+),', 1) AS INT)"
_SMALLEST_OVERFLOW = f"('0' || repeat('9', {_PRECISION} - {_SCALE}) || '.' || repeat('9', {_SCALE}) || '5')"

VALIDATED_CELLS = f"""{CELLS},
judged_cells AS (
    SELECT *, value IS NOT NULL AND CASE load_type
        WHEN 'smallint' THEN {as_integer("value", "SMALLINT")} IS NULL
        WHEN 'int' THEN {as_integer("value", "INT")} IS NULL
        WHEN 'bigint' THEN {as_integer("value")} IS NULL
        WHEN 'double' THEN {as_double("value")} IS NULL
        WHEN 'boolean' THEN {as_boolean("value")} IS NULL
        WHEN 'timestamp' THEN {as_timestamp("value")} IS NULL
        WHEN 'date' THEN {as_date("value")} IS NULL
        WHEN 'binary' THEN {as_bytes("value")} IS NULL
        WHEN 'array<string>' THEN {as_text_list("value")} IS NULL
        WHEN 'string' THEN false
        WHEN 'json' THEN false
        ELSE coalesce(
            abs({as_decimal("value", 38, 16)}) >= TRY_CAST({_SMALLEST_OVERFLOW} AS DECIMAL(38,16)),
            true)
        END AS nulled
    FROM cells
)"""

TABLE_PROBLEMS = f"""
table_problems AS (
    SELECT table_name, location, count(c.ordinal) AS width,
           CASE WHEN NOT {valid_name("table_name")} THEN 'invalid_name'
                WHEN count(c.ordinal) = 0 THEN 'no_columns'
                WHEN count(c.target_type) < count(c.ordinal) THEN 'bad_type'
                WHEN count(DISTINCT lower(c.column_name)) < count(c.ordinal) THEN 'duplicate_column'
           END AS problem
    FROM catalog_tables LEFT JOIN business_columns c USING (table_name)
    GROUP BY table_name, location
)"""

OVERFLOWING_CELLS = r"""
overflowing_cells AS (
    SELECT * FROM (
        SELECT *,
               TRY_CAST(regexp_extract(target_type, 'CHAR\((\d+)\)', 1) AS INT) AS width,
               length(rtrim(left(value, 30), ' '))::INT AS stored_length
        FROM cells
    ) WHERE stored_length > width
)"""

EXPORT_STATE = """CASE WHEN status = 'stopped' AND progress_percent = 100 THEN 'ready'
    WHEN status = 'failed' THEN 'failed' ELSE 'waiting' END"""

TASK_OUTCOMES = f"""
ordered_polls AS (
    SELECT *, {EXPORT_STATE} AS state,
           row_number() OVER (PARTITION BY task_id ORDER BY polled_at, poll_id) AS place
    FROM (SELECT DISTINCT * FROM task_polls)
),
task_outcomes AS (
    SELECT t.task_id,
           coalesce(d.state, 'waiting') AS outcome,
           d.polled_at AS decided_at,
           floor((epoch_us(d.polled_at) - epoch_us(t.started_at)) / 1e6)::BIGINT AS wait_seconds,
           coalesce(d.place, (SELECT count(*) FROM ordered_polls p WHERE p.task_id = t.task_id))
               AS polls
    FROM export_tasks t
    LEFT JOIN (
        SELECT * FROM ordered_polls WHERE state <> 'waiting'
        QUALIFY place = min(place) OVER (PARTITION BY task_id)
    ) d USING (task_id)
)"""

TASK_TABLES = """
documents_of_tasks AS (
    SELECT task_id, table_mappings,
           CASE WHEN json_valid(table_mappings) THEN table_mappings END::JSON AS document
    FROM export_tasks
),
task_rules AS (
    SELECT task_id, unnest(rules) AS rule, generate_subscripts(rules, 1) AS place
    FROM (SELECT task_id, json_extract(document, '$.rules[*]') AS rules FROM documents_of_tasks)
),
task_tables AS (
    SELECT task_id,
           CASE WHEN error IS NULL THEN 200 ELSE 500 END AS status_code,
           CASE WHEN error IS NULL THEN name END AS table_name,
           CASE WHEN error IS NULL THEN rule ->> 'rule-action' END AS rule_action,
           error
    FROM (
        SELECT task_id, rule, rule -> 'object-locator' ->> 'table-name' AS name,
               CASE WHEN coalesce(table_mappings, '') = '' THEN 'missing_mappings'
                    WHEN document IS NULL THEN 'invalid_json'
                    WHEN json_type(document) = 'NULL' OR json_type(document, '$.rules') = 'OBJECT'
                        OR json_type(rule) = 'NULL' THEN 'invalid_shape'
                    WHEN task_id NOT IN (SELECT task_id FROM task_rules) THEN 'no_rules'
                    WHEN rule IS NULL THEN 'no_selection_rule'
                    WHEN coalesce(name, '') = '' THEN 'no_table_name' END AS error
        FROM documents_of_tasks
        LEFT JOIN (
            SELECT task_id, arg_min(rule, place) AS rule
            FROM task_rules
            WHERE json_type(rule) = 'NULL' OR (rule ->> 'rule-type') = 'selection'
            GROUP BY task_id
        ) USING (task_id)
    )
)"""


def records_from_clause(table: str) -> str:
    """Build a FROM clause for one table's records. Requires the ``RECORDS`` CTE."""
    return f"FROM records JOIN catalog_tables USING (location) WHERE table_name = '{table}'"
