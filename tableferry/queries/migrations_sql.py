"""DuckDB reference queries for the migration jobs."""

from tableferry.queries.conversions_sql import CAST_STRUCTURED_TYPES
from tableferry.queries.shared_sql import (
    BUSINESS_COLUMNS,
    VALIDATED_CELLS,
    OVERFLOWING_CELLS,
    RECORDS,
    TABLE_PROBLEMS,
    TASK_OUTCOMES,
    TASK_TABLES,
    as_boolean,
    as_date,
    as_decimal,
    as_double,
    as_integer,
    as_timestamp,
    cut,
    records_from_clause,
    valid_name,
)

MIGRATE_TABLE = f"""
WITH {RECORDS}
SELECT {as_integer("fields[2]")} AS invoice_id,
       {as_integer("fields[3]")} AS account_id,
       {cut("fields[4]")} AS guid,
       {as_decimal("fields[5]", 12, 2)} AS total,
       {as_integer("fields[6]")} AS paid_amount,
       {as_double("fields[7]")} AS tax_rate,
       {as_integer("fields[8]", "INT")} AS line_count,
       {as_boolean("fields[9]")} AS settled,
       {as_timestamp("fields[10]")} AS issued_at,
       {as_date("fields[11]")} AS due_date,
       {cut("fields[12]")} AS valid_from,
       {cut("fields[13]")} AS notes
{records_from_clause("invoices")}
"""

MIGRATE_TABLE_AS_DECLARED = rf"""
WITH {BUSINESS_COLUMNS}, {RECORDS},
widths AS (
    SELECT place, TRY_CAST(regexp_extract(target_type, '\d+') AS INT) AS width
    FROM business_columns
    WHERE table_name = 'tickets'
)
SELECT {as_integer("fields[2]")} AS ticket_id,
       {as_integer("fields[3]")} AS account_id,
       left(fields[4], (SELECT width FROM widths WHERE place = 3)) AS subject,
       left(fields[5], (SELECT width FROM widths WHERE place = 4)) AS body,
       left(fields[6], (SELECT width FROM widths WHERE place = 5)) AS resolution,
       {as_integer("fields[7]", "SMALLINT")} AS priority,
       {as_decimal("fields[8]", 8, 2)} AS prepaid_fee,
       {as_timestamp("fields[9]")} AS decided_at,
       {as_boolean("fields[10]")} AS escalated
{records_from_clause("tickets")}
"""

EXPORT_AND_MIGRATE_TABLE = f"""
SELECT * REPLACE (
    nullif({cut("region_id")}, '') AS region_id,
    nullif({cut("holder")}, '') AS holder,
    trunc(paid_amount)::BIGINT AS paid_amount,
    nullif({cut("notes")}, '') AS notes
)
FROM source_accounts
"""

MIGRATE_RICH_TYPES_LOSSLESS = "SELECT * FROM source_devices"

MIGRATE_WITH_QUARANTINE = f"""
WITH {VALIDATED_CELLS},
faults AS (
    SELECT record_id, count(*) + 1 AS expected,
           string_agg(column_name, ',' ORDER BY ordinal) FILTER (nulled) AS names
    FROM judged_cells
    WHERE table_name = 'invoices'
    GROUP BY record_id
)
SELECT record_id, file_name,
       CASE WHEN len(fields) <> expected THEN 'wrong_width'
            WHEN names IS NOT NULL THEN 'unreadable'
            ELSE 'loaded' END AS verdict,
       CASE WHEN verdict = 'unreadable' THEN names END AS bad_columns
FROM records JOIN faults USING (record_id)
"""

_TABLE_REPORTS = f"""{VALIDATED_CELLS}, {TABLE_PROBLEMS}, {OVERFLOWING_CELLS},
table_reports AS (
    SELECT table_name,
           CASE WHEN problem IS NOT NULL THEN problem
                WHEN first_width < width + 1 THEN 'too_narrow'
                WHEN table_name IN (SELECT table_name FROM overflowing_cells) THEN 'too_long'
                ELSE 'loaded' END AS status,
           staged_rows
    FROM table_problems
    JOIN (
        SELECT location, count(*) AS staged_rows, arg_min(len(fields), record_id) AS first_width
        FROM records
        GROUP BY location
    ) USING (location)
)"""

MIGRATE_ALL_TABLES = f"""
WITH {_TABLE_REPORTS}
SELECT table_name, status, staged_rows,
       CASE WHEN status = 'loaded' THEN staged_rows END AS target_rows,
       CASE WHEN status = 'loaded' THEN null_cells END AS null_values
FROM table_reports
LEFT JOIN (
    SELECT table_name, count(*) FILTER (value IS NULL OR nulled) AS null_cells
    FROM judged_cells
    GROUP BY table_name
) USING (table_name)
"""

LOAD_REMOTE_DATABASE = f"SELECT * EXCLUDE (record_id) FROM ({CAST_STRUCTURED_TYPES})"

RUN_MIGRATION_WORKFLOW = f"""
WITH {_TABLE_REPORTS}, {TASK_OUTCOMES}, {TASK_TABLES},
judged_tasks AS (
    SELECT task_id, decided_at, staged_rows,
           CASE WHEN outcome = 'ready' THEN n.table_name END AS table_name,
           CASE WHEN outcome <> 'ready' THEN outcome
                WHEN error IS NOT NULL THEN 'no_name'
                WHEN NOT {valid_name("n.table_name")} THEN 'invalid_name'
                WHEN lower(n.table_name) NOT IN (SELECT table_name FROM catalog_tables)
                THEN 'unknown_table'
                ELSE coalesce(status, 'no_data') END AS verdict
    FROM task_outcomes
    JOIN task_tables n USING (task_id)
    LEFT JOIN table_reports r ON r.table_name = lower(n.table_name)
)
SELECT task_id, table_name,
       if(verdict = 'loaded' AND place > 1, 'target_exists', verdict) AS outcome,
       CASE WHEN outcome = 'loaded' THEN staged_rows END AS loaded_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY lower(table_name), verdict ORDER BY decided_at, task_id) AS place
    FROM judged_tasks
)
"""

_TEXT_COLUMNS = {
    "region": "r_name",
    "nation": "n_name",
    "customer": "c_name, c_mktsegment",
    "supplier": "s_name",
    "part": "p_name, p_brand, p_type",
    "orders": "o_orderstatus, o_orderpriority",
    "lineitem": "l_returnflag, l_linestatus",
    "events": "event_type, props",
    "documents": "text, lang, source",
}

MIGRATE_SOURCE_SCHEMA = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS target_rows,
           count(*) FILTER (
               len(list_filter([{text_columns}], lambda t: length(t) NOT BETWEEN 1 AND 30)) > 0
           ) AS altered_rows
    FROM {table}""" for table, text_columns in _TEXT_COLUMNS.items())

_KEYED_RECORDS = f"""{RECORDS},
keyed_records AS (
    SELECT table_name, record_id, fields, {as_integer("fields[2]")} AS key_value,
           {as_integer("fields[3]")} AS reference,
           row_number() OVER (
               PARTITION BY table_name, key_value ORDER BY landed_at DESC, record_id DESC) AS age
    FROM records JOIN catalog_tables USING (location)
)"""


def _build_verdicts_query(table: str, parent_keys: str) -> str:
    return f"""
    SELECT table_name, record_id, key_value,
           CASE WHEN key_value IS NULL THEN 'no_key'
                WHEN age > 1 THEN 'superseded'
                WHEN fields[1] = 'D' THEN 'deleted'
                WHEN fields[3] IS NULL OR reference IN ({parent_keys}) THEN 'loaded'
                ELSE 'orphan' END AS verdict
    FROM keyed_records WHERE table_name = '{table}'"""


MIGRATE_RELATED_TABLES = f"""
WITH {_KEYED_RECORDS},
invoices AS ({_build_verdicts_query("invoices", "SELECT account_id FROM source_accounts")})
FROM invoices
UNION ALL {_build_verdicts_query("tickets", "SELECT account_id FROM source_accounts")}
UNION ALL {_build_verdicts_query("payments", "SELECT key_value FROM invoices WHERE verdict = 'loaded'")}
"""

MIGRATE_ACCOUNT_SUBSET = f"""
WITH RECURSIVE {_KEYED_RECORDS},
chosen AS (SELECT account_id FROM source_accounts WHERE region_id = 'WB'),
needed(account_id) AS (
    FROM chosen UNION SELECT parent_id FROM needed JOIN source_accounts USING (account_id)
),
owned AS (
    FROM keyed_records WHERE table_name IN ('invoices', 'tickets') AND reference IN (FROM chosen)
)
SELECT 'source_accounts' AS table_name, account_id AS row_id,
       if(region_id = 'WB', 'chosen', 'ancestor') AS role
FROM source_accounts JOIN needed USING (account_id)
UNION ALL
SELECT 'source_devices', device_id, 'dependent' FROM source_devices JOIN chosen USING (account_id)
UNION ALL
SELECT 'staged_postings', record_id, 'dependent' FROM staged_postings
WHERE {as_integer("account_id")} IN (FROM chosen)
UNION ALL
SELECT table_name, record_id, 'dependent' FROM owned
UNION ALL
SELECT table_name, record_id, 'dependent' FROM keyed_records
WHERE table_name = 'payments'
  AND reference IN (SELECT key_value FROM owned WHERE table_name = 'invoices')
"""
