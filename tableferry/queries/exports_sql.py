"""DuckDB reference queries for the export task jobs."""

from tableferry.queries.shared_sql import EXPORT_STATE, TASK_OUTCOMES, TASK_TABLES

CLASSIFY_EXPORT_STATUS = (
    f"SELECT poll_id, task_id, {EXPORT_STATE} AS state FROM task_polls"
)

AWAIT_EXPORT_COMPLETION = f"WITH {TASK_OUTCOMES} SELECT * FROM task_outcomes"

FIND_STALLED_EXPORTS = f"""
WITH {TASK_OUTCOMES},
runs AS (
    SELECT *,
           place - row_number() OVER (PARTITION BY task_id, status, progress_percent ORDER BY place)
               AS run,
           max(place) OVER (PARTITION BY task_id) AS last_place
    FROM ordered_polls
    QUALIFY bool_and(state = 'waiting') OVER (PARTITION BY task_id)
)
SELECT task_id, status, progress_percent,
       min(polled_at) AS stalled_since, max(polled_at) AS last_polled_at, count(*) AS polls
FROM runs
GROUP BY task_id, status, progress_percent, run
HAVING max(place) = max(last_place) AND last_polled_at >= stalled_since + INTERVAL 600 SECONDS
"""

EXTRACT_TABLE_NAMES = f"WITH {TASK_TABLES} SELECT * FROM task_tables"


def _like(name: str, pattern: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = "abcdefghijklmnopqrstuvwxyz"
    escaped = f"replace(replace({pattern}, '!', '!!'), '_', '!_')"
    return (
        f"translate({name}, '{upper}', '{lower}') "
        f"LIKE translate({escaped}, '{upper}', '{lower}') ESCAPE '!'"
    )


RESOLVE_SELECTION_RULES = f"""
WITH {TASK_TABLES},
selections AS MATERIALIZED (
    SELECT task_id,
           rule ->> 'rule-action' AS action,
           rule -> 'object-locator' ->> 'schema-name' AS schema_pattern,
           rule -> 'object-locator' ->> 'table-name' AS table_pattern
    FROM task_rules
    WHERE (rule ->> 'rule-type') = 'selection'
      AND json_type(rule -> 'object-locator' -> 'schema-name') = 'VARCHAR'
      AND json_type(rule -> 'object-locator' -> 'table-name') = 'VARCHAR'
),
covered AS (
    SELECT task_id, table_name
    FROM selections
    JOIN catalog_tables
      ON {_like("coalesce(source_schema, '')", "schema_pattern")}
     AND {_like("table_name", "table_pattern")}
    GROUP BY task_id, table_name
    HAVING bool_or(action = 'include') AND NOT bool_or(action = 'exclude')
)
SELECT task_id, c.table_name, coalesce(c.table_name = lower(n.table_name), false) AS launched
FROM covered c JOIN task_tables n USING (task_id)
"""

REPORT_MIGRATION_COVERAGE = f"""
WITH {TASK_OUTCOMES}, {TASK_TABLES},
tasks AS (
    SELECT lower(table_name) AS name, outcome
    FROM task_tables JOIN task_outcomes USING (task_id)
    WHERE error IS NULL
),
progress AS (
    SELECT source_schema,
           table_name IN (SELECT name FROM tasks) AS has_task,
           table_name IN (SELECT name FROM tasks WHERE outcome = 'ready') AS has_ready,
           table_name IN (SELECT name FROM tasks WHERE outcome = 'failed') AS has_failed,
           location IN (SELECT location FROM staged_records WHERE record_text <> '') AS has_records
    FROM catalog_tables
)
SELECT source_schema,
       count(*) AS table_count,
       count(*) FILTER (has_task) AS with_task,
       count(*) FILTER (has_ready) AS exported,
       count(*) FILTER (has_failed AND NOT has_ready) AS failed,
       count(*) FILTER (has_records) AS staged
FROM progress
GROUP BY source_schema
"""
