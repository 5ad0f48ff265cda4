"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from tableferry.queries import migrations_sql, reconciliation_sql
from tableferry.queries.shared_sql import (
    EXPORT_STATE,
    POSTING_CONVERSIONS,
    RECORDS,
    as_boolean,
    as_decimal,
    as_integer,
    as_timestamp,
    cut,
    records_from_clause,
)

STREAM_MIGRATION_WORKFLOW = f"""
SELECT * FROM ({migrations_sql.RUN_MIGRATION_WORKFLOW}) WHERE outcome <> 'waiting'
"""

STREAM_STAGED_LOAD = f"""
WITH {RECORDS}
SELECT {as_integer("fields[2]")} AS payment_id,
       {as_integer("fields[3]")} AS invoice_id,
       {cut("fields[4]")} AS channel,
       {cut("fields[5]")} AS currency,
       {as_decimal("fields[6]", 14, 2)} AS amount,
       {as_decimal("fields[7]", 4, 2)} AS fee,
       {as_timestamp("fields[8]")} AS received_at,
       {as_boolean("fields[9]")} AS refunded
{records_from_clause("payments")}
"""

STREAM_APPLY_CHANGES = reconciliation_sql.APPLY_CHANGES

STREAM_EXPORT_MONITOR = f"""
SELECT task_id, status, progress_percent, {EXPORT_STATE} AS state,
       min(polled_at) OVER (PARTITION BY task_id) AS first_polled_at,
       polled_at AS last_polled_at
FROM task_polls
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY polled_at DESC, poll_id DESC) = 1
"""

STREAM_REPLICATION_LAG = """
SELECT date_trunc('hour', committed_at) AS hour_start,
       count(*) AS changes,
       count(*) FILTER (op = 'I') AS inserts,
       count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes,
       sum(lag_micros)::BIGINT / 1e6 / count(*) AS mean_lag_seconds,
       max(lag_micros) / 1e6 AS max_lag_seconds
FROM (
    SELECT DISTINCT change_seq, op, committed_at,
           greatest(epoch_us(landed_at) - epoch_us(committed_at), 0) AS lag_micros
    FROM account_changes
)
GROUP BY hour_start
"""

STREAM_CONVERSION_ERRORS = " UNION ALL ".join(f"""
    SELECT date_trunc('hour', landed_at) AS hour_start, '{name}' AS column_name,
           count(*) AS records, count({name}) AS filled,
           count({name}) - count({cast_expr}) AS unreadable
    FROM staged_postings
    GROUP BY hour_start""" for name, cast_expr in POSTING_CONVERSIONS.items())
