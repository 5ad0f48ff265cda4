"""DuckDB reference queries for the reconciliation jobs."""

from tableferry.queries.shared_sql import (
    ACCOUNT_COLUMN_NAMES,
    ACCOUNT_COLUMNS,
    as_decimal,
    as_integer,
)

VERIFY_LOAD_COUNTS = """
SELECT *, source_rows = target_rows AS matches
FROM (
    SELECT (SELECT count(*) FROM source_accounts) AS source_rows,
           (SELECT count(*) FROM target_accounts) AS target_rows
)
"""

_ROW_COUNTS = f"""
row_counts AS (
    SELECT {ACCOUNT_COLUMNS},
           count(*) FILTER (side = 'source') AS source_count,
           count(*) FILTER (side = 'target') AS target_count
    FROM (
        SELECT *, 'source' AS side FROM source_accounts
        UNION ALL
        SELECT *, 'target' FROM target_accounts
    )
    GROUP BY {ACCOUNT_COLUMNS}
)"""

RECONCILE_ROWS = (
    f"WITH {_ROW_COUNTS} SELECT * FROM row_counts WHERE source_count <> target_count"
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(s.{name} IS DISTINCT FROM t.{name}) THEN '{name}' END"
    for name in ACCOUNT_COLUMN_NAMES
)

RECONCILE_BY_KEY = f"""
SELECT s.account_id,
       if(count(*) > 1, 'duplicated', 'changed') AS status,
       count(*) AS target_rows,
       nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
FROM source_accounts s JOIN target_accounts t ON s.account_id = t.account_id
GROUP BY s.account_id
HAVING target_rows > 1 OR changed_columns IS NOT NULL
UNION ALL
SELECT account_id, 'missing', 0, NULL
FROM source_accounts ANTI JOIN target_accounts USING (account_id)
UNION ALL
SELECT account_id, 'extra', count(*), NULL
FROM target_accounts ANTI JOIN source_accounts USING (account_id)
GROUP BY account_id
"""

RECONCILE_KEY_RANGES = f"""
WITH {_ROW_COUNTS}
SELECT account_id - (account_id % 1000 + 1000) % 1000 AS range_start,
       sum(source_count)::BIGINT AS source_rows,
       sum(target_count)::BIGINT AS target_rows,
       coalesce(sum(balance * source_count), 0)::DECIMAL(38,2) AS source_balance,
       coalesce(sum(balance * target_count), 0)::DECIMAL(38,2) AS target_balance,
       bool_and(source_count = target_count) AS matches
FROM row_counts
GROUP BY range_start
"""

RECONCILE_CONTROL_TOTALS = f"""
SELECT account AS account_id,
       count(*) AS postings,
       coalesce(sum(due), 0)::DECIMAL(38,2) AS amount_total,
       coalesce(sum(declared), 0)::DECIMAL(38,2) AS paid_declared,
       coalesce(sum(loaded), 0)::DECIMAL(38,2) AS paid_loaded,
       paid_declared - paid_loaded AS paid_lost
FROM (
    SELECT {as_integer("account_id")} AS account,
           {as_decimal("amount", 12, 2)} AS due,
           {as_decimal("paid_amount", 12, 2)} AS declared,
           {as_integer("paid_amount")} AS loaded
    FROM staged_postings
)
GROUP BY account
"""

_NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("updated_at", *ACCOUNT_COLUMN_NAMES)
)

DEDUPLICATE_TARGET = f"""
SELECT *, count(*) OVER (PARTITION BY account_id) - 1 AS removed
FROM target_accounts
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {_NEWEST_FIRST}) = 1
"""

REPAIR_TARGET = f"""
SELECT s.*,
       CASE WHEN status IS NULL THEN 'kept' WHEN status = 'missing' THEN 'inserted'
            ELSE 'replaced' END AS action
FROM source_accounts s LEFT JOIN ({RECONCILE_BY_KEY}) USING (account_id)
"""

LOAD_INCREMENTAL_UPSERT = """
WITH mark AS (SELECT max(updated_at) FROM target_accounts),
due AS (SELECT * FROM source_accounts WHERE (FROM mark) IS NULL OR updated_at > (FROM mark))
SELECT * FROM due
UNION ALL
SELECT * FROM target_accounts ANTI JOIN due USING (account_id)
"""

APPLY_CHANGES = f"""
WITH last_changes AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) = 1
)
SELECT {ACCOUNT_COLUMNS}, change_seq AS last_seq FROM last_changes WHERE op <> 'D'
UNION ALL
SELECT *, NULL FROM source_accounts ANTI JOIN last_changes USING (account_id)
"""

CHECK_CHANGE_CONFLICTS = """
WITH steps AS (
    SELECT *,
           lag(change_seq) OVER in_order AS previous_seq,
           coalesce(lag(op) OVER in_order <> 'D',
                    account_id IN (SELECT account_id FROM source_accounts)) AS existed
    FROM (SELECT DISTINCT change_seq, account_id, op FROM account_changes)
    WINDOW in_order AS (PARTITION BY account_id ORDER BY change_seq)
)
SELECT change_seq, account_id,
       CASE op WHEN 'I' THEN 'insert_exists' WHEN 'D' THEN 'delete_missing'
               ELSE 'update_missing' END AS conflict,
       previous_seq
FROM steps
WHERE existed = (op = 'I')
"""
