"""DuckDB reference queries for the catalog jobs."""

from tableferry.queries.shared_sql import (
    BUSINESS_COLUMNS,
    TABLE_PROBLEMS,
    target_type_of,
    valid_name,
)

FLAG_TABLE_NAMES = (
    f"SELECT table_name, {valid_name('table_name')} AS is_valid FROM catalog_tables"
)

MAP_CATALOG_TYPES = f"""
WITH {BUSINESS_COLUMNS}
SELECT table_name, ordinal, column_name, load_type, target_type FROM business_columns
"""

GENERATE_TARGET_DDL = f"""
WITH {BUSINESS_COLUMNS}, {TABLE_PROBLEMS}
SELECT table_name, problem,
       CASE WHEN problem IS NULL THEN
           'CREATE TABLE public.'
           || if(table_name[1] BETWEEN '0' AND '9', '"' || table_name || '"', table_name)
           || ' (' || string_agg(
               '"' || replace(column_name, '"', '""') || '" ' || target_type, ', ' ORDER BY ordinal)
           || ')' END AS ddl
FROM table_problems LEFT JOIN business_columns USING (table_name)
GROUP BY table_name, problem
"""

AUDIT_IDENTIFIER_RULE = f"""
WITH {BUSINESS_COLUMNS}
SELECT table_name, ordinal, column_name, declared_type, target_type,
       {target_type_of("declared", "false")} AS plain_type
FROM business_columns
WHERE identifier
  AND NOT contains('_' || lower(column_name) || '_', '_id_')
  AND target_type IS DISTINCT FROM plain_type
"""

_LINKS = """
links AS (
    SELECT DISTINCT child_table AS child, parent_table AS parent
    FROM table_links
    WHERE child_table <> parent_table
      AND child_table IN (SELECT table_name FROM catalog_tables)
      AND parent_table IN (SELECT table_name FROM catalog_tables)
)"""

ORDER_TABLES_BY_DEPENDENCY = f"""
WITH RECURSIVE {_LINKS},
ancestors AS (
    SELECT child, parent FROM links
    UNION
    SELECT a.child, l.parent FROM ancestors a JOIN links l ON l.child = a.parent
),
endless AS (
    SELECT child FROM ancestors WHERE parent IN (SELECT child FROM ancestors WHERE child = parent)
),
chains AS (
    SELECT table_name, 0 AS steps FROM catalog_tables WHERE table_name NOT IN (FROM endless)
    UNION
    SELECT l.child, c.steps + 1
    FROM chains c JOIN links l ON l.parent = c.table_name
    WHERE l.child NOT IN (FROM endless)
)
SELECT table_name,
       (SELECT count(*) FROM links WHERE child = t.table_name) AS parents,
       (SELECT max(steps) FROM chains c WHERE c.table_name = t.table_name) AS wave
FROM catalog_tables t
"""

GROUP_TABLES_FOR_CUTOVER = f"""
WITH RECURSIVE {_LINKS},
ties AS (SELECT child, parent FROM links UNION ALL SELECT parent, child FROM links),
reached AS (
    SELECT table_name, table_name AS other FROM catalog_tables
    UNION
    SELECT t.parent, r.other
    FROM reached r JOIN ties t ON t.child = r.table_name
    WHERE r.other < t.parent
)
SELECT table_name, min(other) AS group_name, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached
GROUP BY table_name
"""

ORDER_ROWS_PARENT_FIRST = """
WITH RECURSIVE layers AS (
    SELECT account_id,
           if(parent_id IS NULL OR parent_id = account_id, 'rooted', 'dangling') AS status,
           account_id AS top_id,
           0 AS depth
    FROM source_accounts
    WHERE parent_id IS NULL
       OR parent_id = account_id
       OR parent_id NOT IN (SELECT account_id FROM source_accounts)
    UNION ALL
    SELECT a.account_id, l.status, l.top_id, l.depth + 1
    FROM source_accounts a JOIN layers l ON a.parent_id = l.account_id
    WHERE a.account_id <> a.parent_id
)
SELECT account_id, coalesce(status, 'cycle') AS status, top_id, depth
FROM source_accounts LEFT JOIN layers USING (account_id)
"""

RESOLVE_TARGET_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY target_name) AS shared_by
FROM (
    SELECT table_name,
           left(if(table_name < 'A', table_name, lower(table_name)), 63) AS target_name
    FROM catalog_tables
    WHERE {valid_name("table_name")}
)
"""
