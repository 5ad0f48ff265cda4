"""DuckDB reference queries for the staging jobs."""

from tableferry.queries.shared_sql import (
    BUSINESS_COLUMNS,
    CELLS,
    RECORDS,
    TABLE_PROBLEMS,
)

EXPORT_FULL_LOAD = """
SELECT 'I' AS op,
       account_id::VARCHAR AS account_id,
       parent_id::VARCHAR AS parent_id,
       nullif(region_id, '') AS region_id,
       nullif(holder, '') AS holder,
       balance::VARCHAR AS balance,
       paid_amount::VARCHAR AS paid_amount,
       active::VARCHAR AS active,
       opened::VARCHAR AS opened,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS updated_at,
       nullif(notes, '') AS notes
FROM source_accounts
"""

STAGE_MULTILINE_TEXT = (
    "SELECT page_id, nullif(url, '') AS url, nullif(html, '') AS html FROM pages"
)

SCAN_STAGED_CSV = f"""
WITH {RECORDS}
SELECT location, file_name,
       fields[1:list_max(list_transform(fields, lambda f, i: if(f IS NULL, 0, i)))] AS fields
FROM records
"""

RESTAGE_EVEN_FILES = f"""
WITH {RECORDS}
SELECT location,
       (count(*) + 9899) // 9900 AS files,
       count(*) AS records,
       sum(list_count(fields))::BIGINT AS filled_fields,
       coalesce(sum(list_sum(list_transform(fields, lambda f: length(f)))), 0)::BIGINT
           AS characters,
       least(count(*), 9900) AS largest_file
FROM records
GROUP BY location
"""

BIND_CATALOG_COLUMNS = f"""
WITH {CELLS}
SELECT table_name, record_id, ordinal, column_name, value FROM cells
"""

COUNT_STAGED_ROWS = """
SELECT table_name,
       count(DISTINCT file_name) AS files,
       count(nullif(record_text, '')) AS staged_rows,
       count(nullif(record_text, '')) // 9900 + 1 AS write_batches
FROM catalog_tables LEFT JOIN staged_records USING (location)
GROUP BY table_name
"""

VALIDATE_STAGED_FILES = f"""
WITH {BUSINESS_COLUMNS}, {RECORDS}, {TABLE_PROBLEMS}
SELECT s.location, s.file_name, t.table_name,
       count(r.record_id) AS records,
       count(*) - count(r.record_id) AS blank_lines,
       CASE WHEN t.table_name IS NOT NULL
            THEN count(*) FILTER (len(r.fields) < t.width + 1) END AS short_records,
       CASE WHEN t.table_name IS NOT NULL
            THEN count(*) FILTER (len(r.fields) > t.width + 1) END AS long_records,
       count(r.record_id) FILTER (r.fields[1] IS DISTINCT FROM 'I') AS other_flags
FROM staged_records s
LEFT JOIN records r ON r.record_id = s.record_id
LEFT JOIN table_problems t ON t.location = s.location
GROUP BY s.location, s.file_name, t.table_name
"""

FIND_REPEATED_FILES = """
WITH files AS (
    SELECT location, file_name,
           list(record_text ORDER BY record_id) AS content,
           min(landed_at) AS landed_at,
           count(nullif(record_text, '')) AS records
    FROM staged_records
    GROUP BY location, file_name
)
SELECT location, file_name,
       first_value(file_name) OVER (PARTITION BY location, content ORDER BY landed_at, file_name)
           AS original_file,
       records
FROM files
QUALIFY file_name <> original_file
"""
