"""DuckDB reference queries for the audit jobs."""

from tableferry.queries.shared_sql import (
    CELLS,
    VALIDATED_CELLS,
    OVERFLOWING_CELLS,
    as_boolean,
    as_decimal,
    as_double,
    as_integer,
    as_text_list,
    cut,
)

AUDIT_CONVERSION_LOSSES = rf"""
WITH {VALIDATED_CELLS}
SELECT table_name, ordinal, column_name, load_type,
       count(value) AS filled,
       count(*) FILTER (nulled) AS nulled,
       count(*) FILTER (load_type = 'string' AND length(value) > 30) AS cut,
       count(*) FILTER (
           (load_type LIKE '%int' OR load_type LIKE 'decimal%') AND NOT nulled
           AND length(rtrim(split_part(({as_decimal("value", 38, 16)})::VARCHAR, '.', 2), '0'))
               > coalesce(TRY_CAST(regexp_extract(load_type, ',(\d+)', 1) AS INT), 0)
       ) AS rounded
FROM judged_cells
WHERE load_type IS NOT NULL
GROUP BY table_name, ordinal, column_name, load_type
"""

CHECK_TARGET_WIDTHS = f"""
WITH {CELLS}, {OVERFLOWING_CELLS}
SELECT table_name, ordinal, column_name, width,
       count(*) AS too_long, max(stored_length) AS longest, min(record_id) AS first_record_id
FROM overflowing_cells
GROUP BY table_name, ordinal, column_name, width
"""

FIND_TRUNCATION_COLLISIONS = f"""
SELECT column_name, {cut("value")} AS kept_text,
       count(DISTINCT value) AS distinct_values, count(*) AS records
FROM (SELECT terminal_id, voided_at, external_ref, memo FROM staged_postings)
UNPIVOT (value FOR column_name IN (terminal_id, voided_at, external_ref, memo))
GROUP BY column_name, kept_text
HAVING distinct_values > 1
"""

PROFILE_STAGED_COLUMNS = f"""
WITH {CELLS},
commonest AS (
    SELECT table_name, ordinal, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY table_name, ordinal, value
    QUALIFY row_number() OVER (PARTITION BY table_name, ordinal ORDER BY count(*) DESC, value) = 1
)
SELECT table_name, ordinal, column_name,
       count(*) AS records,
       count(*) - count(value) AS "nulls",
       count(DISTINCT value) AS distinct_values,
       min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length,
       top_value,
       coalesce(top_count, 0) AS top_count
FROM cells LEFT JOIN commonest USING (table_name, ordinal)
GROUP BY table_name, ordinal, column_name, top_value, top_count
"""

SUGGEST_COLUMN_TYPES = rf"""
WITH {CELLS}
SELECT table_name, ordinal, column_name, count(value) AS filled,
       CASE WHEN count(value) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9]\d{{0,17}})')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9]\d{{0,17}})(\.\d{{1,18}})?'))
            THEN printf('decimal(%d,%d)',
                        max(length(regexp_extract(value, '\d+')))
                            + max(length(split_part(value, '.', 2))),
                        max(length(split_part(value, '.', 2))))
            WHEN count({as_boolean("value")}) = count(value) THEN 'boolean'
            WHEN bool_and(regexp_full_match(value, '[1-9]\d\d\d-\d\d-\d\d'))
                AND count(TRY_CAST(value AS DATE)) = count(value) THEN 'date'
            ELSE printf('varchar(%d)', max(length(value))) END AS suggested_type
FROM cells
WHERE load_type = 'string'
GROUP BY table_name, ordinal, column_name
"""

CHECK_PRIMARY_KEY = f"""
SELECT number AS posting_id,
       count(*) AS records,
       count(DISTINCT spelling) AS spellings,
       min(record_id) AS first_record_id,
       max(record_id) AS last_record_id
FROM (
    SELECT record_id, posting_id AS spelling, {as_integer("posting_id")} AS number
    FROM staged_postings
)
GROUP BY number
HAVING records > 1 OR number IS NULL
"""

FIND_ORPHAN_ROWS = f"""
SELECT record_id, raw_text, number AS account_id,
       if(number IS NULL, 'unreadable', 'unknown') AS reason
FROM (
    SELECT record_id, account_id AS raw_text, {as_integer("account_id")} AS number
    FROM staged_postings
)
WHERE raw_text IS NOT NULL AND NOT EXISTS (FROM source_accounts WHERE account_id = number)
"""

FIND_HOT_KEYS = f"""
SELECT number AS account_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM (SELECT {as_integer("account_id")} AS number FROM staged_postings)
WHERE number IS NOT NULL
GROUP BY number
QUALIFY estimated_rows * 200 >= total_rows
"""

FIND_REJECTED_VALUES = rf"""
WITH {CELLS}
SELECT table_name, ordinal, column_name, reason,
       count(*) AS cells, min(record_id) AS first_record_id
FROM (
    SELECT *, abs({as_double("value")}) AS size,
           contains(replace(value, '\\', ''), '\u0000') AS escaped_zero,
           CASE WHEN load_type = 'string' AND contains(left(value, 30), chr(0))
                THEN 'zero_character'
                WHEN load_type = 'json' AND NOT json_valid(value) THEN 'invalid_json'
                WHEN escaped_zero AND (load_type = 'json'
                    OR load_type = 'array<string>' AND {as_text_list("value")} IS NOT NULL)
                THEN 'zero_character'
                WHEN target_type = 'REAL' AND isfinite(size) AND size > 0
                    AND (size >= pow(2, 128) - pow(2, 103) OR size <= pow(2, -150))
                THEN 'out_of_range' END AS reason
    FROM cells
)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

DISCOVER_FOREIGN_KEYS = f"""
WITH {CELLS},
counted AS (
    SELECT *, count(*) AS copies, count(*) OVER own AS different, sum(count(*)) OVER own AS filled
    FROM (
        SELECT table_name, ordinal, column_name, location, {as_integer("value")} AS id
        FROM cells JOIN catalog_tables USING (table_name)
        WHERE identifier AND load_type = 'bigint'
        UNION ALL
        SELECT 'source_accounts', 0, 'account_id', NULL, account_id FROM source_accounts
    )
    WHERE id IS NOT NULL
    GROUP BY table_name, ordinal, column_name, location, id
    WINDOW own AS (PARTITION BY table_name, ordinal, location)
)
SELECT c.table_name AS child_table, c.ordinal AS child_ordinal, c.column_name AS child_column,
       p.table_name AS parent_table, p.ordinal AS parent_ordinal, p.column_name AS parent_column,
       c.different AS child_values, p.different AS parent_values, count(*) AS shared_values,
       (max(c.filled) - sum(c.copies))::BIGINT AS orphan_rows,
       max(p.filled - p.different)::BIGINT AS parent_repeats
FROM counted c JOIN counted p ON c.id = p.id AND c.location IS DISTINCT FROM p.location
GROUP BY ALL
HAVING 10 * count(*) >= 9 * c.different
"""
