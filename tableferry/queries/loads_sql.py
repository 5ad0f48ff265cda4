"""DuckDB reference queries for the load jobs."""

from tableferry.queries import conversions_sql
from tableferry.queries.shared_sql import POSTING_CONVERSIONS

LOAD_CREATE_TARGET = "SELECT * FROM orders"

LOAD_REPLACE_TARGET = "SELECT * FROM source_accounts"

LOAD_APPEND_TARGET = (
    "SELECT * FROM target_accounts UNION ALL SELECT * FROM source_accounts"
)

LOAD_STRICT = " UNION ALL ".join(
    f"""
    SELECT record_id, '{name}' AS column_name, {name} AS raw_text
    FROM staged_postings
    WHERE {name} IS NOT NULL AND {converted} IS NULL"""
    for name, converted in POSTING_CONVERSIONS.items()
)

RESUME_INTERRUPTED_LOAD = conversions_sql.CONFORM_STAGED_TABLE

SCAN_TARGET_PARALLEL = "SELECT * FROM target_accounts"
