"""DuckDB reference queries for the conversion jobs."""

from tableferry.queries.shared_sql import (
    CELLS,
    POSTING_CONVERSIONS,
    RECORDS,
    as_bytes,
    as_decimal,
    as_integer,
    as_text_list,
    cut,
    records_from_clause,
)


def _build_postings_query(*names: str, **extra_exprs: str) -> str:
    exprs = {
        name: POSTING_CONVERSIONS.get(name, cut(name)) for name in names
    } | extra_exprs
    columns = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return f"SELECT record_id, {columns} FROM staged_postings"


CONFORM_STAGED_TABLE = _build_postings_query(
    "posting_id",
    "account_id",
    "terminal_id",
    "units",
    "amount",
    "paid_amount",
    "fx_rate",
    "posted_at",
    "value_date",
    "voided_at",
    "reversed",
    "external_ref",
    "memo",
)
CAST_INTEGER = _build_postings_query(
    "posting_id", "units", units_small=as_integer("units", "SMALLINT")
)
CAST_DECIMAL = _build_postings_query("amount", amount_whole=as_decimal("amount", 9, 0))
CAST_DOUBLE = _build_postings_query("fx_rate")
CAST_TIMESTAMP = _build_postings_query("posted_at", "value_date")
CAST_BOOLEAN = _build_postings_query("reversed")

CAST_STRUCTURED_TYPES = f"""
WITH {RECORDS}
SELECT record_id,
       {as_integer("fields[2]")} AS attachment_id,
       {as_integer("fields[3]", "SMALLINT")} AS page_count,
       {as_bytes("fields[4]")} AS digest,
       {as_text_list("fields[5]")} AS tags,
       fields[6] AS properties,
       fields[7] AS origin,
       {cut("fields[8]")} AS retention
{records_from_clause("attachments")}
"""

NORMALIZE_IDENTIFIERS = f"""
WITH {CELLS}
SELECT table_name, record_id, ordinal,
       CASE WHEN load_type = 'bigint' THEN {as_integer("value")} END AS id_number,
       CASE WHEN load_type <> 'bigint' THEN {cut("value")} END AS id_text
FROM cells
WHERE identifier
"""

TRUNCATE_STRINGS = f"""
SELECT * REPLACE (
    {cut("region_id")} AS region_id, {cut("holder")} AS holder, {cut("notes")} AS notes
)
FROM source_accounts
"""
