"""Parse the operation flag and fields of a raw CSV record.

``from_csv`` needs the field count up front and cannot distinguish a short record from one with
trailing empty fields. Neither limitation suits export validation, which uses these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalog's name for field 0, and its operation codes. A full load contains only inserts.
FLAG_COLUMN = "op"
INSERT_FLAG = "I"
UPDATE_FLAG = "U"
DELETE_FLAG = "D"

# The possessive group keeps matching linear and avoids stack overflow on fields with many quotes.
_QUOTED = r'(?:"[^"]*+")++'
# A quote is special only at the start of a field. Elsewhere, as in 5" disk, it is a literal.
_ANY_FIELD = f"(?:{_QUOTED})?+[^,]*+"
_CLOSED_FIELD = f'(?:{_QUOTED})?+(?!")[^,]*+'
_WELL_FORMED_FIELD = f'(?>{_QUOTED}|(?!")[^,]*+)'


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. The operation flag is the first field."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_ANY_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def field_count(record: Column) -> Column:
    """Count the fields, including empty ones. Counting commas is cheaper than splitting."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    delimiter_count = F.octet_length(F.regexp_replace(record, f"{_QUOTED}|[^,]++", ""))
    return F.when(record.contains('"'), delimiter_count).otherwise(comma_count) + 1


def ends_inside_quotes(text: Column) -> Column:
    """Return whether text starting at a record boundary ends in an unclosed quoted field."""
    return ~_all_fields_match(text, _CLOSED_FIELD)


def has_text_after_quotes(record: Column) -> Column:
    """Return whether any field in a complete record has text after its closing quote."""
    return record.contains('"') & ~_all_fields_match(record, _WELL_FORMED_FIELD)


def _all_fields_match(text: Column, field_pattern: str) -> Column:
    return text.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def has_flag(record: Column, flag: str) -> Column:
    """Return whether field 0, quoted or not, is exactly ``flag``."""
    return F.substring_index(record, ",", 1).isin(flag, f'"{flag}"')


def unquote(raw_field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    quote_char = F.lit('"')
    inner_text = F.substring(raw_field, 2, F.length(raw_field) - 2)
    is_quoted = F.startswith(raw_field, quote_char) & F.endswith(raw_field, quote_char)
    return (
        F.when(raw_field.isin("", '""'), None)
        .when(is_quoted, F.replace(inner_text, F.lit('""'), quote_char))
        .otherwise(raw_field)
    )


def quote(value: Column) -> Column:
    """Quote ``value`` as a CSV field, escaping embedded quotes."""
    quote_char = F.lit('"')
    return F.concat(quote_char, F.replace(value, quote_char, F.lit('""')), quote_char)
