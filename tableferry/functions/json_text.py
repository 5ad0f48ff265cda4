"""Strict JSON parsing.

Spark's parser accepts single quotes and NaN by default, and always ignores trailing content after
the first value. The parsers in this module return null for such input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a single pair of brackets, with no others outside strings, followed only by whitespace.
_FLAT_ARRAY = r'(?s)\A[ \t\r\n]*+\[(?:[^\[\]"]++|"(?:[^"\\]++|\\.)*+")*+\][ \t\r\n]*+\z'


def parse_text_list(text: Column) -> Column:
    """Parse a JSON array with no nested arrays into an array of strings."""
    return F.try_parse_json(F.when(text.rlike(_FLAT_ARRAY), text)).try_cast(
        "array<string>"
    )


def parse_document(text: Column) -> Column:
    """Parse text as a variant. Return null unless it is a single JSON value with no duplicate keys."""
    parsed, is_valid = _parse_with_sentinel(text, "variant")
    # Making the index conditional, rather than the value, lets Spark parse once for both uses.
    return F.get(parsed, F.when(is_valid, 0))


def is_json(text: Column) -> Column:
    """Return whether the entire text is a single JSON value."""
    return _parse_with_sentinel(text, "string")[1]


def get_json_field(value: Column, *path: str, as_type: str = "variant") -> Column:
    """Extract the field at the case-sensitive ``path``; null if missing or not castable to ``as_type``."""
    return F.try_variant_get(
        value, "$" + "".join(f"['{key}']" for key in path), as_type
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_with_sentinel(text: Column, element_type: str) -> tuple[Column, Column]:
    """Parse the text as the first element of a JSON array, with its hash appended as a sentinel.

    Return the array and whether the sentinel is at index 1, which means the text is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    parsed = F.from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)
    return parsed, F.equal_null(F.get(parsed, 1).cast("string"), sentinel)
