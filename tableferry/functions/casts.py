"""Lenient casts for exported text. Unparseable values become null.

Results do not depend on the session's ANSI mode or time zone. Where Spark's cast is too permissive
or too strict, a regex validates the format first. This also keeps malformed input out of the
integer casts, which build a full error message for every value they fail to parse.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.json_text import parse_text_list
from tableferry.functions.times import utc_from_micros
from tableferry.functions.type_rules import MAX_PRECISION

INTEGER_TYPES = ("smallint", "int", "bigint")

# Accepted boolean literals.
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")

# Adjacent quantifiers must not overlap, or long malformed input causes quadratic backtracking.
_PADDING = r"[\x00-\x20]*"
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT = r"[eE][+-]?\d+"
_YEAR = r"(?!0000)\d{4}"
_DATETIME_FIELD = r"\d\d?"
_SECONDS = rf":{_DATETIME_FIELD}(?:\.\d+)?"

# Epoch microseconds at the start of year 1 and the end of year 9999.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def _matches_format(text: Column, pattern: str, padding: str = _PADDING) -> Column:
    return F.rlike(text, F.lit(rf"\A{padding}(?:{pattern}){padding}\z"))


def to_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Cut any fraction toward zero, so that a key exported as ``12.0000000000`` survives.

    The digits never pass through floating point. Exponents and overflow give null.
    """
    integer_part = F.substring_index(text, ".", 1)
    digits = F.when(_matches_format(text, r"[+-]?\d+(?:\.\d*)?"), integer_part)
    return digits.when(_matches_format(text, r"[+-]?\.\d+"), "0").try_cast(integer_type)


def is_number(text: Column) -> Column:
    """Return whether the text is a valid decimal number of any magnitude."""
    return _matches_format(text, f"{_MANTISSA}(?:{_EXPONENT})?")


def extract_exponent(text: Column) -> Column:
    """Return a numeric string's exponent, or 0 if absent, as a double to avoid overflow."""
    exponent_text = F.regexp_extract(
        F.concat(text, F.lit("e0")), r"[eE]([+-]?[0-9]+)", 1
    )
    return exponent_text.cast("double")


def to_decimal(text: Column, precision: int, scale: int = 0) -> Column:
    """Cast to a decimal, rounding the exact value once, half away from zero. Overflow returns null."""
    # Handle exponents that shift every digit out of range before casting: expanding 1e-99999999
    # digit by digit would stall the task.
    exponent = extract_exponent(text)
    exponent_in_range = F.abs(exponent) <= F.length(text) + MAX_PRECISION
    is_zero = F.rlike(text, F.lit(r"\A[^1-9]*[eE]"))
    scientific_text = (
        F.when(is_zero, "0").when(exponent_in_range, text).when(exponent < 0, "0")
    )
    has_exponent = text.contains("e") | text.contains("E")
    sanitized_text = F.when(~has_exponent, text).when(is_number(text), scientific_text)
    return sanitized_text.try_cast(f"decimal({precision},{scale})")


def to_double(text: Column) -> Column:
    """Cast to the nearest double, accepting exponents, a ``d`` or ``f`` suffix, NaN and infinities."""
    return text.try_cast("double")


def to_boolean(text: Column) -> Column:
    """Parse boolean literals case-insensitively. Common forms skip the regex check."""
    is_valid = _matches_format(
        text, f"(?i:{'|'.join(_TRUE_VALUES + _FALSE_VALUES)})", r"[\x00-\x20\x7f]*"
    )
    return (
        F.when(text.isin(*_TRUE_VALUES, *map(str.upper, _TRUE_VALUES)), True)
        .when(text.isin(*_FALSE_VALUES, *map(str.upper, _FALSE_VALUES)), False)
        .when(is_valid, text.try_cast("boolean"))
    )


def to_date(text: Column) -> Column:
    """Parse a year, year-month or year-month-day, ignoring any time after a full date."""
    is_valid = _matches_format(
        text, rf"{_YEAR}(?:-{_DATETIME_FIELD}(?:-{_DATETIME_FIELD}(?:[ T](?s:.*))?)?)?"
    )
    return F.when(is_valid, text).try_cast("date")


def to_timestamp(text: Column) -> Column:
    """Parse ISO-style text as a UTC ``timestamp_ntz``, applying any offset or zone after the seconds.

    Values shifted outside the years 1 to 9999 become null, like any other overflow: they have no
    four-digit year and fit neither the standard SQL timestamp type nor Python's ``datetime``.
    """
    hour_minute_pattern = f"[ T]{_DATETIME_FIELD}:{_DATETIME_FIELD}"
    naive_pattern = f"{_YEAR}(?:-{_DATETIME_FIELD}(?:-{_DATETIME_FIELD}(?:{hour_minute_pattern}(?:{_SECONDS})?)?)?)?"
    zoned_pattern = f"{_YEAR}-{_DATETIME_FIELD}-{_DATETIME_FIELD}{hour_minute_pattern}{_SECONDS} ?[A-Za-z+-][!-~]*"
    micros = F.unix_micros(text.try_cast("timestamp_ltz"))
    utc_timestamp = utc_from_micros(
        F.when(micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), micros)
    )
    return F.when(
        _matches_format(text, naive_pattern), text.try_cast("timestamp_ntz")
    ).when(_matches_format(text, zoned_pattern), utc_timestamp)


def to_bytes(text: Column) -> Column:
    """Decode an even-length hexadecimal string to bytes."""
    return F.unhex(
        F.when(_matches_format(text, "(?:[0-9A-Fa-f]{2})*+", padding=""), text)
    )


# Converters for the non-parameterized, non-text load types.
CONVERSIONS = {
    "smallint": lambda text: to_integer(text, "smallint"),
    "int": lambda text: to_integer(text, "int"),
    "bigint": to_integer,
    "double": to_double,
    "boolean": to_boolean,
    "timestamp": to_timestamp,
    "date": to_date,
    "binary": to_bytes,
    "array<string>": parse_text_list,
}
TEXT_TYPES = ("string", "json")


def convert(text: Column, load_type: str) -> Column:
    """Convert ``text`` to a load type produced by the type mapping rules."""
    if load_type in TEXT_TYPES:
        return text
    if decimal_match := re.fullmatch(r"decimal\(([0-9]+),([0-9]+)\)", load_type):
        return to_decimal(text, int(decimal_match[1]), int(decimal_match[2]))
    return CONVERSIONS[load_type](text)
