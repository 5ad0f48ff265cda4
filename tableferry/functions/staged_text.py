"""How typed values are spelled in staged files, and the exact way back."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CharType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tableferry.functions.names import quote_identifier

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NESTED_TYPES = (ArrayType, MapType, StructType)

_JSON_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_ESCAPE_CHAR = "\\"


def to_json_text(nested: Column) -> Column:
    """A list, map or struct as JSON that keeps nulls and microseconds."""
    return F.to_json(nested, _JSON_OPTIONS)


def flatten(value: Column, data_type: DataType) -> Column:
    """Make a value fit a CSV field: bytes become hexadecimal text, nested values JSON."""
    if isinstance(data_type, DecimalType):
        # The CSV writer would spell a zero with ten places as 0E-10, which is no integer.
        return value.try_cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, NESTED_TYPES):
        return to_json_text(value)
    return value


def parse_staged_text(text: Column, data_type: DataType) -> Column:
    """The inverse of writing ``flatten(value)`` as text."""
    if isinstance(data_type, BinaryType):
        return F.unhex(text)
    if isinstance(data_type, NESTED_TYPES):
        return F.from_json(text, data_type, _JSON_OPTIONS)
    return text.try_cast(data_type)


def escape_empty(text: Column) -> Column:
    """Put a backslash before empty text, so that it is not read as null.

    Text that starts with a backslash gets one too. Unlike a null marker such as ``\\N``, this
    cannot collide with any value.
    """
    needs_guard = (text == "") | text.startswith(_ESCAPE_CHAR)
    return F.when(needs_guard, F.concat(F.lit(_ESCAPE_CHAR), text)).otherwise(text)


def unescape_empty(text: Column) -> Column:
    return F.when(
        F.startswith(text, F.lit(_ESCAPE_CHAR)), F.substr(text, F.lit(2))
    ).otherwise(text)


def to_declared_type(field: StructField) -> str:
    """A column's type as a catalog declares it. Staged timestamps are always in UTC."""
    if isinstance(field.dataType, TimestampNTZType):
        return "timestamp"
    sized_text = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
    if sized_text and isinstance(field.dataType, StringType):
        return sized_text
    return _format_type(field.dataType)


def to_source_type(declared_type: str) -> DataType:
    """The inverse of ``declared_type_of``."""
    data_type = DataType.fromDDL(declared_type)
    if isinstance(data_type, TimestampType):
        return TimestampNTZType()
    if isinstance(data_type, (CharType, VarcharType)):
        return StringType()
    return data_type


def _format_type(data_type: DataType) -> str:
    """Like ``simpleString``, but with member names quoted where they need it."""
    if isinstance(data_type, ArrayType):
        return f"array<{_format_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{_format_type(data_type.keyType)},{_format_type(data_type.valueType)}>"
    if isinstance(data_type, StructType):
        members = (
            f"{_quote_field_name(field.name)}:{_format_type(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(members)}>"
    return data_type.simpleString()


def _quote_field_name(name: str) -> str:
    return (
        name
        if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name)
        else quote_identifier(name)
    )
