"""Map a catalog's declared types to load types and target types.

Each declared type is normalized to a lookup key: lowercased, without spaces, and with ``N`` for
each numeric parameter and ``T`` for element types. ``DECIMAL(14, 2)`` becomes ``decimal(N,N)``.
Single-table loads and catalog-wide jobs share the same mappings, which keeps them consistent.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.planning import collection_literal

# A column is treated as an identifier if its lowercased name contains this substring.
IDENTIFIER_SUBSTRING = "id"
MAX_PRECISION = 38

# Maps each lookup key to (load type, target type). ``#`` is replaced by the declared parameters.
# ``decimal`` is also the fallback for decimals with an invalid precision or scale, and ``string``
# is the fallback for unlisted types.
PLAIN_TYPES = {
    "string": ("string", "VARCHAR(255)"),
    "varchar(N)": ("string", "VARCHAR(#)"),
    "char": ("string", "CHAR(1)"),
    "char(N)": ("string", "CHAR(#)"),
    "tinyint": ("smallint", "SMALLINT"),
    "small": ("smallint", "SMALLINT"),
    "smallint": ("smallint", "SMALLINT"),
    "int": ("int", "INTEGER"),
    "integer": ("int", "INTEGER"),
    "bigint": ("bigint", "BIGINT"),
    "long": ("bigint", "BIGINT"),
    "float": ("double", "REAL"),
    "double": ("double", "DOUBLE PRECISION"),
    "decimal": None,
    "decimal(N)": ("decimal(#,0)", "NUMERIC(#,0)"),
    "decimal(N,N)": ("decimal(#)", "NUMERIC(#)"),
    "boolean": ("boolean", "BOOLEAN"),
    "date": ("date", "DATE"),
    "timestamp": ("timestamp", "TIMESTAMP"),
    "timestamp(N)": ("timestamp", "TIMESTAMP"),
    "binary": ("binary", "BYTEA"),
    "array": ("array<string>", "TEXT[]"),
    "array<T>": ("array<string>", "TEXT[]"),
    "map": ("json", "JSONB"),
    "map<T>": ("json", "JSONB"),
    "struct": ("json", "JSONB"),
    "struct<T>": ("json", "JSONB"),
}
IDENTIFIER_TYPES = {
    "string": ("string", "VARCHAR(30)"),
    "varchar(N)": ("string", "VARCHAR(#)"),
    "char": ("string", "CHAR(1)"),
    "char(N)": ("string", "CHAR(#)"),
    "int": ("bigint", "BIGINT"),
    "integer": ("bigint", "BIGINT"),
    "bigint": ("bigint", "BIGINT"),
    "long": ("bigint", "BIGINT"),
    "numeric": ("bigint", "BIGINT"),
    "decimal": ("bigint", "BIGINT"),
    "decimal(N)": ("bigint", "BIGINT"),
    "decimal(N,N)": ("bigint", "BIGINT"),
}

_SIZED_TYPE_PATTERN = r"[a-z]+\([0-9]+(?:,[0-9]+)?\)"
_SIZED_DECIMALS = ("decimal(N)", "decimal(N,N)")
_TEXT_WIDTH_PATTERN = r"^(?:VAR)?CHAR\(([0-9]+)\)$"


def resolve_types(
    declared_type: str | None, identifier: bool
) -> tuple[str, str] | None:
    """Return a column's load type and target type, or None if its declared type is unsupported."""
    normalized = (declared_type or "").lower().replace(" ", "")
    type_key = normalized
    type_params = normalized.partition("(")[2].removesuffix(")")
    if re.fullmatch(_SIZED_TYPE_PATTERN, normalized):
        type_key = re.sub("[0-9]+", "N", normalized)
    elif normalized.endswith(">"):
        type_key = normalized.partition("<")[0] + "<T>"
    is_valid_decimal = type_key in _SIZED_DECIMALS and _is_valid_decimal_type(
        *map(float, type_params.split(","))
    )
    if type_key.startswith("decimal") and not is_valid_decimal:
        type_key = "decimal"
    type_map = IDENTIFIER_TYPES if identifier else PLAIN_TYPES
    templates = type_map.get(type_key, type_map["string"])
    return templates and tuple(
        template.replace("#", type_params) for template in templates
    )


def with_mapped_types(columns: DataFrame, identifier: Column) -> DataFrame:
    """Add ``load_type`` and ``target_type`` for each ``declared_type``, as in ``resolve_types``.

    Each step uses a temporary column, so it is computed once however often it is referenced.
    """
    normalized = F.col("_declared")
    type_params = F.col("_numbers")
    type_key = F.col("_form")
    placeholders = F.when(normalized.contains(","), "(N,N)").otherwise("(N)")
    sized_key = F.concat(F.substring_index(normalized, "(", 1), placeholders)
    nested_key = F.concat(F.substring_index(normalized, "<", 1), F.lit("<T>"))
    precision, last_param = (
        F.substring_index(type_params, ",", side).try_cast("double") for side in (1, -1)
    )
    scale = F.when(type_params.contains(","), last_param).otherwise(0)
    is_valid_decimal = type_key.isin(*_SIZED_DECIMALS) & _is_valid_decimal_type(
        precision, scale
    )
    type_map = F.when(identifier, _to_map_literal(IDENTIFIER_TYPES)).otherwise(
        _to_map_literal(PLAIN_TYPES)
    )
    temp_columns = {
        "_declared": F.replace(
            F.lower(F.coalesce("declared_type", F.lit(""))), F.lit(" ")
        ),
        "_numbers": F.substring_index(F.substring_index(normalized, "(", -1), ")", 1),
        "_form": F.when(
            normalized.endswith(")") & normalized.rlike(rf"\A{_SIZED_TYPE_PATTERN}\z"),
            sized_key,
        )
        .when(normalized.endswith(">"), nested_key)
        .otherwise(normalized),
        "_types": F.when(
            type_key.startswith("decimal") & ~is_valid_decimal, type_map["decimal"]
        ).otherwise(F.coalesce(type_map[type_key], type_map["string"])),
    }
    for name, expr in temp_columns.items():
        columns = columns.withColumn(name, expr)
    mapped_types = (
        F.replace(F.get("_types", index), F.lit("#"), type_params) for index in (0, 1)
    )
    return columns.withColumns(
        dict(zip(("load_type", "target_type"), mapped_types))
    ).drop(*temp_columns)


def is_identifier(column_name: Column) -> Column:
    return F.lower(column_name).contains(IDENTIFIER_SUBSTRING)


def resolve_text_width(target_type: str) -> int | None:
    """Return ``n`` from ``VARCHAR(n)`` or ``CHAR(n)``, or None for other target types."""
    match = re.match(_TEXT_WIDTH_PATTERN, target_type)
    return int(match[1]) if match else None


def text_width(target_type: Column) -> Column:
    """Column expression equivalent of ``resolve_text_width``."""
    return _extract_type_parameter(target_type, _TEXT_WIDTH_PATTERN)


def decimal_precision(load_type: Column) -> Column:
    """Return ``p`` from ``decimal(p,s)``, or null for other load types."""
    return _extract_type_parameter(load_type, r"^decimal\(([0-9]+),")


def decimal_scale(load_type: Column) -> Column:
    """Return ``s`` from ``decimal(p,s)``, or null for other load types."""
    return _extract_type_parameter(load_type, r"^decimal\([0-9]+,([0-9]+)")


def _extract_type_parameter(type_name: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(type_name, pattern, 1), F.lit("")).try_cast("int")


def _is_valid_decimal_type(
    precision: float | Column, scale: float | Column = 0
) -> bool | Column:
    return (precision >= 1) & (precision <= MAX_PRECISION) & (scale <= precision)


def _to_map_literal(type_map: dict[str, tuple[str, str] | None]) -> Column:
    """Convert a type mapping to a map literal. Unsupported types map to an empty array."""
    return collection_literal(
        {key: types or () for key, types in type_map.items()},
        "map<string,array<string>>",
    )
