"""Validate and quote table and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.errors import LoadRefused

# Matches table names that are safe to interpolate into a SQL statement or path.
TABLE_NAME_PATTERN = "[a-zA-Z0-9_]{1,64}"


def is_valid_table_name(name: Column) -> Column:
    """Return whether the entire name matches ``TABLE_NAME_PATTERN``. Null returns false."""
    return F.coalesce(name.rlike(rf"\A{TABLE_NAME_PATTERN}\z"), F.lit(False))


def require_valid_table_name(name: str) -> str:
    """Return ``name``, or raise ``LoadRefused`` if it is invalid."""
    if not re.fullmatch(TABLE_NAME_PATTERN, name):
        raise LoadRefused(
            "invalid_name", f"{name!r} is not 1 to 64 letters, digits or underscores"
        )
    return name


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def double_quoted(name: str) -> str:
    """Quote a column name with double quotes for ANSI SQL."""
    return '"' + name.replace('"', '""') + '"'


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))
