"""Check for values and names that Spark accepts but a PostgreSQL-dialect target does not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.functions.json_text import is_json, parse_text_list
from tableferry.functions.names import is_valid_table_name
from tableferry.functions.planning import with_pushdown_barrier
from tableferry.operators.catalog import CatalogFrames, map_catalog
from tableferry.operators.cells import COLUMN_KEY, bind_cells, get_staged_columns
from tableferry.operators.conform import DEFAULT_MAX_CHARS
from tableferry.operators.joins import lookup

# The target silently truncates identifiers to this many bytes.
MAX_NAME_BYTES = 63

# Matches the JSON escape for NUL, unless its backslash is itself escaped.
_ESCAPED_NUL_PATTERN = r"(?<!\\)(?:\\\\)*+\\u0000"


def detect_rejected_values(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Count rejected ``cells`` per column and ``reason``; any one of them would abort a load.

    ``zero_character``: the target does not allow U+0000 in text, array or JSON values.
    ``invalid_json``: maps and structs are loaded as staged, but JSONB validates them.
    ``out_of_range``: a float is transferred as a double, but overflows or underflows a REAL.
    """
    value = F.col("value")
    load_type = F.col("load_type")
    columns_df = map_catalog(get_staged_columns(staged_df, catalog)).filter(
        load_type.isin("string", "json", "array<string>")
        | (F.col("target_type") == "REAL")
    )
    loaded_text = F.when(
        load_type == "string", F.substring(value, 1, DEFAULT_MAX_CHARS)
    ).when(
        (load_type == "array<string>") & value.contains("\\u0000"),
        F.array_join(parse_text_list(value), ""),
    )
    reason = (
        F.when(loaded_text.contains("\0"), "zero_character")
        .when((load_type == "json") & ~is_json(value), "invalid_json")
        .when(
            (load_type == "json") & value.rlike(_ESCAPED_NUL_PATTERN), "zero_character"
        )
        .when(
            (load_type == "double") & _is_outside_float_range(casts.to_double(value)),
            "out_of_range",
        )
    )
    needs_validation = value.isNotNull() & (
        (load_type != "string") | value.contains("\0")
    )
    return (
        bind_cells(staged_df, columns_df)
        .filter(needs_validation)
        .select(*COLUMN_KEY, "record_id", with_pushdown_barrier(reason=reason))
        .filter(F.isnotnull("reason"))
        .groupBy(*COLUMN_KEY, "reason")
        .agg(F.count("*").alias("cells"), F.min("record_id").alias("first_record_id"))
    )


def derive_target_names(tables_df: DataFrame) -> DataFrame:
    """Return the ``target_name`` of each validly named table and how many tables share it.

    Names that need no quoting are lowercased, and all names are truncated to ``MAX_NAME_BYTES``.
    When names collide, only the first table to load would reach the target, and a load that
    replaces its target would drop another table.
    """
    name = F.col("table_name")
    normalized_name = F.when(name.rlike("^[0-9]"), name).otherwise(F.lower(name))
    names_df = tables_df.filter(is_valid_table_name(name)).select(
        name, F.substring(normalized_name, 1, MAX_NAME_BYTES).alias("target_name")
    )
    name_counts_df = names_df.groupBy("target_name").agg(
        F.count("*").alias("shared_by")
    )
    collisions_df = name_counts_df.filter(F.col("shared_by") > 1)
    return lookup(names_df, collisions_df, "target_name", "left").fillna(
        {"shared_by": 1}
    )


def _is_outside_float_range(value: Column) -> Column:
    """Check whether casting to single precision overflows to infinity or underflows to zero."""
    float_value = value.cast("float")
    return F.abs(float_value).isin(0.0, float("inf")) & (float_value != value)
