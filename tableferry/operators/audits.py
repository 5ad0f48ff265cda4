"""Pre-load data quality checks that report how the default load rules would affect the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.functions.fields import field_count, split_raw_fields, unquote
from tableferry.functions.names import quote_identifier
from tableferry.functions.type_rules import decimal_precision, decimal_scale, text_width
from tableferry.operators.catalog import (
    CatalogFrames,
    layout_problem,
    build_layouts,
    map_catalog,
)
from tableferry.operators.cells import (
    COLUMN_KEY,
    bind_cells,
    get_staged_columns,
    drop_blank_lines,
)
from tableferry.operators.conform import DEFAULT_MAX_CHARS
from tableferry.operators.joins import lookup
from tableferry.storage import pin


def count_conversion_losses(
    staged_df: DataFrame, catalog: CatalogFrames, max_chars: int = DEFAULT_MAX_CHARS
) -> DataFrame:
    """Count each staged column's ``filled`` cells that would be ``nulled``, ``cut`` or ``rounded``.

    All tables are checked in one pass, with the load type as a column value rather than part of
    the plan. Decimals are validated by their digits, since a cast needs a fixed precision and scale.
    """
    value = F.col("value")
    load_type = F.col("load_type")
    columns_df = (
        map_catalog(get_staged_columns(staged_df, catalog))
        .filter(load_type.isNotNull())
        .withColumns(
            {
                "precision": decimal_precision(load_type),
                "scale": decimal_scale(load_type),
            }
        )
    )
    is_castable = F.when(value.isNull() | load_type.isin(*casts.TEXT_TYPES), True)
    is_castable = is_castable.when(
        F.isnotnull("scale"), F.coalesce(_fits_decimal(), "plainly_fits")
    )
    for type_name, convert in casts.CONVERSIONS.items():
        is_castable = is_castable.when(
            load_type == type_name, convert(value).isNotNull()
        )
    decimal_places = F.length(F.rtrim("digits", F.lit("0"))) - F.col("magnitude")
    has_fraction = value.contains(".") & F.substring_index(value, ".", -1).rlike(
        r"\A0*[1-9]"
    )
    loses_precision = F.when(load_type.isin(*casts.INTEGER_TYPES), has_fraction).when(
        F.col("digits") != "", decimal_places > F.col("scale")
    )
    return (
        bind_cells(staged_df, columns_df)
        .transform(_with_decimals_to_check)
        .transform(_with_significant_digits)
        .withColumn("readable", is_castable)
        .groupBy(*COLUMN_KEY, "load_type")
        .agg(
            F.count(value).alias("filled"),
            F.count_if(~F.col("readable")).alias("nulled"),
            F.count_if((load_type == "string") & (F.length(value) > max_chars)).alias(
                "cut"
            ),
            F.count_if(F.col("readable") & loses_precision).alias("rounded"),
        )
    )


def _with_decimals_to_check(cells: DataFrame) -> DataFrame:
    """Flag decimals short enough to fit (the common case); put the rest in ``number`` to check."""
    value = F.col("value")
    integer_length = F.octet_length(F.substring_index(value, ".", 1))
    fits_by_length = (
        F.isnotnull("scale")
        & (integer_length <= F.col("precision") - F.col("scale"))
        & (F.octet_length(value) - integer_length - 1 <= F.col("scale"))
        & value.rlike(r"\A-?\d+(?:\.\d*)?\z")
    )
    needs_full_check = (
        F.isnotnull("scale") & ~F.col("plainly_fits") & casts.is_number(value)
    )
    return cells.withColumn("plainly_fits", fits_by_length).withColumn(
        "number", F.when(needs_full_check, value)
    )


def _with_significant_digits(numbers: DataFrame) -> DataFrame:
    """Normalize each ``number`` to 0.``digits`` * 10 ** ``magnitude``; zero has empty digits."""
    mantissa = F.col("mantissa")
    integer_length = F.length(F.substring_index(mantissa, ".", 1))
    all_digits = F.replace(mantissa, F.lit("."))
    leading_zeros = F.length(all_digits) - F.length("digits")
    return (
        numbers.withColumn("mantissa", F.regexp_extract("number", "[0-9.]+", 0))
        .withColumn("digits", F.ltrim(all_digits, F.lit("0")))
        .withColumn(
            "magnitude",
            integer_length - leading_zeros + casts.extract_exponent(F.col("number")),
        )
    )


def _fits_decimal() -> Column:
    """Check that the number fits ``precision`` and ``scale``, allowing for a rounding carry."""
    max_integer_digits = F.col("precision") - F.col("scale")
    has_carry = F.col("digits") >= F.concat(
        F.repeat(F.lit("9"), F.col("precision")), F.lit("5")
    )
    magnitude = F.col("magnitude")
    return (
        (F.col("digits") == "")
        | (magnitude < max_integer_digits)
        | ((magnitude == max_integer_digits) & ~has_carry)
    )


def stored_length(value: Column, max_chars: int = DEFAULT_MAX_CHARS) -> Column:
    """Return the length after truncation, excluding trailing spaces, which the database trims."""
    return F.length(F.rtrim(F.substring(value, 1, max_chars)))


def find_overflowing_columns(
    staged_df: DataFrame, catalog: CatalogFrames, max_chars: int = DEFAULT_MAX_CHARS
) -> DataFrame:
    """Find text columns with values that exceed the target width even after truncation."""
    narrow_columns_df = (
        map_catalog(get_staged_columns(staged_df, catalog))
        .withColumn("width", text_width(F.col("target_type")))
        .filter(F.col("width") < max_chars)
    )
    length = stored_length(F.col("value"), max_chars)
    return (
        bind_cells(staged_df, narrow_columns_df)
        .filter(length > F.col("width"))
        .groupBy(*COLUMN_KEY, "width")
        .agg(
            F.count("*").alias("too_long"),
            F.max(length).alias("longest"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def check_staged_tables(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Return the typed layout, ``staged_rows`` and ``problem`` of each table with staged records.

    ``problem`` is null if the table can be loaded. Otherwise it is a layout error, ``too_narrow``
    if the first record has too few fields, or ``too_long`` if text would overflow its target
    column. All tables are validated in a single pass over the records.
    """
    layouts_df = build_layouts(catalog.staged_in(staged_df), typed=True)
    layouts_with_limits = pin(layouts_df.withColumn("limits", _text_limits()))
    text = F.col("record_text")
    value = unquote(F.get("fields", F.col("limit.position")))
    n_fields = F.coalesce(F.array_size("fields"), field_count(text))
    table_stats_df = (
        lookup(drop_blank_lines(staged_df), layouts_with_limits, "location")
        .withColumn(
            "fields", F.when(F.array_size("limits") > 0, split_raw_fields(text))
        )
        .select("*", F.posexplode_outer("limits").alias("index", "limit"))
        .groupBy("table_name")
        .agg(
            F.count_if(F.zeroifnull("index") == 0).alias("staged_rows"),
            F.min_by(n_fields, "record_id").alias("first_width"),
            F.bool_or(stored_length(value) > F.col("limit.width")).alias("overflows"),
        )
    )
    problem = (
        layout_problem()
        .when(F.col("first_width") <= F.array_size("columns"), "too_narrow")
        .when(F.col("overflows"), "too_long")
    )
    return layouts_with_limits.frame.join(table_stats_df, "table_name").select(
        *layouts_df.columns, "staged_rows", problem.alias("problem")
    )


def _text_limits() -> Column:
    """Return the ``position`` and ``width`` of layout columns that truncated text can overflow."""

    def build_limit(target_type: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("position"), text_width(target_type).alias("width")
        )

    limits = F.transform("columns.target_type", build_limit)
    return F.filter(limits, lambda limit: limit["width"] < DEFAULT_MAX_CHARS)


def truncation_collisions(
    text_df: DataFrame, columns: Sequence[str], max_chars: int = DEFAULT_MAX_CHARS
) -> DataFrame:
    """Find, per column, each ``kept_text`` that multiple distinct values would be truncated to.

    Values shorter than ``max_chars`` cannot collide, so they are filtered out before the shuffle.
    """
    values_df = text_df.unpivot(
        [], [quote_identifier(name) for name in columns], "column_name", "value"
    )
    return (
        values_df.filter(F.length("value") >= max_chars)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name", F.substring("value", 1, max_chars).alias("kept_text"))
        .agg(F.count("*").alias("distinct_values"), F.sum("count").alias("records"))
        .filter(F.col("distinct_values") > 1)
    )
