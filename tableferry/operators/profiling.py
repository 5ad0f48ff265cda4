"""Profile staged columns to help choose target types and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.operators.catalog import CatalogFrames, map_catalog
from tableferry.operators.cells import (
    COLUMN_KEY,
    join_stats_to_columns,
    bind_cells,
    explode_fields,
    get_staged_columns,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# Numbers that round-trip: no plus sign or leading zeros, up to 18 digits on each side of the point.
_PLAIN_NUMBER = r"\A-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?\z"
_PLAIN_DATE = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"


def profile_columns(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Compute exact null and distinct counts, min/max length and the mode of each staged column.

    Pre-aggregating by value distributes even the largest column across all tasks.
    """
    value, frequency = F.col("value"), F.col("count")
    stats_df = (
        explode_fields(staged_df)
        .groupBy("location", "position", "value")
        .count()
        .groupBy("location", "position")
        .agg(
            F.sum(frequency).alias("fields"),
            F.sum(F.when(value.isNotNull(), frequency)).alias("filled"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min(
                F.when(value.isNotNull(), F.struct((-frequency).alias("rank"), value))
            ).alias("top"),
        )
    )
    record_count = F.col("flag_figures.fields")
    return join_stats_to_columns(
        stats_df, get_staged_columns(staged_df, catalog)
    ).select(
        *COLUMN_KEY,
        record_count.alias("records"),
        (record_count - F.zeroifnull("figures.filled")).alias("nulls"),
        F.zeroifnull("figures.distinct_values").alias("distinct_values"),
        "figures.min_length",
        "figures.max_length",
        F.col("figures.top.value").alias("top_value"),
        F.zeroifnull(-F.col("figures.top.rank")).alias("top_count"),
    )


def estimate_cardinality(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Estimate the distinct count of each staged column; only HLL sketches are shuffled."""
    value_hash = F.when(F.isnotnull("value"), F.xxhash64("value"))
    stats_df = (
        explode_fields(staged_df)
        .select("location", "position", value_hash.alias("fingerprint"))
        .groupBy("location", "position")
        .agg(
            F.count("fingerprint").alias("filled"),
            F.hll_sketch_estimate(F.hll_sketch_agg("fingerprint", _SKETCH_BITS)).alias(
                "estimate"
            ),
        )
    )
    return join_stats_to_columns(
        stats_df, get_staged_columns(staged_df, catalog)
    ).select(
        *COLUMN_KEY,
        F.zeroifnull("figures.filled").alias("filled"),
        F.zeroifnull(F.least("figures.estimate", "figures.filled")).alias(
            "distinct_estimate"
        ),
    )


def suggest_types(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Infer the narrowest type that fits all values of each column that would load as a string."""
    value = F.col("value")
    is_number = F.col("is_number")
    columns_df = map_catalog(get_staged_columns(staged_df, catalog)).filter(
        F.col("load_type") == "string"
    )
    # Cheap length and first-character checks short-circuit the regexes for most values.
    is_date = (F.octet_length(value) == len("yyyy-MM-dd")) & value.rlike(_PLAIN_DATE)
    is_boolean = F.when(is_number, value.isin("0", "1")).otherwise(
        casts.to_boolean(value).isNotNull()
    )
    integer_part_length = F.when(
        is_number, F.octet_length(F.substring_index(value, ".", 1))
    )
    stats_df = (
        bind_cells(staged_df, columns_df)
        .withColumn("is_number", value.between("-", ":") & value.rlike(_PLAIN_NUMBER))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count(value).alias("filled"),
            F.count_if(is_number).alias("numbers"),
            F.count_if(is_boolean).alias("booleans"),
            F.count(F.when(is_date, value).try_cast("date")).alias("dates"),
            F.max(integer_part_length - value.startswith("-").cast("int")).alias(
                "whole_digits"
            ),
            F.max(F.octet_length(value) - integer_part_length - 1).alias("places"),
            F.max(F.length(value)).alias("length"),
        )
    )
    non_null_count = F.col("filled")
    scale = F.col("places")
    decimal_type = F.format_string(
        "decimal(%s,%s)", F.col("whole_digits") + scale, scale
    )
    suggested_type = (
        F.when(non_null_count == 0, None)
        .when(
            F.col("numbers") == non_null_count,
            F.when(scale > 0, decimal_type).otherwise("bigint"),
        )
        .when(F.col("booleans") == non_null_count, "boolean")
        .when(F.col("dates") == non_null_count, "date")
        .otherwise(F.format_string("varchar(%s)", "length"))
    )
    return stats_df.select(
        *COLUMN_KEY, "filled", suggested_type.alias("suggested_type")
    )
