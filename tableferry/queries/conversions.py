"""Jobs that cast exported strings to typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.operators import cells, conform
from tableferry.queries.inputs import POSTING_PLANS, read_staged, read_table
from tableferry.sources.record_stage import find_entry, get_table_records


def conform_staged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the staged postings to typed rows for loading, using the default rules."""
    postings = read_table(spark, data_dir, "staged_postings")
    return conform.conform(postings, POSTING_PLANS, keep=["record_id"])


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast posting IDs and quantities to 64-, 32- and 16-bit integers."""
    return _convert_postings(
        spark,
        data_dir,
        posting_id=casts.to_integer(F.col("posting_id")),
        units=casts.to_integer(F.col("units"), "int"),
        units_small=casts.to_integer(F.col("units"), "smallint"),
    )


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast posting amounts to decimals with scales of 2 and 0."""
    return _convert_postings(
        spark,
        data_dir,
        amount=casts.to_decimal(F.col("amount"), 12, 2),
        amount_whole=casts.to_decimal(F.col("amount"), 9),
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast posting exchange rates to doubles."""
    return _convert_postings(spark, data_dir, fx_rate=casts.to_double(F.col("fx_rate")))


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast posting times to UTC timestamps and value dates to dates."""
    return _convert_postings(
        spark,
        data_dir,
        posted_at=casts.to_timestamp(F.col("posted_at")),
        value_date=casts.to_date(F.col("value_date")),
    )


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast posting reversal flags to booleans."""
    return _convert_postings(
        spark, data_dir, reversed=casts.to_boolean(F.col("reversed"))
    )


def cast_structured_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the staged attachments to their target types, including binary, array and JSON."""
    staged, catalog = read_staged(spark, data_dir)
    entry = find_entry(catalog, "attachments")
    raw_df = cells.bind_records(
        get_table_records(staged, entry), entry.column_names, F.col("record_id")
    )
    return conform.conform(
        raw_df, conform.plan_columns(entry.columns), keep=["record_id"]
    )


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize identifiers in all staged tables to 64-bit integers or truncated strings."""
    return cells.normalize_identifiers(*read_staged(spark, data_dir))


def truncate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate all string columns in the source accounts to the default length."""
    return conform.truncate_strings(read_table(spark, data_dir, "source_accounts"))


def _convert_postings(
    spark: SparkSession, data_dir: str, **converted: Column
) -> DataFrame:
    columns = (column.alias(name) for name, column in converted.items())
    return read_table(spark, data_dir, "staged_postings").select("record_id", *columns)
