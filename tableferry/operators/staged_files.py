"""File-level validation of exported data, before any type conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.digests import group_digest, row_digest
from tableferry.functions.fields import INSERT_FLAG, field_count, has_flag
from tableferry.operators.batching import BATCH_ROWS, batch_count_expr, number_rows
from tableferry.operators.catalog import CatalogFrames, build_layouts
from tableferry.operators.cells import drop_blank_lines
from tableferry.operators.joins import lookup
from tableferry.storage import pin, materialize

FILE_KEY_COLUMNS = ["location", "file_name"]

_SAMPLE_BUCKETS = 64


def count_staged_rows(
    staged_df: DataFrame, tables_df: DataFrame, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Count the ``files``, ``staged_rows`` and required ``write_batches`` per catalog entry."""
    location_counts_df = staged_df.groupBy("location").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if(_is_record()).alias("staged_rows"),
    )
    return (
        lookup(tables_df, location_counts_df, "location", "left")
        .select("table_name", "files", "staged_rows")
        .fillna(0)
        .withColumn("write_batches", batch_count_expr(F.col("staged_rows"), batch_rows))
    )


def validate_files(staged_df: DataFrame, catalog: CatalogFrames) -> DataFrame:
    """Count blank lines, field count mismatches and non-insert flags per file and catalog entry.

    Files are matched to entries by location. An unmatched file gets one row with null
    ``table_name``, ``short_records`` and ``long_records``.
    """
    record_text = F.col("record_text")
    is_insert = has_flag(record_text, INSERT_FLAG)
    width_counts_df = staged_df.groupBy(
        *FILE_KEY_COLUMNS, F.when(_is_record(), field_count(record_text)).alias("width")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(_is_record() & ~is_insert).alias("other_flags"),
    )
    expected_widths_df = build_layouts(catalog.staged_in(staged_df)).select(
        "location", "table_name", (F.array_size("columns") + 1).alias("expected")
    )

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    width = F.col("width")
    has_entry = F.isnotnull("table_name")
    return (
        lookup(width_counts_df, expected_widths_df, "location", "left")
        .groupBy(*FILE_KEY_COLUMNS, "table_name")
        .agg(
            count_lines(width.isNotNull()).alias("records"),
            count_lines(width.isNull()).alias("blank_lines"),
            F.when(has_entry, count_lines(width < F.col("expected"))).alias(
                "short_records"
            ),
            F.when(has_entry, count_lines(width > F.col("expected"))).alias(
                "long_records"
            ),
            F.sum("other_flags").alias("other_flags"),
        )
    )


def find_repeated_files(staged_df: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file in the same location, including line order.

    A cheap order-independent pass finds candidates, shuffling only one row per file and task.
    Only the candidates' line digests are then sorted for an order-sensitive comparison.
    """
    line_digest = row_digest([staged_df.schema["record_text"]])
    summaries_df = materialize(
        staged_df.select(*FILE_KEY_COLUMNS, "landed_at", "record_text", *line_digest)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.xxhash64(group_digest()).alias("lines"),
            F.count_if(_is_record()).alias("records"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    digest_keys = ["location", "lines"]
    duplicate_digests_df = (
        summaries_df.groupBy(*digest_keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*digest_keys)
    )
    candidates = pin(lookup(summaries_df, duplicate_digests_df, digest_keys, "semi"))

    lines_df = lookup(
        staged_df.select(*FILE_KEY_COLUMNS, "record_id", *line_digest),
        candidates,
        FILE_KEY_COLUMNS,
        "semi",
    )
    numbered_df = number_rows(
        lines_df, FILE_KEY_COLUMNS, "line_no", order_by="record_id"
    )
    content_digests_df = (
        numbered_df.select(
            *FILE_KEY_COLUMNS,
            *row_digest(numbered_df.drop(*FILE_KEY_COLUMNS, "record_id").schema),
        )
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(group_digest().alias("content"))
    )
    files_df = materialize(content_digests_df.join(candidates.frame, FILE_KEY_COLUMNS))
    earliest_file = F.min(F.struct("landed_at", "file_name"))["file_name"]
    originals_df = files_df.groupBy("location", "content").agg(
        earliest_file.alias("original_file")
    )
    return (
        lookup(files_df, originals_df, ["location", "content"])
        .filter(F.col("file_name") != F.col("original_file"))
        .select(*FILE_KEY_COLUMNS, "original_file", "records")
    )


def sample_records(staged_df: DataFrame, per_location: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample per location, determined only by the record IDs and ``seed``.

    Selects the records with the lowest hashes. Each task keeps its local top N, which are reduced
    per bucket and then per location, so each task handles only a small part of a large location.
    """
    sort_keys = [F.xxhash64(F.lit(seed), "record_id"), F.col("record_id")]

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_keys)
        )
        return df.withColumn("place", rank).filter(F.col("place") <= per_location)

    bucket = F.pmod(F.spark_partition_id(), F.lit(_SAMPLE_BUCKETS))
    candidates_df = select_top_n(
        drop_blank_lines(staged_df).withColumn("heat", bucket), "location", "heat"
    )
    return select_top_n(candidates_df, "location").select(
        "record_id", *FILE_KEY_COLUMNS, "record_text"
    )


def _is_record() -> Column:
    return F.col("record_text") != ""
