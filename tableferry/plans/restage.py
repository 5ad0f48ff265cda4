"""Write staged records to CSV files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.fields import quote, split_raw_fields, unquote
from tableferry.operators.batching import BATCH_ROWS, number_rows, integer_divide
from tableferry.operators.cells import drop_blank_lines
from tableferry.operators.staged_files import FILE_KEY_COLUMNS
from tableferry.sources.csv_files import ROWS_PER_FILE
from tableferry.sources.large_files import collect_records
from tableferry.sources.record_stage import safe_folder_name


def restage_evenly(
    staged_df: DataFrame, root: str, records_per_file: int = BATCH_ROWS
) -> DataFrame:
    """Compact each location into the fewest files of at most ``records_per_file`` records.

    Returns one row per location with its new ``folder`` and statistics read from the new files.
    """
    records_df = drop_blank_lines(staged_df).select("location", "record_text")
    numbered_df = number_rows(records_df, ["location"], "record_no")
    # A task may receive several files' records for one location. Only the location's last file can
    # be partial, so maxRecordsPerFile splits them back into files of the intended sizes.
    file_no = integer_divide(F.col("record_no"), records_per_file)
    folder = safe_folder_name("location").alias("folder")
    lines_df = numbered_df.repartition("location", file_no).select(
        folder, "record_text"
    )
    lines_df.write.option("maxRecordsPerFile", records_per_file).partitionBy(
        "folder"
    ).text(root)

    record_stats_df = _read_csv_records(staged_df.sparkSession, root).select(
        F.regexp_extract("location", "/folder=([^/]+)/$", 1).alias("folder"),
        "file_name",
        F.array_size(F.array_compact("fields")).alias("filled_fields"),
        F.length(F.array_join("fields", "")).alias("characters"),
    )
    file_stats_df = record_stats_df.groupBy("folder", "file_name").agg(
        F.count("*").alias("records"),
        F.sum("filled_fields").alias("filled_fields"),
        F.sum("characters").alias("characters"),
    )
    folder_stats_df = file_stats_df.groupBy("folder").agg(
        F.count("*").alias("files"),
        *(
            F.sum(name).alias(name)
            for name in ("records", "filled_fields", "characters")
        ),
        F.max("records").alias("largest_file"),
    )
    locations_df = staged_df.select("location").distinct().select("location", folder)
    path = F.concat(F.lit(f"{root}/folder="), "folder")
    return locations_df.join(folder_stats_df, "folder").withColumn("folder", path)


def write_and_scan_csv(staged_df: DataFrame, root: str) -> DataFrame:
    """Write all staged files as CSV and read each record back as a ``fields`` array.

    Exports consist of many small files and a few very large ones, both of which are slow to read.
    Lines are therefore compacted into files of bounded size, and each record is prefixed with two
    fields identifying its source file. Trailing nulls are dropped from ``fields``.
    """
    record_text = F.col("record_text")
    prefixed_text = F.concat_ws(
        ",", *(quote(F.col(name)) for name in FILE_KEY_COLUMNS), record_text
    )
    lines_df = staged_df.select(F.when(record_text != "", prefixed_text).otherwise(""))
    lines_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).text(root)

    non_null_positions = F.transform(
        "fields", lambda value, index: F.when(value.isNotNull(), index + 1)
    )
    last_position = F.greatest(
        F.array_max(non_null_positions), F.lit(len(FILE_KEY_COLUMNS))
    )
    file_keys = (
        F.coalesce(F.get("fields", index), F.lit(""))
        for index in range(len(FILE_KEY_COLUMNS))
    )
    return _read_csv_records(staged_df.sparkSession, root).select(
        *(key.alias(name) for key, name in zip(file_keys, FILE_KEY_COLUMNS)),
        F.slice(
            "fields", len(FILE_KEY_COLUMNS) + 1, last_position - len(FILE_KEY_COLUMNS)
        ).alias("fields"),
    )


def _read_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Read records with variable-length ``fields``; Spark's reader would pad them to the widest."""
    fields = F.transform(split_raw_fields(F.col("record_text")), unquote)
    return drop_blank_lines(collect_records(spark, root)).withColumn("fields", fields)
