"""Read and write staged files: headerless CSV with the operation flag in field 0.

Quoted fields may contain commas, doubled quotes and line breaks. An empty field is null.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tableferry.functions import staged_text
from tableferry.functions.fields import INSERT_FLAG, split_raw_fields, unquote
from tableferry.functions.names import named
from tableferry.sources.large_files import collect_records

# Spark cannot split multiline CSV files, so cap the number of rows in each exported file.
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class CsvFormat:
    """CSV options that can vary between exports.

    line_end: record separator, LF or CRLF. Set explicitly because Spark would otherwise infer it
        from the first line break in a file, even a quoted one, and then rewrite all the others.
    multiline: whether values may contain line breaks. If false, Spark can split large files.
    keeps_empty: whether empty strings are escaped to distinguish them from null.
    field_slots: number of fields that Spark's reader preallocates (``maxColumns``). It fails on
        wider records; the block reader has no such limit.
    """

    line_end: str = "\n"
    multiline: bool = True
    keeps_empty: bool = False
    field_slots: int = 2**20

    def options(self) -> dict[str, str]:
        return {
            "quote": '"',
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": self.line_end,
            "multiLine": str(self.multiline),
            "maxColumns": str(self.field_slots),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": staged_text.TIMESTAMP_FORMAT,
            "timestampNTZFormat": staged_text.TIMESTAMP_FORMAT,
            "timeZone": "UTC",
        }


DEFAULT_FORMAT = CsvFormat()
LOSSLESS_FORMAT = CsvFormat(keeps_empty=True)


def write_full_load(
    df: DataFrame,
    folder: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write all rows, flagged as inserts, to a new folder in one pass and return the row count."""
    columns = [F.lit(INSERT_FLAG).alias("_c0")]
    for position, field in enumerate(df.schema, start=1):
        value = staged_text.flatten(named(field.name), field.dataType)
        if csv_format.keeps_empty and isinstance(
            field.dataType, (StringType, BinaryType)
        ):
            value = staged_text.escape_empty(value)
        columns.append(value.alias(f"_c{position}"))
    observation = Observation()
    records = df.select(*columns).observe(observation, F.count("*").alias("rows"))
    records.write.options(maxRecordsPerFile=rows_per_file, **csv_format.options()).csv(
        folder
    )
    return observation.get["rows"]


def read_fields(
    spark: SparkSession,
    folder: str,
    width: int,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    in_blocks: bool = False,
) -> DataFrame:
    """Read the first ``width`` fields of each record as string columns ``_c0``, ``_c1``, etc.

    ``_c0`` is the operation flag. Missing fields are null, blank lines are skipped and types are
    not inferred. ``in_blocks`` splits a multiline file across tasks, at the cost of a second pass.
    """
    if in_blocks:
        records = collect_records(spark, folder, csv_format.line_end, strict=True)
        text = F.col("record_text")
        raw_df = records.filter(text != "").select(
            split_raw_fields(text).alias("fields")
        )
        fields = raw_df.select(
            *(unquote(F.get("fields", i)).alias(f"_c{i}") for i in range(width))
        )
    else:
        reader = spark.read.schema(
            ", ".join(f"_c{index} string" for index in range(width))
        )
        fields = reader.options(**csv_format.options()).csv(
            folder, recursiveFileLookup=True
        )
    if not csv_format.keeps_empty:
        return fields
    return fields.select(
        *(
            staged_text.unescape_empty(F.col(name)).alias(name)
            for name in fields.columns
        )
    )


def record_width(record: str | None) -> int | None:
    """Return the number of fields in a raw CSV record, or None if ``record`` is None."""
    return (
        None if record is None else len(re.sub(r'(?:"[^"]*")+|[^,]+', "", record)) + 1
    )
