"""Parallel reader for multi-line CSV files of any size and width.

Spark's CSV reader assigns each multi-line file to a single task, because a reader starting mid-file
cannot tell whether a line break ends a record. This module reads the files as plain lines, in
blocks. The first pass computes each block's final quote state for both possible initial states:
inside and outside quotes. Chaining these results gives each block's actual initial state, and the
second pass assembles lines into records within each block. Only records that span a block boundary
(at most one per boundary) are shuffled.

As in Spark's reader, a quote starts a quoted field only if it is the field's first character.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import LoadRefused
from tableferry.functions.fields import ends_inside_quotes, has_text_after_quotes
from tableferry.functions.times import utc_from_micros
from tableferry.sources import quoted_lines
from tableferry.storage import literal_path, pin


class BlockReader:
    """Reads all files under ``folders``, as of the time the reader is created.

    ``paths`` lists the non-empty files, and ``cut_off`` lists those that end inside quotes.
    The driver stores a few bytes per block, far less than Spark's own file listing.
    """

    def __init__(
        self, spark: SparkSession, folders: str | list[str], line_end: str = "\n"
    ):
        self._lines = _read_lines(spark, folders, line_end)
        self._line_end = line_end
        self._first_ids: dict[int, tuple[int, int | None]] = {}
        self.paths: list[str] = []
        self.cut_off: list[str] = []
        transitions_df = self._lines.drop("line", "modified")
        summaries = transitions_df.mapInArrow(
            quoted_lines.summarize_blocks, quoted_lines.BLOCK_SUMMARY_SCHEMA
        ).collect()
        for path, file_summaries in groupby(
            sorted(summaries), lambda summary: summary.path
        ):
            open_record_id = None
            for summary in file_summaries:
                first_id = len(self._first_ids) * quoted_lines.IDS_PER_BLOCK
                starts_quoted = bool(open_record_id)
                self._first_ids[summary.block] = first_id, open_record_id
                if not summary.ends_quoted[starts_quoted]:
                    open_record_id = None
                elif not starts_quoted or summary.ends_a_record[starts_quoted]:
                    open_record_id = first_id + quoted_lines.IDS_PER_BLOCK - 1
            self.paths.append(path)
            if open_record_id:
                self.cut_off.append(path)

    def records(self, strict: bool = False) -> DataFrame:
        """Return a staged DataFrame with one row per record or blank line, skipping ``cut_off``.

        ``location`` is the URI of the file's folder, and record IDs are ordered by path and line.
        ``strict`` rejects text after a closing quote, which is undefined in CSV.
        """
        lines_df = self._lines.filter(~F.col("path").isin(self.cut_off))
        fragments = pin(
            _join_lines(lines_df, self._first_ids, self._line_end),
            crossing=F.count("part"),
        )
        records_df = fragments.frame.filter(F.isnull("part")).drop("part")
        if fragments.metrics["crossing"]:
            sorted_texts = F.sort_array(
                F.collect_list(F.struct("part", "record_text"))
            )["record_text"]
            records_df = records_df.union(
                fragments.frame.filter(F.isnotnull("part"))
                .groupBy("path", "modified", "record_id")
                .agg(F.array_join(sorted_texts, self._line_end))
            )
        if strict and (
            malformed_row := records_df.filter(
                has_text_after_quotes(F.col("record_text"))
            ).first()
        ):
            raise LoadRefused(
                "malformed_quote",
                f"{malformed_row.path} has text after a closing quote",
            )
        return records_df.select(
            "record_id",
            utc_from_micros(F.col("modified")).alias("landed_at"),
            _decode_uri(F.regexp_extract("path", "^.*/", 0)).alias("location"),
            _decode_uri(F.substring_index("path", "/", -1)).alias("file_name"),
            "record_text",
        )


def collect_records(
    spark: SparkSession,
    folders: str | list[str],
    line_end: str = "\n",
    strict: bool = False,
) -> DataFrame:
    """Return ``BlockReader.records``, raising ``LoadRefused`` if any file ends inside quotes."""
    reader = BlockReader(spark, folders, line_end)
    if reader.cut_off:
        raise unclosed_quote(reader.cut_off[0])
    return reader.records(strict)


def read_first_record(spark: SparkSession, folder: str) -> str | None:
    """Return the first record of the first file that has one, keeping the CR of a CRLF ending.

    A single task reads the file from the start and stops as soon as the record is complete.
    """
    for path in sorted(spark.read.text(folder, recursiveFileLookup=True).inputFiles()):
        lines_df = _read_lines(spark, literal_path(path), "\n").withColumn(
            "block", F.lit(0)
        )
        records_df = _join_lines(lines_df.coalesce(1), {0: (0, None)}, "\n")
        if first_record := records_df.filter(
            ~F.col("record_text").isin("", "\r")
        ).first():
            if first_record.part is not None:
                raise unclosed_quote(path)
            return first_record.record_text
    return None


def unclosed_quote(path: str) -> LoadRefused:
    return LoadRefused("unclosed_quote", f"a file at {path} ends inside quotes")


def _read_lines(
    spark: SparkSession, folders: str | list[str], line_end: str
) -> DataFrame:
    line = F.col("value")
    block_key = ("_metadata.file_path", "_metadata.file_block_start")
    has_quote = line.contains('"')
    return spark.read.text(folders, lineSep=line_end, recursiveFileLookup=True).select(
        *(
            F.col(column).alias(name)
            for column, name in zip(block_key, ("path", "offset"))
        ),
        F.xxhash64(*block_key).alias("block"),
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
        line.alias("line"),
        (has_quote & ends_inside_quotes(line)).alias("opens"),
        (~has_quote | ends_inside_quotes(F.concat(F.lit('"'), line))).alias(
            "stays_open"
        ),
    )


def _join_lines(lines_df: DataFrame, first_ids: Mapping, line_end: str) -> DataFrame:
    join_fn = partial(quoted_lines.join_lines, first_ids, line_end)
    return lines_df.mapInArrow(join_fn, quoted_lines.FRAGMENT_SCHEMA)


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
