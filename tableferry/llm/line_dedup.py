"""Boilerplate removal: drop lines that appear on many different sites.

A line's distinct site count is a better signal than its total frequency, since one site may repeat
its own content any number of times. Each task builds a HyperLogLog sketch of the sites per line
hash, and the shuffle merges the sketches, so a line on a third of all pages costs one small sketch
per task. An exact distinct count is computed only when the estimate is too close to the threshold.

This module uses only built-in Spark functions. Lines are compared by 64-bit hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import named
from tableferry.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    join_findings,
)
from tableferry.llm.expressions import spans_or_empty, span, remove_element_spans
from tableferry.operators.joins import lookup
from tableferry.storage import ScratchSpace

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6
# ASCII whitespace trimmed from both ends of a line.
_PADDING = " \t\v\f\r"


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines from ``text`` that occur under at least ``min_sites`` distinct ``site`` values.

    Adds ``n_lines`` and ``n_lines_removed``. Lines are split on ``\\n`` and trimmed for comparison;
    blank lines are preserved. With ``keep_first``, a line is retained in the lowest-id document
    that contains it, so a widely syndicated article is not lost altogether.
    Each HyperLogLog sketch has ``2 ** sketch_bits`` registers.

    All null sites count as one site. A null text stays null and, like an empty one, has no lines.
    Duplicate rows do not increase site counts and get identical results. See the package docstring
    for other edge cases.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.pin(_hash_lines(docs, site)).frame
        boilerplate = scratch.pin(
            _find_boilerplate_lines(lines, min_sites, sketch_bits, scratch)
        )
        lines_to_remove = lookup(lines, boilerplate, "line")
        if keep_first:
            lines_to_remove = lines_to_remove.filter(F.col("id") != F.col("first_id"))
        line_numbers = F.array_sort(F.collect_set("number")).alias("numbers")
        findings = scratch.result(lines_to_remove.groupBy(*DOC_KEY).agg(line_numbers))
    return join_findings(docs, findings, _build_result_columns)


def _hash_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return one narrow, hashed row per non-blank line, so later steps need not read the texts."""
    content = F.btrim("content", F.lit(_PADDING))
    return (
        select_keyed_texts(docs, F.xxhash64(named(site)).alias("site"))
        .select(
            *DOC_KEY,
            "site",
            F.posexplode(F.split("text", "\n")).alias("number", "content"),
        )
        .filter(content != "")
        .select(*DOC_KEY, "site", "number", F.xxhash64(content).alias("line"))
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``line`` hash found on at least ``min_sites`` sites, with its ``first_id``."""
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    candidates = scratch.pin(
        lines.groupBy("line")
        .agg(approx_site_count.alias("sites"), F.min("id").alias("first_id"))
        .filter(F.col("sites") >= min_sites - error_margin)
    )
    exceeds_margin = F.col("sites") > min_sites + error_margin
    verified = (
        lookup(lines, candidates.part(~exceeds_margin, "line"), "line", "semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), F.min("id").alias("first_id"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.frame.filter(exceeds_margin).unionByName(verified).drop("sites")


def _build_result_columns(found: Column) -> dict[str, Column]:
    lines = F.split(text_or_empty(), "\n")
    spans = spans_or_empty(
        F.transform(found["numbers"], lambda index: span(index, index + 1))
    )
    cleaned_text = F.array_join(remove_element_spans(lines, spans), "\n")
    return {
        "text": F.when(found.isNotNull(), cleaned_text).otherwise(F.col("text")),
        "n_lines": F.when(text_or_empty() == "", 0)
        .otherwise(F.size(lines))
        .cast("bigint"),
        "n_lines_removed": F.size(spans).cast("bigint"),
    }
