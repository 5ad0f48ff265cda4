"""Substring deduplication: remove passages seen earlier in the corpus, using prefix doubling.

A window of words can only repeat if both of its halves do. The first level counts all short
windows. Each later level combines two repeated windows into one of twice the length, derives its
fingerprint from theirs (Karp, Miller and Rosenberg, 1972), and counts only those candidates, until
no repeats remain. Only the first level therefore reads the texts or processes every word.

Windows are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    combine_fingerprints,
    count_at_first_occurrence,
    merge_spans,
    build_span_lists,
)
from tableferry.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    total_text_bytes,
    join_findings,
)
from tableferry.llm.expressions import (
    SPANS_TYPE,
    WHITE_SPACE,
    total_span_length,
    remove_word_spans,
)
from tableferry.llm.tally import (
    BLOCK_BYTES,
    Block,
    build_count_requests,
    buckets_for,
    map_block_repeats,
    get_key_metadata,
    map_blocks,
    count_fingerprints,
)
from tableferry.llm.words import TYPICAL_WORD_BYTES, Words, fingerprint_windows
from tableferry.storage import ScratchSpace

# Shorter windows repeat by chance too often to be useful for pruning.
_MIN_USEFUL_WINDOW = 4
_FINDINGS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, n_words bigint, longest_repeat bigint, spans {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every word in a window of ``min_words`` words that occurred earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Words
    are delimited by ASCII whitespace, and windows are matched on the input, before any removal.
    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word offsets) and ``longest_repeat``: the
    largest length among ``min_words`` times 1, 2, 4, ... at which a window of the document occurs
    at least twice in the corpus, or 0 if there is none. It distinguishes short boilerplate from
    long copied passages, and is also set for the document with the first occurrence.

    A null text has no words and stays null. Rows with the same id are not deduplicated against
    each other. See the package docstring for other edge cases.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = docs.sparkSession
    buckets = buckets_for(spark, total_text_bytes(docs) / TYPICAL_WORD_BYTES)
    n_halvings = max((min_words // _MIN_USEFUL_WINDOW).bit_length() - 1, 0)
    level = _WindowLevel(min_words, -n_halvings, buckets)
    with ScratchSpace(spark) as scratch:
        count_requests = map_blocks(
            select_keyed_texts(docs), level.all_windows, block_bytes=block_bytes
        )
        repeats = count_fingerprints(count_requests, scratch)
        while n_repeats := repeats.metrics["repeats"]:
            level, prev_repeats = (
                replace(level, buckets=buckets_for(spark, n_repeats)),
                repeats,
            )
            repeats = count_fingerprints(
                map_block_repeats(prev_repeats, level.extend), scratch
            )
            scratch.discard(prev_repeats)
            level = level.next()
        raw_findings = map_block_repeats(repeats, _build_findings, _FINDINGS_SCHEMA)
        findings = scratch.result(raw_findings.dropDuplicates(DOC_KEY))
    return join_findings(docs, findings, _build_result_columns)


@dataclass(frozen=True)
class _WindowLevel:
    """One doubling level, with windows of ``min_words * 2 ** doublings`` words, rounded up.

    A window's position is the index of its first word in the block. One index is skipped after
    each document, so that windows from different documents are never combined.
    """

    min_words: int
    doublings: int
    buckets: int

    @property
    def length(self) -> int:
        return math.ceil(self.min_words * 2**self.doublings)

    def next(self) -> _WindowLevel:
        return replace(self, doublings=self.doublings + 1)

    def all_windows(self, block_number: int, rows: pa.RecordBatch) -> pa.Table:
        words = Words.of(rows["text"])
        starts, doc_indices = words.windows(self.length)
        metadata = get_key_metadata(rows) | {
            "first_places": words.offsets + np.arange(len(words.offsets)),
            "longest_repeat": np.zeros(len(rows), np.int64),
            "spans": np.empty((2, 0), np.int64),
        }
        fingerprints = fingerprint_windows(words.fingerprints(), starts, self.length)
        return self._ask(
            Block(block_number, metadata, fingerprints, starts + doc_indices)
        )

    def extend(self, repeats: Block) -> pa.Table:
        """Record this level's repeats in the metadata, and build the next level's count requests."""
        positions = repeats.places
        next_level = self.next()
        right_positions = positions + next_level.length - self.length
        right = np.searchsorted(positions, right_positions).clip(max=len(positions) - 1)
        left = np.flatnonzero(positions[right] == right_positions)
        fingerprints = combine_fingerprints(
            repeats.fingerprints[left], repeats.fingerprints[right[left]]
        )
        metadata = self._updated_notes(repeats)
        return next_level._ask(
            Block(repeats.number, metadata, fingerprints, positions[left])
        )

    def _ask(self, block: Block) -> pa.Table:
        if self.doublings == 0:
            block = replace(
                block, least_ids=block.notes["id"][_get_document_indices(block)]
            )
        return build_count_requests(block, self.buckets)

    def _updated_notes(self, repeats: Block) -> dict[str, np.ndarray]:
        metadata = repeats.notes
        doc_indices = _get_document_indices(repeats)
        if self.doublings >= 0:
            metadata["longest_repeat"][doc_indices] = self.length
        if self.doublings == 0:
            doc_window_keys = combine_fingerprints(
                repeats.fingerprints, doc_indices.view(np.uint64)
            )
            seen_in_doc = count_at_first_occurrence(doc_window_keys) == 0
            duplicate_starts = repeats.places[
                seen_in_doc | (metadata["id"][doc_indices] > repeats.least_ids)
            ]
            metadata["spans"] = np.stack(
                merge_spans(duplicate_starts, duplicate_starts + self.length)
            )
        return metadata


def _get_document_indices(block: Block) -> np.ndarray:
    return np.searchsorted(block.notes["first_places"], block.places, "right") - 1


def _build_findings(block: Block) -> pa.Table:
    metadata = block.notes
    doc_starts = block.notes["first_places"]
    offsets = np.searchsorted(metadata["spans"][0], doc_starts)
    starts, stops = metadata["spans"] - np.repeat(doc_starts[:-1], np.diff(offsets))
    return pa.table(
        {name: metadata[name] for name in (*DOC_KEY, "longest_repeat")}
        | {
            "n_words": np.diff(doc_starts) - 1,
            "spans": build_span_lists(starts, stops, offsets),
        }
    )


def _build_result_columns(found: Column) -> dict[str, Column]:
    return {
        "text": remove_word_spans(F.col("text"), found["spans"], WHITE_SPACE),
        "n_words": found["n_words"],
        "n_removed": total_span_length(found["spans"]),
        "removed_spans": found["spans"],
        "longest_repeat": found["longest_repeat"],
    }
