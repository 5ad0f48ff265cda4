"""Substring deduplication across documents, using one suffix array per shard.

1. Candidate segments that may contain duplicates (see ``anchors``) are packed into shards. Equal
   substrings are adjacent in a shard's suffix array, and the longest common prefix (LCP) array
   gives the group boundaries. Only the earliest document in each group keeps the substring.
2. This leaves one occurrence of each substring per shard. To merge the shards, these are shuffled
   to their anchor's range partition, with consecutive substrings sent as one segment. Each
   partition sorts its distinct substrings and looks up those from every shard by binary search
   to find the earliest document containing each one.
3. The duplicates found in both steps are merged into spans per document.

Hashes are only used for partitioning. Removal is always decided by comparing bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.anchors import NO_RANGE, PIECE, find_candidate_segments
from tableferry.llm.arrays import (
    changes,
    merge_spans,
    sizes_to_offsets,
    owners,
    pack_binary,
    ranges,
    runs,
    build_span_lists,
    unpack_binary,
)
from tableferry.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    MAX_DOC_ID,
    text_or_empty,
    join_findings,
)
from tableferry.llm.expressions import (
    SPANS_TYPE,
    total_span_length,
    spans_or_empty,
    remove_byte_spans,
)
from tableferry.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tableferry.llm.tally import map_blocks
from tableferry.llm.words import fingerprint_ranges
from tableferry.storage import ScratchSpace

# A run of consecutive substrings in a document. If it repeats the run at ``source`` in the same
# document, it inherits that run's result and skips the merge. Otherwise ``source`` is ``start``.
_RUN_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("digest", "<i8"),
        ("start", "<i4"),
        ("strings", "<i4"),
        ("source", "<i4"),
    ]
)
# Runs with ``content`` still need merging across shards. Runs without it are already resolved.
_MESSAGES_SCHEMA = "range bigint, runs binary, content binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove all substrings of ``min_bytes`` bytes that also occur in a document with a smaller id.

    Text is treated as UTF-8. Substrings never cross document boundaries and are matched against
    the original input, not the deduplicated output. Adds ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans``, and the remaining content as ``kept_bytes``. That column is binary because a
    span may end inside a character; use ``make_valid_utf8`` to convert it to text. Each task needs
    about 120 times ``shard_bytes`` of memory.

    Null text is treated as empty. Duplicates within a document, or among rows with the same id, do
    not trigger removal. See the package docstring for other edge cases.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    with ScratchSpace(docs.sparkSession) as scratch:
        segments, n_ranges = find_candidate_segments(
            docs, min_bytes, shard_bytes, scratch
        )
        steps = _DedupSteps(min_bytes, n_ranges)
        spans_df = scratch.result(
            map_blocks(
                segments.frame, steps.search_shard, _MESSAGES_SCHEMA, shard_bytes
            )
            .groupBy("range")
            .applyInArrow(
                lambda messages: steps.merge_range(messages), _MESSAGES_SCHEMA
            )
            .groupBy("range")
            .applyInArrow(
                lambda messages: steps.join(messages),
                f"{DOC_KEY_SCHEMA}, spans {SPANS_TYPE}",
            )
        )
    return join_findings(docs, spans_df, _build_result_columns)


@dataclass(frozen=True)
class _DedupSteps:
    length: int
    n_ranges: int

    def search_shard(self, shard_id: int, segments: pa.RecordBatch) -> pa.Table:
        data, offsets = unpack_binary(segments["text"])
        positions, segment_idx = self._strings_in(offsets)
        first_idx = self._first_equal(data, positions)
        substrings = _StringOccurrences(
            *(segments[name].to_numpy()[segment_idx] for name in DOC_KEY),
            positions + (segments["start"].to_numpy() - offsets[:-1])[segment_idx],
        )
        is_duplicate = substrings.ids > substrings.ids[first_idx]
        is_self_repeat = ~is_duplicate & (
            substrings.digests == substrings.digests[first_idx]
        )
        is_self_repeat &= positions != positions[first_idx]
        sources = np.where(
            is_self_repeat, substrings.starts[first_idx], substrings.starts
        )
        resolved_runs, _ = substrings.runs(
            is_duplicate | (sources != substrings.starts), sources=sources
        )

        pieces, _ = unpack_binary(segments["pieces"], PIECE)
        range_ids = np.repeat(pieces["range"], pieces["strings"])
        is_pending = ~(is_duplicate | is_self_repeat)
        hot_idx = np.flatnonzero(is_pending & (range_ids == NO_RANGE))
        substring_hashes = fingerprint_ranges(
            data, positions[hot_idx], positions[hot_idx] + self.length
        )
        range_ids[hot_idx] = substring_hashes % np.uint64(self.n_ranges)
        pending_runs, run_starts = substrings.runs(is_pending, apart=range_ids)
        order, pending_messages, boundaries = _partition_runs(
            pending_runs, range_ids[run_starts]
        )
        sizes = pending_runs["strings"][order] + self.length - 1
        content = data[ranges(positions[run_starts[order]], sizes)]
        pending_messages["content"] = pack_binary(
            content, sizes_to_offsets(sizes)[boundaries]
        )
        _, resolved_messages, _ = _partition_runs(
            resolved_runs,
            np.full(len(resolved_runs), hash((shard_id,)) % self.n_ranges),
        )
        return pa.concat_tables(
            [pa.table(pending_messages), pa.table(resolved_messages)]
        )

    def merge_range(self, messages: pa.Table) -> pa.Table:
        """Find duplicates across shards, then repartition all resolved runs by document."""
        pending_messages = messages.filter(messages["content"].is_valid())
        pending_runs, _ = unpack_binary(pending_messages["runs"], _RUN_DTYPE)
        sizes = pending_runs["strings"].astype(np.int64)
        texts = pack_binary(
            unpack_binary(pending_messages["content"])[0],
            sizes_to_offsets(sizes + self.length - 1),
        )
        substrings = _StringOccurrences.of(pending_runs)
        duplicate_runs, _ = substrings.runs(
            substrings.ids > self._least_ids(texts, pending_runs["id"])
        )

        resolved_runs, _ = unpack_binary(
            messages.filter(messages["content"].is_null())["runs"], _RUN_DTYPE
        )
        output_runs = np.concatenate([duplicate_runs, resolved_runs])
        return pa.table(
            _partition_runs(output_runs, output_runs["digest"] % self.n_ranges)[1]
        )

    def join(self, messages: pa.Table) -> pa.Table:
        resolved_runs, _ = unpack_binary(messages["runs"], _RUN_DTYPE)
        resolved_runs = resolved_runs[
            np.lexsort([resolved_runs[name] for name in ("start", *DOC_KEY)])
        ]
        is_new_doc = changes(resolved_runs["id"]) | changes(resolved_runs["digest"])
        # Map documents to consecutive, non-overlapping intervals of a global offset space.
        doc_offsets = np.cumsum(is_new_doc) - 1 << 32
        sizes = resolved_runs["strings"].astype(np.int64)
        starts = doc_offsets + resolved_runs["start"]
        sources = doc_offsets + resolved_runs["source"]
        is_duplicate = starts == sources
        is_self_repeat = starts != sources
        boundaries = np.stack(
            merge_spans(starts[is_duplicate], (starts + sizes)[is_duplicate]), axis=1
        ).ravel()
        repeat_sources = ranges(sources[is_self_repeat], sizes[is_self_repeat])
        has_duplicate_source = (
            np.searchsorted(boundaries, repeat_sources, "right") % 2 == 1
        )
        removed_repeats = ranges(starts[is_self_repeat], sizes[is_self_repeat])[
            has_duplicate_source
        ]

        starts = np.append(boundaries[::2], removed_repeats)
        stops = np.append(boundaries[1::2], removed_repeats + 1)
        starts, stops = merge_spans(np.sort(starts), np.sort(stops) + self.length - 1)
        offsets = np.searchsorted(starts >> 32, np.arange(is_new_doc.sum() + 1))
        spans = build_span_lists(starts & 0xFFFFFFFF, stops & 0xFFFFFFFF, offsets)
        return pa.table(
            {name: resolved_runs[name][is_new_doc] for name in DOC_KEY}
            | {"spans": spans}
        )

    def _strings_in(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and segment index of every substring in the given segments."""
        counts = np.diff(offsets) - self.length + 1
        return ranges(offsets[:-1], counts), owners(sizes_to_offsets(counts))

    def _first_equal(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of each substring's first occurrence in the shard."""
        suffixes = build_suffix_array(data, self.length)
        group_ids = np.cumsum(
            build_lcp_array(data, suffixes, self.length) < self.length
        )
        indices = np.full(len(data), len(positions), np.int32)
        indices[positions] = np.arange(len(positions))
        starts, sizes = runs(group_ids)
        indices[suffixes] = np.repeat(
            np.minimum.reduceat(indices[suffixes], starts), sizes
        )
        return indices[positions]

    def _least_ids(self, texts: pa.Array, ids: np.ndarray) -> np.ndarray:
        """For each substring of each text, return the minimum id among the texts containing it."""
        texts = texts.dictionary_encode()
        (data, offsets), dict_idx = (
            unpack_binary(texts.dictionary),
            texts.indices.to_numpy(),
        )
        min_id_by_text = np.full(len(texts.dictionary), MAX_DOC_ID)
        np.minimum.at(min_id_by_text, dict_idx, ids)

        positions, text_idx = self._strings_in(offsets)
        n_windows = max(len(data) - self.length + 1, 0)
        substrings = np.ndarray(n_windows, f"S{self.length}", data, strides=(1,))[
            positions
        ]
        ranks = np.searchsorted(np.sort(substrings), substrings)
        min_id_by_rank = np.full(len(substrings), MAX_DOC_ID)
        np.minimum.at(min_id_by_rank, ranks, min_id_by_text[text_idx])
        counts = np.diff(offsets) - self.length + 1
        return min_id_by_rank[ranks][
            ranges(sizes_to_offsets(counts)[dict_idx], counts[dict_idx])
        ]


@dataclass(frozen=True)
class _StringOccurrences:
    """Substring occurrences, each with its document key and start offset in that document."""

    ids: np.ndarray
    digests: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, packed_runs: np.ndarray) -> _StringOccurrences:
        keys = (
            np.repeat(packed_runs[name], packed_runs["strings"]) for name in DOC_KEY
        )
        return cls(*keys, ranges(packed_runs["start"], packed_runs["strings"]))

    def runs(
        self, mask: np.ndarray, sources=None, apart=None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the substrings selected by ``mask``, splitting where ``apart`` changes.

        Returns the runs and the index of each run's first substring.
        """
        selected = np.flatnonzero(mask)
        sources = self.starts if sources is None else sources
        is_run_start = changes(self.ids[selected]) | changes(self.digests[selected])
        for positions in (self.starts, sources):
            is_run_start |= changes(positions[selected] - np.arange(len(selected)))
        if apart is not None:
            is_run_start |= changes(apart[selected])
        run_starts = selected[is_run_start]
        sizes = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        fields = (
            self.ids[run_starts],
            self.digests[run_starts],
            self.starts[run_starts],
            sizes,
            sources[run_starts],
        )
        return (
            np.asarray(np.rec.fromarrays(fields, dtype=_RUN_DTYPE)).view(_RUN_DTYPE),
            run_starts,
        )


def _partition_runs(
    packed_runs: np.ndarray, range_ids: np.ndarray
) -> tuple[np.ndarray, dict, np.ndarray]:
    """Group runs by range. Return the sort order, one message per range, and message boundaries."""
    order = np.argsort(range_ids, kind="stable")
    starts, _ = runs(range_ids[order])
    boundaries = np.append(starts, len(order))
    messages = {
        "range": range_ids[order[starts]].astype(np.int64),
        "runs": pack_binary(packed_runs[order], boundaries),
        "content": pa.nulls(len(starts), pa.binary()),
    }
    return order, messages, boundaries


def _build_result_columns(found: Column) -> dict[str, Column]:
    data = text_or_empty().cast("binary")
    spans = spans_or_empty(found["spans"])
    return {
        "n_bytes": F.length(data).cast("bigint"),
        "n_removed": total_span_length(spans),
        "removed_spans": spans,
        "kept_bytes": remove_byte_spans(data, spans),
    }
