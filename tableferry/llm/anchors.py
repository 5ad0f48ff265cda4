"""Prefilter a corpus to the text segments that may contain repeated byte substrings.

Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): each substring has a content-defined anchor,
its half-length window with the minimum hash. Equal substrings have equal anchors, so a substring
with a unique anchor is itself unique. Consecutive substrings usually share an anchor and are
grouped into a piece, leaving about one fingerprint to count per quarter of the substring length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    changes,
    combine_fingerprints,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    pack_binary,
    ranges,
    unpack_binary,
)
from tableferry.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    total_text_bytes,
)
from tableferry.llm.expressions import let
from tableferry.llm.tally import (
    Block,
    build_count_requests,
    buckets_for,
    map_block_repeats,
    get_key_metadata,
    map_blocks,
    count_fingerprints,
)
from tableferry.storage import MaterializedFrame, ScratchSpace

# A run of consecutive substrings sharing an anchor: its substring count and its range (partition).
# Equal substrings are assigned to the same range.
PIECE = np.dtype([("strings", "u1"), ("range", "<i4")])
# Sentinel range for a piece whose anchor is too frequent to fit in a single range.
NO_RANGE = -1

_HOT_ANCHOR = 2**14
# A piece's position is packed as start * _PLACE_UNIT + substring count, with count < _PLACE_UNIT.
_PLACE_UNIT = 32
# Approximate memory cost of a piece in a range, relative to a fingerprint in a bucket.
_PIECE_WEIGHT = 16
_CUTS = f"{DOC_KEY_SCHEMA}, cuts array<struct<start:int,size:int,pieces:binary>>"


def find_candidate_segments(
    docs: DataFrame, length: int, block_bytes: int, scratch: ScratchSpace
) -> tuple[MaterializedFrame, int]:
    """Return segments covering every repeated ``length``-byte substring, and the number of ranges.

    Each segment has its document key, ``start`` offset, ``text`` and packed ``pieces``.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    estimated_anchors = 2 * total_text_bytes(docs) / (_anchor_window_size(length) + 1)
    build_requests = partial(_ask, length, buckets_for(spark, estimated_anchors))
    anchors = count_fingerprints(
        map_blocks(texts, build_requests, block_bytes=block_bytes), scratch
    )
    n_ranges = buckets_for(spark, anchors.metrics["repeats"] * _PIECE_WEIGHT)
    bounds = map_block_repeats(
        anchors, partial(_build_segments, length, n_ranges, block_bytes), _CUTS
    )
    bounds = scratch.pin(bounds)
    scratch.discard(anchors)

    def extract_segments(text):
        return F.transform(
            "cuts",
            lambda seg: seg.withField(
                "text", F.substring(text, seg.start + 1, seg.size)
            ),
        )

    segments = scratch.pin(
        texts.join(bounds.frame.dropDuplicates(DOC_KEY).hint("merge"), list(DOC_KEY))
        .select(*DOC_KEY, F.inline(let(F.col("text").cast("binary"), extract_segments)))
        .drop("size")
    )
    scratch.discard(bounds)
    return segments, n_ranges


def _anchor_window_size(length: int) -> int:
    """Return the number of candidate anchor positions in a substring."""
    return min(length // 2 + 1, _PLACE_UNIT - 1)


def _ask(length: int, buckets: int, number: int, rows: pa.RecordBatch) -> pa.Table:
    data, offsets = unpack_binary(rows["text"])
    anchor_bytes = length - _anchor_window_size(length) + 1
    chunks = sliding_uint64(data, padding=length) << np.uint64(
        8 * max(8 - anchor_bytes, 0)
    )
    anchors = _sliding_argmin(mix64(chunks), _anchor_window_size(length))[: len(data)]

    tail_sizes = np.minimum(np.diff(offsets), length - 1)
    anchors[ranges(offsets[1:] - tail_sizes, tail_sizes)] = -1
    starts = np.flatnonzero(changes(anchors))
    is_piece = anchors[starts] >= 0
    packed_positions = (starts * _PLACE_UNIT + np.diff(starts, append=len(data)))[
        is_piece
    ]
    anchors = anchors[starts[is_piece]]
    fingerprints = np.zeros(len(packed_positions), np.uint64)
    for chunk_offset in [*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)]:
        fingerprints = combine_fingerprints(
            fingerprints, chunks[chunk_offset:][anchors]
        )
    metadata = get_key_metadata(rows) | {"offsets": offsets}
    return build_count_requests(
        Block(number, metadata, fingerprints, packed_positions), buckets
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    hashes &= np.uint64(0xFFFFFFFF << 32)
    hashes |= np.arange(len(hashes), dtype=np.uint32)
    covered = 1
    while step := min(covered, width - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes.astype(np.int32)


def _build_segments(
    length: int, n_ranges: int, longest: int, repeated: Block
) -> pa.Table:
    """Merge each document's adjacent pieces into segments of up to about ``longest`` bytes."""
    starts, n_substrings = np.divmod(repeated.places, _PLACE_UNIT)
    pieces = np.empty(len(starts), PIECE)
    pieces["strings"] = n_substrings
    pieces["range"] = repeated.fingerprints % np.uint64(n_ranges)
    pieces["range"][repeated.counts > _HOT_ANCHOR] = NO_RANGE

    offsets = repeated.notes["offsets"]
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    cum_counts = sizes_to_offsets(n_substrings)
    is_start = (
        changes(starts - cum_counts[:-1])
        | changes(doc_idx)
        | changes(starts // longest)
    )
    boundaries = np.append(np.flatnonzero(is_start), len(is_start))
    segments = {
        "start": pa.array((starts - offsets[doc_idx])[is_start], pa.int32()),
        "size": pa.array(np.diff(cum_counts[boundaries]) + length - 1, pa.int32()),
        "pieces": pack_binary(pieces, boundaries),
    }
    matched_docs, n_segments = np.unique(doc_idx[is_start], return_counts=True)
    lists = pa.ListArray.from_arrays(
        sizes_to_offsets(n_segments), pa.record_batch(segments).to_struct_array()
    )
    return pa.table(
        {name: repeated.notes[name][matched_docs] for name in DOC_KEY} | {"cuts": lists}
    )
