"""Vectorized tokenization and fingerprinting of words and word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import (
    combine_fingerprints,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    owners,
    chunk_by_size,
    ranges,
    unpack_binary,
)

# Bytes per word in typical prose, including the separator. Used only to size shuffles.
TYPICAL_WORD_BYTES = 6

# Per-row overhead, so that a chunk of empty texts is also bounded in size.
_ROW_BYTES = 16


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace."""

    data: np.ndarray  # concatenated bytes of all texts
    text_offsets: np.ndarray  # start offset of each text in ``data``
    starts: np.ndarray  # start offset of each word in ``data``
    stops: np.ndarray
    offsets: np.ndarray  # index of each text's first word

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = unpack_binary(texts)
        is_word_byte = ~is_white_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, stops, np.searchsorted(starts, text_offsets)
        )

    def fingerprints(self) -> np.ndarray:
        return fingerprint_ranges(self.data, self.starts, self.stops)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``length``-word window in a text."""
        window_counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        return ranges(self.offsets[:-1], window_counts), owners(
            sizes_to_offsets(window_counts)
        )


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split rows into chunks so that memory use depends on ``max_bytes``, not the batch size."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, max_bytes
    )


def fingerprint_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit fingerprint of each byte range. Ranges must be non-empty."""
    chunk_counts = (stops - starts + 7) >> 3
    remaining_bytes = np.repeat(stops - starts, chunk_counts) - 8 * ranges(
        np.zeros_like(starts), chunk_counts
    )
    values = sliding_uint64(data)[np.repeat(stops, chunk_counts) - remaining_bytes]
    values <<= (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    chunk_hashes = combine_fingerprints(mix64(values), remaining_bytes.view(np.uint64))
    return np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1])


def fingerprint_windows(
    word_fingerprints: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Combine word fingerprints into one for the ``length``-word window at each of ``starts``."""
    window_fingerprints = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        window_fingerprints = combine_fingerprints(
            window_fingerprints, word_fingerprints[offset:][starts]
        )
    return window_fingerprints
