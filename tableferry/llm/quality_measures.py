"""Text measurements used by the quality rules, computed in one vectorised pass."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    combine_fingerprints,
    count_at_first_occurrence,
    count_per_segment,
    owners,
    runs,
)
from tableferry.llm.words import (
    Words,
    fingerprint_ranges,
    fingerprint_windows,
    is_white_space,
    chunk_texts,
)

# Words are delimited by ASCII whitespace, and lines by line feeds.
MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any three consecutive words that the text has more than once",
    "n_lines": "lines with a word",
    "n_unfinished_lines": "lines whose last word ends in an ASCII letter or digit",
    "n_letter_words": "words with an ASCII letter or a character beyond ASCII",
    "n_top_word": "occurrences of the commonest word",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_blocked_words": "occurrences of blocked words, in any case",
}

_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 3
_CHUNK_BYTES = 2**20


def compute_measurements(text: Column, blocked_words: Sequence[str]) -> Column:
    """Return a struct column of all ``MEASUREMENTS``. ``text`` must not be null."""

    def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                words = Words.of(texts[chunk])
                counts = (
                    _measure_characters(words)
                    | _measure_words(words)
                    | _measure_lines(words)
                )
                counts["n_blocked_words"] = _count_listed_words(
                    texts[chunk], blocked_words
                )
                yield pa.record_batch(counts).select(
                    list(MEASUREMENTS)
                ).to_struct_array()

    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    return F.arrow_udf(measure_batches, schema)(text)


def _measure_characters(words: Words) -> dict[str, np.ndarray]:
    data, offsets = words.data, words.text_offsets
    is_space_or_continuation = is_white_space(data) | _in_range(data, b"\x80\xbf")
    return {
        "word_chars": np.diff(offsets)
        - count_per_segment(is_space_or_continuation, offsets),
        "n_symbols": count_per_segment(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), offsets
        ),
        "n_capitals": count_per_segment(_in_range(data, b"AZ"), offsets),
        "n_digits": count_per_segment(_in_range(data, b"09"), offsets),
    }


def _measure_words(words: Words) -> dict[str, np.ndarray]:
    doc_indices = owners(words.offsets)
    doc_word_keys = combine_fingerprints(
        words.fingerprints(), doc_indices.view(np.uint64)
    )
    top_word_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(
        top_word_counts, doc_indices, count_at_first_occurrence(doc_word_keys)
    )

    starts, _ = words.windows(_PHRASE_WORDS)
    doc_phrase_keys = fingerprint_windows(doc_word_keys, starts, _PHRASE_WORDS)
    order = np.argsort(doc_phrase_keys)
    _, counts = runs(doc_phrase_keys[order])
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        starts[order[np.repeat(counts > 1, counts)], None] + np.arange(_PHRASE_WORDS)
    ] = True

    is_letter = _in_range(words.data | 0x20, b"az") | (words.data >= 0x80)
    return {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": count_per_segment(is_repeated, words.offsets),
        "n_letter_words": count_per_segment(
            np.logical_or.reduceat(is_letter, words.starts), words.offsets
        ),
        "n_top_word": top_word_counts,
    }


def _measure_lines(words: Words) -> dict[str, np.ndarray]:
    line_breaks = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], line_breaks + 1]))
    stops = np.sort(np.concatenate([line_breaks, words.text_offsets[1:]]))
    words_before_stop = np.searchsorted(words.starts, stops)
    has_word = words_before_stop > np.searchsorted(words.starts, starts)
    starts, stops = starts[has_word], stops[has_word]
    offsets = np.searchsorted(starts, words.text_offsets)
    doc_line_keys = combine_fingerprints(
        fingerprint_ranges(words.data, starts, stops), owners(offsets).view(np.uint64)
    )
    last_bytes = words.data[words.stops[words_before_stop[has_word] - 1] - 1]
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": count_per_segment(
            count_at_first_occurrence(doc_line_keys) == 0, offsets
        ),
        "n_unfinished_lines": count_per_segment(
            _in_range(last_bytes | 0x20, b"az") | _in_range(last_bytes, b"09"), offsets
        ),
    }


def _count_listed_words(texts: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    if not word_list:
        return np.zeros(len(texts), np.int64)
    pattern = rf"\b(?:{'|'.join(map(re.escape, word_list))})\b"
    return (
        pc.count_substring_regex(texts, pattern, ignore_case=True)
        .to_numpy()
        .astype(np.int64)
    )


def _in_range(data: np.ndarray, bounds: bytes) -> np.ndarray:
    return (data >= bounds[0]) & (data <= bounds[1])
