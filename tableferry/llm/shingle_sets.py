"""Represent documents as sets of word shingles in a global sort order, rarest first.

A shingle unique to one document adds to the set size but never to an intersection, so it is
counted and then dropped. A document with too few shared shingles to reach the similarity threshold
gets an empty shingle list, which prunes most of a corpus before the join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.arrays import (
    combine_fingerprints,
    count_at_first_occurrence,
    mix64,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from tableferry.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    total_text_bytes,
)
from tableferry.llm.tally import (
    Block,
    build_count_requests,
    buckets_for,
    map_block_repeats,
    get_key_metadata,
    map_blocks,
    count_fingerprints,
)
from tableferry.llm.words import TYPICAL_WORD_BYTES, Words, fingerprint_windows
from tableferry.storage import MaterializedFrame, ScratchSpace

# A shingle's global rank stores this many fingerprint bits in its low bits, and the log2 of its
# document frequency in the high bits.
FINGERPRINT_BITS = 58

_SETS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, size bigint, set_digest binary, shingles array<bigint>"
)


def build_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_bytes: int,
    scratch: ScratchSpace,
) -> MaterializedFrame:
    """Return each row's shingle set ``size``, 128-bit ``set_digest`` and shared ``shingles``.

    ``shingles`` holds ascending ranks, or is empty if under ``min_percent`` of the set is shared.
    """
    buckets = buckets_for(
        docs.sparkSession, total_text_bytes(docs) / TYPICAL_WORD_BYTES
    )
    build_requests = partial(_ask, shingle_words, buckets)
    shared = count_fingerprints(
        map_blocks(select_keyed_texts(docs), build_requests, block_bytes=block_bytes),
        scratch,
    )
    shingle_sets = scratch.pin(
        map_block_repeats(
            shared, partial(_build_ranked_sets, min_percent), _SETS_SCHEMA
        )
    )
    scratch.discard(shared)
    return shingle_sets


def _ask(
    shingle_words: int, buckets: int, number: int, rows: pa.RecordBatch
) -> pa.Table:
    shingles, doc_indices = _distinct_shingles(
        Words.of(_lower_ascii(rows["text"])), shingle_words
    )
    digests = np.zeros((2, len(rows)), np.uint64)
    np.add.at(digests[0], doc_indices, shingles)
    np.add.at(digests[1], doc_indices, mix64(shingles))
    metadata = get_key_metadata(rows) | {
        "size": np.bincount(doc_indices, minlength=len(rows)),
        "set_digest": digests.T.ravel(),
    }
    return build_count_requests(Block(number, metadata, shingles, doc_indices), buckets)


def _lower_ascii(texts: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(texts)
    return pack_binary(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def _distinct_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle fingerprints and their document indices.

    Results are ordered by document. A non-empty text shorter than ``length`` words is one shingle.
    """
    word_fingerprints = words.fingerprints()
    word_counts = np.diff(words.offsets)
    starts, doc_indices = words.windows(length)
    shingles = fingerprint_windows(word_fingerprints, starts, length)

    short_docs = np.flatnonzero((word_counts > 0) & (word_counts < length))
    short_shingles = np.zeros(len(short_docs), np.uint64)
    for n_words in np.unique(word_counts[short_docs]):
        mask = word_counts[short_docs] == n_words
        short_shingles[mask] = fingerprint_windows(
            word_fingerprints, words.offsets[short_docs[mask]], n_words
        )
    insert_at = np.searchsorted(doc_indices, short_docs)
    shingles = np.insert(shingles, insert_at, short_shingles)
    doc_indices = np.insert(doc_indices, insert_at, short_docs)

    is_first = (
        count_at_first_occurrence(
            combine_fingerprints(shingles, doc_indices.view(np.uint64))
        )
        > 0
    )
    return shingles[is_first], doc_indices[is_first]


def _build_ranked_sets(min_percent: int, shared: Block) -> pa.Table:
    metadata = shared.notes
    doc_indices = shared.places
    n_shared = np.bincount(doc_indices, minlength=len(metadata["size"]))
    is_candidate = 100 * n_shared >= min_percent * metadata["size"]
    keep_mask = is_candidate[doc_indices]
    log_frequency = (np.frexp(shared.counts[keep_mask])[1] - 1).astype(np.uint64)
    ranks = (
        log_frequency << FINGERPRINT_BITS
        | shared.fingerprints[keep_mask] >> 64 - FINGERPRINT_BITS
    )
    ranks = ranks.view(np.int64)[np.lexsort([ranks, doc_indices[keep_mask]])]
    offsets = pa.array(sizes_to_offsets(n_shared * is_candidate), pa.int32())
    return pa.table(
        {name: metadata[name] for name in (*DOC_KEY, "size")}
        | {
            "set_digest": pack_binary(
                metadata["set_digest"], 2 * np.arange(len(is_candidate) + 1)
            ),
            "shingles": pa.ListArray.from_arrays(offsets, ranks),
        }
    )
