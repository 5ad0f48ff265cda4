"""Find duplicate fingerprints in a corpus and their positions.

The deduplication operators compute roughly one fingerprint per word, and most are unique. One Spark
row per fingerprint would shuffle several times the size of the corpus. Instead, documents are
processed in blocks, and each block sends one request row per hash bucket, packed at about ten bytes
per fingerprint. The bucket responds with the duplicates, and ``map_block_repeats`` regroups them
by block.

Counts are pre-aggregated per block to limit skew. Even a fingerprint in a third of all documents
adds only one entry per block to its bucket, and no other group holds more than one block's data.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.llm.arrays import (
    count_at_first_occurrence,
    count_per_segment,
    sizes_to_offsets,
    pack_binary,
    runs,
    unpack_binary,
)
from tableferry.llm.documents import DOC_KEY
from tableferry.llm.words import chunk_texts
from tableferry.session import shuffle_partitions
from tableferry.storage import MaterializedFrame, ScratchSpace

# Bytes of text per block. A task needs about 30 times as much memory. Increase on larger executors:
# larger blocks pack more into each row and produce fewer entries for a hot fingerprint.
BLOCK_BYTES = 2**22

# A row with ``notes`` holds block-local metadata and passes through its bucket unchanged.
_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "block": pa.int64()}
    | dict.fromkeys(
        ["fingerprints", "places", "counts", "least_ids", "notes"], pa.binary()
    )
)
REQUESTS_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)

# Target lower and upper bounds on the number of fingerprints per bucket.
_SMALL_BUCKET, _FULL_BUCKET = 2**17, 2**20


@dataclass(frozen=True)
class Block:
    """Fingerprint occurrences in a block of documents, sorted by position (``places``).

    The operator defines the meaning of ``places`` and of ``notes``, the metadata returned with the
    responses. ``least_ids`` is optional: in a request it holds each occurrence's document id, and
    in a response the minimum id for its fingerprint. ``counts`` is the fingerprint's total count.
    """

    number: int
    notes: dict[str, np.ndarray]
    fingerprints: np.ndarray
    places: np.ndarray
    least_ids: np.ndarray | None = None
    counts: np.ndarray | None = None


def buckets_for(spark: SparkSession, n_fingerprints: float) -> int:
    """Choose enough buckets for each to fit in a task, adding more to improve parallelism."""
    parallelism = min(
        shuffle_partitions(spark), math.ceil(n_fingerprints / _SMALL_BUCKET)
    )
    return max(math.ceil(n_fingerprints / _FULL_BUCKET), parallelism, 1)


def map_blocks(
    texts_df: DataFrame,
    func: Callable[[int, pa.RecordBatch], pa.Table],
    schema=REQUESTS_SCHEMA,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split keyed texts into blocks and call ``func`` with each block's unique id and rows.

    Rows are sorted by document key, so a retried task produces the same blocks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in chunk_texts(batch["text"], block_bytes)
        )
        for block_id, rows in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield from func(block_id, rows).to_batches()

    binary_df = texts_df.withColumn("text", F.col("text").cast("binary"))
    return binary_df.sortWithinPartitions(*DOC_KEY).mapInArrow(
        process_partition, schema
    )


def get_key_metadata(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: rows[name].to_numpy() for name in DOC_KEY}


def build_count_requests(block: Block, n_buckets: int) -> pa.Table:
    """Build ``REQUESTS_SCHEMA`` rows: one per bucket, plus one for metadata and in-block repeats."""
    counts = count_at_first_occurrence(block.fingerprints)
    first_idx = np.flatnonzero(counts)
    repeat_idx = np.flatnonzero(counts == 0)
    bucket_ids = (block.fingerprints[first_idx] % np.uint64(n_buckets)).view(np.int64)
    sorted_keys = np.sort(bucket_ids << 32 | first_idx)
    first_idx = sorted_keys & 0xFFFFFFFF
    bucket_ids = sorted_keys >> 32
    offsets = np.append(runs(bucket_ids)[0], len(first_idx))
    requests = {
        "bucket": bucket_ids[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block.number),
        "fingerprints": pack_binary(block.fingerprints[first_idx], offsets),
        "places": pack_ascending(block.places[first_idx], offsets),
        "counts": pack_binary(counts[first_idx].astype(np.uint32), offsets),
    }
    if block.least_ids is not None:
        requests["least_ids"] = pack_binary(block.least_ids[first_idx], offsets)
    np.savez(metadata_buffer := io.BytesIO(), **block.notes)
    repeat_offsets = np.array([0, len(repeat_idx)])
    metadata_row = {
        "bucket": [hash((block.number,)) % n_buckets],
        "block": [block.number],
        "fingerprints": pack_binary(block.fingerprints[repeat_idx], repeat_offsets),
        "places": pack_ascending(block.places[repeat_idx], repeat_offsets),
        "notes": [metadata_buffer.getvalue()],
    }
    return pa.concat_tables([_to_arrow_table(requests), _to_arrow_table(metadata_row)])


def count_fingerprints(
    requests_df: DataFrame, scratch: ScratchSpace
) -> MaterializedFrame:
    """Materialize the count responses. The ``repeats`` metric counts the occurrences in them."""
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        lambda rows: _build_count_responses(rows), REQUESTS_SCHEMA
    )
    repeat_count = F.coalesce(F.sum(F.length("fingerprints")) / 8, F.lit(0))
    return scratch.pin(responses_df, repeats=repeat_count)


def map_block_repeats(
    responses: MaterializedFrame,
    func: Callable[[Block], pa.Table],
    schema=REQUESTS_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each block, filtered to occurrences of duplicate fingerprints."""
    return responses.frame.groupBy("block").applyInArrow(
        lambda rows: func(_reassemble_block(rows)), schema
    )


def _build_count_responses(rows: pa.Table) -> pa.Table:
    requests, metadata_rows = _split_metadata_rows(rows)
    fingerprints, offsets = unpack_binary(requests["fingerprints"], np.uint64)
    order = np.argsort(fingerprints)
    starts, sizes = runs(fingerprints[order])

    def aggregate_by_fingerprint(column: str, dtype, reduction: np.ufunc) -> np.ndarray:
        values = unpack_binary(requests[column], dtype)[0].astype(np.int64)
        values[order] = np.repeat(reduction.reduceat(values[order], starts), sizes)
        return values

    counts = aggregate_by_fingerprint("counts", np.uint32, np.add).clip(max=2**32 - 1)
    is_duplicate = counts > 1
    offsets = sizes_to_offsets(count_per_segment(is_duplicate, offsets))
    responses = {
        "block": requests["block"],
        "fingerprints": pack_binary(fingerprints[is_duplicate], offsets),
        "places": pack_ascending(
            unpack_ascending(requests["places"])[is_duplicate], offsets
        ),
        "counts": pack_binary(counts[is_duplicate].astype(np.uint32), offsets),
    }
    if not requests["least_ids"].null_count:
        responses["least_ids"] = pack_binary(
            aggregate_by_fingerprint("least_ids", np.int64, np.minimum)[is_duplicate],
            offsets,
        )
    return pa.concat_tables(
        [_to_arrow_table(responses).filter(np.diff(offsets) > 0), metadata_rows]
    )


def _reassemble_block(rows: pa.Table) -> Block:
    responses, metadata_row = _split_metadata_rows(rows)
    fingerprints, local_repeats = (
        unpack_binary(part["fingerprints"], np.uint64)[0]
        for part in (responses, metadata_row)
    )
    fingerprint_order = np.argsort(fingerprints)
    match_idx = fingerprint_order[
        np.searchsorted(fingerprints[fingerprint_order], local_repeats)
    ]
    positions = np.concatenate(
        [unpack_ascending(part["places"]) for part in (responses, metadata_row)]
    )
    order = np.argsort(positions)
    response_idx = np.concatenate([np.arange(len(fingerprints)), match_idx])[order]
    has_ids = not responses["least_ids"].null_count
    return Block(
        metadata_row["block"][0].as_py(),
        dict(np.load(io.BytesIO(metadata_row["notes"][0].as_py()))),
        fingerprints[response_idx],
        positions[order],
        (
            unpack_binary(responses["least_ids"], np.int64)[0][response_idx]
            if has_ids
            else None
        ),
        unpack_binary(responses["counts"], np.uint32)[0][response_idx],
    )


def _split_metadata_rows(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    rows = rows.cast(_ARROW_SCHEMA)
    return rows.filter(rows["notes"].is_null()), rows.filter(rows["notes"].is_valid())


def _to_arrow_table(columns: dict) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(len(columns["block"]), field.type)
        for field in _ARROW_SCHEMA
    }
    return pa.table(null_columns | columns, _ARROW_SCHEMA)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode segments of ascending, non-negative values as varints (seven bits per byte)."""
    deltas = np.diff(values, prepend=0)
    segment_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[segment_starts] = values[segment_starts]
    sizes = np.ones(len(deltas), np.int8)
    for shift in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        sizes += deltas >= 1 << shift
    positions = sizes_to_offsets(sizes)
    data = np.empty(positions[-1], np.uint8)
    write_positions = positions[:-1]
    while len(deltas):
        has_more = deltas > 127
        data[write_positions] = (
            deltas.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        deltas = deltas[has_more] >> 7
        write_positions = write_positions[has_more] + 1
    return pack_binary(data, positions[offsets])


def unpack_ascending(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, byte_offsets = unpack_binary(column)
    positions = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    deltas = (data[positions[:-1]] & 127).astype(np.int64)
    shift = 0
    pending_idx = np.flatnonzero(np.diff(positions) > 1)
    while len(pending_idx):
        shift += 7
        byte = data[positions[pending_idx] + shift // 7]
        deltas[pending_idx] |= (byte & 127).astype(np.int64) << shift
        pending_idx = pending_idx[byte > 127]
    prefix_sums = sizes_to_offsets(deltas)
    offsets = np.searchsorted(positions, byte_offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
