"""``mapInArrow`` functions that track quote state across the lines of a CSV file within a task.

Each line carries its state transition: ``opens`` is true if it ends inside quotes when starting
outside them, and ``stays_open`` is true if it ends inside quotes when starting inside. Lines from
the same ``block`` of a file arrive contiguously and in order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Both arrays are indexed by whether the block starts inside quotes.
BLOCK_SUMMARY_SCHEMA = (
    "path string, offset bigint, block bigint, ends_quoted array<boolean>, ends_a_record "
    "array<boolean>"
)
# ``part`` orders the fragments of a record that spans blocks, and is null for a complete record.
FRAGMENT_SCHEMA = (
    "path string, modified bigint, record_id bigint, part bigint, record_text string"
)
# Each block's record IDs start at a multiple of this value. The last ID is reserved for a record
# that continues into the next block.
IDS_PER_BLOCK = 2**36


def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's overall quote state transition for both possible initial states."""
    for block_id, block_batches in _blocks(batches):
        ends_quoted, has_record_end = [False, True], [False, False]
        for batch in block_batches:
            line_states = [
                _ends_in_quotes(batch, starts_quoted) for starts_quoted in ends_quoted
            ]
            ends_quoted = [bool(states[-1]) for states in line_states]
            has_record_end = [
                seen or not states.all()
                for seen, states in zip(has_record_end, line_states)
            ]
        summary = {
            "block": [block_id],
            "ends_quoted": [ends_quoted],
            "ends_a_record": [has_record_end],
        }
        yield pa.record_batch(
            {"path": batch["path"][:1], "offset": batch["offset"][:1]} | summary
        )


def join_lines(
    first_ids: Mapping[int, tuple[int, int | None]],
    line_end: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each block's lines into records, yielding fragments for those that span blocks.

    ``first_ids`` maps each block to its first record ID and the ID of the record continued from
    the previous block, if any.
    """
    for block_id, block_batches in _blocks(batches):
        first_id, continued_id = first_ids[block_id]
        next_id = first_id
        in_quotes = continued_id is not None
        buffer = []
        for batch in block_batches:
            line_states = _ends_in_quotes(batch, in_quotes)
            in_quotes = line_states[-1]
            end_offsets = np.flatnonzero(~line_states) + 1 + sum(map(len, buffer))
            buffer.append(batch["line"])
            if not len(end_offsets):
                continue
            lines = pa.concat_arrays(buffer)
            records = _concat_lines(lines, end_offsets, line_end)
            buffer = [lines[end_offsets[-1] :]]
            if continued_id is not None:
                yield _build_fragment_batch(
                    batch, records[:1], continued_id, part=first_id
                )
                records, continued_id = records[1:], None
            yield _build_fragment_batch(batch, records, next_id)
            next_id += len(records)
        if in_quotes:
            lines = pa.concat_arrays(buffer)
            record_id = (
                first_id + IDS_PER_BLOCK - 1 if continued_id is None else continued_id
            )
            yield _build_fragment_batch(
                batch,
                _concat_lines(lines, [len(lines)], line_end),
                record_id,
                part=first_id,
            )


def _ends_in_quotes(batch: pa.RecordBatch, starts_quoted: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside quotes.

    Each line resets the quote state to a fixed value, preserves it or toggles it. The state is
    therefore the parity of ``opens`` since the last reset.
    """
    opens, stays_open = (
        np.append(starts_quoted, batch[name].to_numpy(zero_copy_only=False))
        for name in ("opens", "stays_open")
    )
    last_reset = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays_open))
    parity = np.logical_xor.accumulate(opens)
    return (parity ^ (parity ^ opens)[last_reset])[1:]


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_ids = batch["block"].to_numpy()
            boundaries = [
                0,
                *np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1,
                len(block_ids),
            ]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    return groupby(split_batches(), lambda batch: batch["block"][0].as_py())


def _concat_lines(lines: pa.Array, end_offsets, line_end: str) -> pa.Array:
    lines_by_record = pa.ListArray.from_arrays(np.append(0, end_offsets), lines)
    return pc.binary_join(lines_by_record, pa.scalar(line_end, lines.type))


def _build_fragment_batch(
    batch: pa.RecordBatch,
    record_texts: pa.Array,
    first_id: int,
    part: int | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.repeat(batch[name][0], len(record_texts))
            for name in ("path", "modified")
        }
        | {
            "record_id": first_id + np.arange(len(record_texts)),
            "part": pa.repeat(pa.scalar(part, pa.int64()), len(record_texts)),
            "record_text": record_texts,
        }
    )
