"""Row-level and group-level digests for comparing tables.

Digests are 128 bits, so the probability of missing a mismatch is negligible at any table size.
They detect accidental corruption but do not protect against deliberately crafted collisions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableferry.functions.names import named
from tableferry.functions.staged_text import NESTED_TYPES, to_json_text

# The two 64-bit columns that make up a row digest.
DIGEST_COLUMNS = ("_digest_1", "_digest_2")

# Digests are summed in chunks of this width, so four trillion rows cannot overflow a sum.
_CHUNK_BITS = 21


def row_digest(fields: Iterable[StructField]) -> list[Column]:
    """Compute ``DIGEST_COLUMNS``, distinguishing nulls, empty strings and field boundaries."""
    hash_inputs = []
    for field in fields:
        value = named(field.name)
        # Spark's hash skips nulls, including those inside nested values.
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        hash_inputs += [F.isnull(value), to_json_text(value) if is_nested else value]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]


def group_digest(condition: Column | None = None) -> Column:
    """Aggregate row digests into an order-independent checksum that is sensitive to duplicates.

    Sums allow map-side aggregation, so a group of any size shuffles one small row per task.
    ``condition`` restricts the aggregate to matching rows.
    """
    digest_cols = [
        F.col(name) if condition is None else F.when(condition, F.col(name))
        for name in DIGEST_COLUMNS
    ]
    chunks = (
        F.shiftright(digest_col, shift).bitwiseAND(2**_CHUNK_BITS - 1)
        for digest_col in digest_cols
        for shift in (0, _CHUNK_BITS, 2 * _CHUNK_BITS)
    )
    return F.array(*map(F.sum, chunks))
