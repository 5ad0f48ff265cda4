"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

A Bloom filter of a set's members also matches some non-members. If the universe of queried keys is
known in advance, these false positives can be stored in a second filter, the members that match
the second filter in a third, and so on until a level has no false positives. A key is a member if
it matches an odd number of levels before its first miss.

The cascade uses about ``1.44 * log2(universe / members) + 10`` bits per member, so it grows only
logarithmically with the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.arrays import combine_fingerprints, mix64, sizes_to_offsets
from tableferry.llm.sharing import share
from tableferry.operators.joins import lookup
from tableferry.storage import MaterializedFrame, ScratchSpace

# Cap each level's false positive rate to keep the cascade shallow.
_MAX_FALSE_POSITIVE_RATE = 1 / 32


@dataclass(frozen=True)
class _BloomLevel:
    seed: int
    hashes: int
    size_words: int
    words: np.ndarray | None = None

    def bits_of(self, digests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each hash function."""
        for hash_idx in range(self.hashes):
            seeded = mix64(digests[:, 0] + np.uint64(self.seed << 32 | hash_idx))
            bit = combine_fingerprints(seeded, digests[:, 1]) % np.uint64(
                64 * self.size_words
            )
            yield (bit >> 6).view(np.int64), np.uint64(1) << (bit & 63)

    def passes(self, digests: np.ndarray) -> np.ndarray:
        is_set = [
            self.words[word_idx] & mask != 0 for word_idx, mask in self.bits_of(digests)
        ]
        return np.logical_and.reduce(is_set)


class BloomCascade:
    """A membership test that is exact for keys in the universe it was built for."""

    def __init__(self, spark: SparkSession, levels: list[_BloomLevel]):
        self.depth = len(levels)
        self._levels = share(spark, levels)

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int = 2**28
    ) -> BloomCascade:
        """Build a cascade from two DataFrames with a non-null string ``key``. Keys may repeat.

        The universe is scanned twice, and only its keys that match the first level are shuffled.
        Only the filters are collected to the driver, and ``ValueError`` is raised before they would
        exceed ``max_bytes``. The default fits about 50 million keys in a universe of 10^14.
        """
        spark, levels = members.sparkSession, []
        with ScratchSpace(spark) as scratch:
            included, excluded = scratch.pin(
                members.select("key").distinct()
            ), universe.select("key")
            n_excluded = excluded.agg(F.approx_count_distinct("key")).first()[0]
            while included.rows:
                level = _allocate_level(len(levels), included.rows, n_excluded)
                if 8 * sum(lvl.size_words for lvl in [*levels, level]) > max_bytes:
                    raise ValueError(
                        f"the cascade needs more than max_bytes={max_bytes}"
                    )
                levels.append(_populate_level(level, included))
                is_match = cls(spark, levels[-1:]).contains(F.array("key"))[0]
                false_positives = excluded.filter(is_match).distinct()
                if len(levels) == 1:
                    false_positives = lookup(
                        scratch.pin(false_positives).frame, included, "key", "anti"
                    )
                included, excluded, n_excluded = (
                    scratch.pin(false_positives),
                    included.frame,
                    included.rows,
                )
        return cls(spark, levels)

    def contains(self, keys: Column) -> Column:
        """Map an array of keys from the universe to an array of membership flags."""
        levels = self._levels

        def probe(batch: pa.Array) -> pa.Array:
            digests = _to_hash_pairs(batch)
            is_member = np.zeros(len(digests), bool)
            candidates = np.arange(len(digests))
            for level in levels.value:
                candidates = candidates[level.passes(digests[candidates])]
                is_member[candidates] ^= True
            offsets = pa.array(
                sizes_to_offsets(batch.value_lengths().to_numpy()), pa.int32()
            )
            return pa.ListArray.from_arrays(offsets, pa.array(is_member))

        return F.arrow_udf(probe, "array<boolean>")(_hash_keys(keys))


def _allocate_level(seed: int, n_keys: int, n_excluded: int) -> _BloomLevel:
    """Size a level for ``n_keys`` keys so that it expects fewer false positives than keys."""
    n_hashes = math.ceil(
        -math.log2(min(n_keys / max(2 * n_excluded, 1), _MAX_FALSE_POSITIVE_RATE))
    )
    return _BloomLevel(seed, n_hashes, math.ceil(n_keys * n_hashes / math.log(2) / 64))


def _populate_level(level: _BloomLevel, keys: MaterializedFrame) -> _BloomLevel:
    def emit_bit_masks(batches):
        for batch in batches:
            for word_idx, mask in level.bits_of(_to_hash_pairs(batch[0])):
                yield pa.record_batch({"word": word_idx, "bit": mask.view(np.int64)})

    nonzero_words = (
        keys.frame.select(_hash_keys(F.array("key")).alias("digests"))
        .mapInArrow(emit_bit_masks, "word bigint, bit bigint")
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    words = np.zeros(level.size_words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return replace(level, words=words)


def _hash_keys(keys: Column) -> Column:
    """Compute two 64-bit hashes per key, from which every level derives its hash functions."""
    return F.transform(
        keys, lambda key: F.array(F.xxhash64(key), F.xxhash64(F.lit(1), key))
    )


def _to_hash_pairs(digests: pa.Array) -> np.ndarray:
    return digests.flatten().flatten().to_numpy().view(np.uint64).reshape(-1, 2)
