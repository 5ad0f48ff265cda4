"""Vectorised construction of the suffix and longest common prefix (LCP) arrays of a text shard."""

from __future__ import annotations

import numpy as np

from tableferry.llm.arrays import changes, sliding_uint64

# Prefix length in bytes for the initial sort, which leaves room for a position in a 64-bit key.
_INITIAL_DEPTH = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling of Larsson and Sadakane (2007). Suffixes with equal prefixes so far
    form a group, ranked by its first index in the array. Sorting a group by the rank of the suffix
    that follows the prefix doubles the sorted depth. Singleton groups are skipped in later passes.
    """
    size = len(data)
    position_bits = (size + _INITIAL_DEPTH).bit_length()
    # Reserve the lowest ranks for positions past the end, so that shorter suffixes sort first.
    rank = np.empty(size + _INITIAL_DEPTH, np.int32)
    rank[size:] = np.arange(_INITIAL_DEPTH)[::-1]
    suffixes = np.arange(size)
    active_slots = np.arange(size)
    keys = (sliding_uint64(data, ">") >> 64 - 8 * _INITIAL_DEPTH).astype(np.int64)
    active_suffixes = active_slots
    sorted_depth = _INITIAL_DEPTH
    while len(active_slots):
        keys, active_suffixes = _sort_by_key(keys, active_suffixes, position_bits)
        suffixes[active_slots] = active_suffixes
        if (
            sorted_depth - _INITIAL_DEPTH >= depth - 1
        ):  # the last bytes of a key may be padding
            break
        is_group_start = changes(keys)
        group_ranks = (
            np.maximum.accumulate(active_slots * is_group_start) + _INITIAL_DEPTH
        )
        rank[active_suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        active_slots = active_slots[tied]
        active_suffixes = active_suffixes[tied]
        keys = group_ranks[tied] << position_bits | rank[active_suffixes + sorted_depth]
        sorted_depth *= 2
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor, capped at ``limit`` bytes.

    Works in text order, as in Kasai et al. (2001): if suffix i follows j and i + 1 follows j + 1,
    the second pair's common prefix is the first pair's without its leading byte. Bytes are compared
    once per such chain, and the length is propagated along it.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    continues_chain = np.zeros(size, bool)
    continues_chain[:-1] = np.diff(predecessors) == 1
    continues_chain &= data == data.take(predecessors, mode="clip")
    chain_ends = np.flatnonzero(~continues_chain)
    match_ends = chain_ends + _common_prefix_lengths(
        data, chain_ends, predecessors[chain_ends], limit
    )
    lengths = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - positions
    return np.minimum(lengths, limit).astype(np.min_scalar_type(limit))[suffixes]


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, ...]:
    """Sort keys and values by key, packing each pair into one uint64 for speed when it fits."""
    if int(keys.max()).bit_length() + value_bits > 64:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = (keys << value_bits | values).view(np.uint64)
    packed.sort()
    return packed >> value_bits, (packed & (1 << value_bits) - 1).view(np.int64)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing eight bytes at a time until ``limit``."""
    chunks = sliding_uint64(data, padding=limit + 1)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        difference = (
            chunks[offset:][left[active_pairs]] ^ chunks[offset:][right[active_pairs]]
        )
        lengths[active_pairs] += np.bitwise_count(~difference & difference - 1) >> 3
        active_pairs = active_pairs[difference == 0]
    return np.minimum(lengths, len(data) - np.maximum(left, right))
