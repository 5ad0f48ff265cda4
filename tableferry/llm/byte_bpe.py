"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's bytes yields the same pair. This avoids replaying merges over the text.
The encoder uses a vocabulary automaton to find the longest token at each position and accepts it
if it is compatible with the previous token. Otherwise it tries a shorter token or backtracks. No
position is entered twice, so encoding takes linear time even for a million-byte word.

Encoding and decoding both map rows one to one and require no shuffle.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from struct import pack as pack_integers
from weakref import WeakMethod

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import pack_binary, unpack_binary
from tableferry.llm.documents import text_or_empty, with_struct_fields
from tableferry.llm.sharing import share
from tableferry.llm.words import chunk_texts

# Pre-tokenization regex of the public byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the broadcast vocabulary. Public ones have a few hundred thousand tokens at most.
_MAX_VOCAB_SIZE = 2**21
DEFAULT_CACHE_SIZE = 340_000
_MAX_CACHED_PIECE_LENGTH = 32
_CHUNK_BYTES = 2**20


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary whose token ids are their merge ranks.

    The automaton operates on strings, so bytes are stored as the equivalent Latin-1 characters.
    Lookup tables are built lazily, once per Python worker. The split pattern uses the character
    classes of the installed ``regex`` package, whose Unicode version may be newer than tiktoken's.
    Lowering ``memo_entries`` saves worker memory at the cost of speed and does not change the ids.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        split_pattern: str = SPLIT_PATTERN,
        memo_entries: int = DEFAULT_CACHE_SIZE,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(ranks.values()) >= _MAX_VOCAB_SIZE:
            raise ValueError(f"token ids must be below {_MAX_VOCAB_SIZE}")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._longest_token = max(map(len, ranks))
        self._pattern = regex.compile(split_pattern)
        self._memo_entries = memo_entries

    def __getstate__(self) -> dict:
        """Pickle only the vocabulary and settings; workers rebuild the lookup tables."""
        names = ("_ranks", "_longest_token", "_pattern", "_memo_entries")
        return {name: vars(self)[name] for name in names}

    @classmethod
    def from_rank_file(
        cls,
        path: str | Path,
        split_pattern: str = SPLIT_PATTERN,
        memo_entries: int = DEFAULT_CACHE_SIZE,
    ) -> BytePairCodec:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(ranks, split_pattern, memo_entries)

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""
        pieces = self._pattern.findall(text, concurrent=False)
        return b"".join(map(self._ids_of_piece.__getitem__, pieces))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to bytes."""
        ids, id_offsets = unpack_binary(packed_ids, "<u4")
        tokens = self._bytes_by_id.take(np.minimum(ids, len(self._bytes_by_id) - 1))
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, offsets = unpack_binary(tokens)
        return pack_binary(data, offsets[id_offsets])

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        tokens = [piece] if piece in self._ranks else self._backtrack(piece)
        return pack_integers(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _backtrack(self, piece: str) -> list[str]:
        compatible = self._compatible
        prefix_token = self._token_within
        match_len = self._automaton.longest_prefix
        max_len = self._longest_token
        tokens = [""]
        dead_ends = set()
        start = 0
        token = None
        while start < len(piece):
            if token is None:
                token = prefix_token[
                    piece[start : start + match_len(piece[start : start + max_len])]
                ]
            stop = start + len(token)
            if stop not in dead_ends and compatible[tokens[-1], token]:
                tokens.append(token)
                start, token = stop, None
            elif len(token) > 1:
                token = prefix_token[token[:-1]]
            else:
                dead_ends.add(start)
                token = tokens.pop()
                start -= len(token)
        return tokens[1:]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE-encoding the bytes of a token pair yields the same pair.

        This holds if the merge across the token boundary is never the next one in rank order. At
        the start of a piece the first token is empty, so only unreachable tokens are rejected.
        """
        if not (self._history[pair[1]] and pair[0]):
            return bool(self._history[pair[1]])
        left_states = iter(self._history[pair[0]])
        right_states = iter(self._history[pair[1]])
        (left_rank, _, left_tail), (right_rank, right_head, _) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_rank = self._ranks.get(left_tail + right_head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_head, _ = next(right_states)
            elif left_rank < math.inf:
                left_rank, _, left_tail = next(left_states)
            else:
                return True

    def _replay_merges(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merge history as (next merge rank, first part, last part) tuples.

        The history is empty if the token cannot be reached by merging its bytes.
        """
        parts, states = list(token), []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                return []
            states.append((min_rank, parts[0], parts[-1]))
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return [*states, (math.inf, token, token)]

    def _longest_token_starting(self, match: str) -> str:
        prefixes = (
            self._automaton.get(match[:size], None) for size in range(len(match), 0, -1)
        )
        return next(filter(None, prefixes))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> _MethodCache:
        return _MethodCache(self._stay_apart, self._memo_entries)

    @cached_property
    def _history(self) -> _MethodCache:
        return _MethodCache(self._replay_merges, self._memo_entries)

    @cached_property
    def _token_within(self) -> _MethodCache:
        return _MethodCache(self._longest_token_starting, self._memo_entries)

    @cached_property
    def _ids_of_piece(self) -> _MethodCache:
        return _MethodCache(
            self._encode_piece, self._memo_entries, _MAX_CACHED_PIECE_LENGTH
        )

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        """Token bytes by id, with nulls for unused ids and a trailing null for out-of-range ids."""
        tokens = {rank: token.encode("latin-1") for token, rank in self._ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())


def tokenize(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    This matches the training shard format. Special tokens are encoded as ordinary text. With
    ``round_trip``, the same pass also decodes the ids into the binary column ``decoded``.

    Null or empty text produces no tokens. Invalid UTF-8 is encoded as U+FFFD. See the package
    docstring for other edge cases.
    """
    shared_codec = share(docs.sparkSession, codec)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                ids = pa.array(
                    map(shared_codec.value.encode, texts[chunk].to_pylist()),
                    pa.binary(),
                )
                fields = {
                    "n_tokens": np.diff(unpack_binary(ids, "<u4")[1]),
                    "token_ids": ids,
                }
                if round_trip:
                    fields["decoded"] = shared_codec.value.decode(ids)
                yield pa.record_batch(fields).to_struct_array()

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return with_struct_fields(
        docs, F.arrow_udf(encode, schema)(F.make_valid_utf8(text_or_empty()))
    )


def detokenize(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column.

    The column is binary because a slice of a token sequence may end mid-character. Null ids decode
    to empty bytes, and an out-of-vocabulary id raises an error.
    """
    shared_codec = share(encoded.sparkSession, codec)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in chunk_texts(ids, _CHUNK_BYTES):
                yield shared_codec.value.decode(ids[chunk])

    decode_udf = F.arrow_udf(decode, "binary")
    return encoded.withColumn(
        "decoded", decode_udf(F.coalesce("token_ids", F.lit(b"")))
    )


class _MethodCache(dict):
    """A method result cache with plain dict lookup speed that is cleared when full.

    It holds a weak reference to the method, so a worker frees the codec as soon as its job ends.
    """

    def __init__(
        self, method: Callable, max_entries: int, max_key_len: float = math.inf
    ):
        self._method = WeakMethod(method)
        self._entries = max_entries
        self._longest_key = max_key_len

    def __missing__(self, key):
        value = self._method()(key)
        if len(self) >= self._entries:
            self.clear()
        if len(key) <= self._longest_key:
            self[key] = value
        return value
