"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar (+1/-1) vector. A trigram's vector is the element-wise
product of its letter vectors, each rotated by its position, which makes it nearly orthogonal to all
others. A text's profile is the sum of its trigram vectors, a language's prototype is the sum of its
text profiles, and a text is assigned to the prototype with the highest cosine similarity.

The model has one vector per language regardless of corpus size. Training shuffles only integer
partial sums, so the result is independent of partitioning. Prediction requires no shuffle.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import sizes_to_offsets, owners, runs
from tableferry.llm.documents import text_or_empty, with_struct_fields
from tableferry.llm.sharing import share
from tableferry.llm.words import chunk_texts

UNDETERMINED = "und"

# Limits the size of the collected and broadcast model: 2,048 languages at 2,048 dimensions.
_MAX_MODEL_PARAMETERS = 2**22
# Chunk size limits for the texts and trigrams in each matrix multiplication.
_CHUNK_BYTES = 2**19
_CHUNK_TEXTS = 256
_CHUNK_TRIGRAMS = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Language identification model with one unit-length prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def train(cls, labelled_df: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
        """Train on the full ``text`` of rows with a non-null ``lang`` and at least one letter."""
        if dimensions < 8 or dimensions % 8:
            raise ValueError("dimensions must be a positive multiple of 8")
        max_languages = _MAX_MODEL_PARAMETERS // dimensions
        ordered_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
        sums = (
            labelled_df.filter(F.col("lang").isNotNull())
            .select(
                F.col("lang").cast("string"),
                F.make_valid_utf8(text_or_empty()).alias("text"),
            )
            .mapInArrow(
                partial(_sum_profiles, dimensions), "lang string, sum array<bigint>"
            )
            .select("lang", F.posexplode("sum"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("lang")
            .agg(ordered_totals.alias("sum"))
            .orderBy("lang")
            .limit(max_languages + 1)
            .toArrow()
        )
        if sums.num_rows > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        vectors = (
            sums["sum"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        )
        return cls(tuple(sums["lang"].to_pylist()), _l2_normalize(vectors))

    @property
    def chance_score(self) -> float:
        """The 99.9th percentile score for text that shares no trigrams with a language."""
        return 3.1 / math.sqrt(self.prototypes.shape[1])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the closest language as ``lang_pred`` and its cosine similarity as ``score``.

        Only ``text`` is read, and negative scores are clipped to 0. Text that is null or has no
        letters gets ``und`` and 0, as does all text if the model has no languages. Ties go to the
        language that sorts first. See the package docstring for other edge cases.
        """
        shared_model = share(docs.sparkSession, self)

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in _iter_chunks(texts):
                    yield shared_model.value._predict(texts[rows].to_pylist())

        predict_udf = F.arrow_udf(predict, "lang_pred string, score double")
        return with_struct_fields(docs, predict_udf(F.make_valid_utf8(text_or_empty())))

    def _predict(self, texts: list[str]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero([_has_letter(text) for text in texts])
        if self.languages and len(valid_indices):
            profiles = sum_profiles_by_group(
                texts, np.arange(len(texts)), self.prototypes.shape[1]
            )
            # Round away floating-point differences that depend on the batch size.
            similarities = (
                _l2_normalize(profiles[valid_indices]) @ self.prototypes.T
            ).round(9)
            labels[valid_indices] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[valid_indices] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def sum_profiles_by_group(
    texts: list[str], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text profiles for each zero-based group id.

    A trigram occurring n times in a text has weight 1 + floor(log2(n)), so repeated phrases do not
    dominate. Vectors are bit-packed, with a set bit representing -1, so binding reduces to XOR.
    """
    alphabet, text_ids, trigrams, counts = _count_trigrams(texts)
    letter_bits = np.unpackbits(_letter_vectors(alphabet, dimensions), axis=1)
    rotated = [
        np.packbits(np.roll(letter_bits, shift, axis=1), axis=1) for shift in (2, 1, 0)
    ]
    starts, sizes = runs(trigrams)
    unique_trigrams = trigrams[starts]
    columns = owners(sizes_to_offsets(sizes))
    weights = np.frexp(counts)[1]
    rows = group_ids[text_ids]

    sums = np.zeros((group_ids.max() + 1, dimensions), np.int64)
    for offset in range(0, len(unique_trigrams), _CHUNK_TRIGRAMS):
        chunk = unique_trigrams[offset : offset + _CHUNK_TRIGRAMS]
        first, second, third = np.unravel_index(chunk, (len(alphabet),) * 3)
        trigram_bits = np.unpackbits(
            rotated[0][first] ^ rotated[1][second] ^ rotated[2][third], axis=1
        )
        entries = slice(*np.searchsorted(columns, [offset, offset + len(chunk)]))
        flat_indices = rows[entries] * len(chunk) + columns[entries] - offset
        weight_matrix = np.bincount(
            flat_indices, weights[entries], len(sums) * len(chunk)
        ).astype(np.float32)
        weight_matrix = weight_matrix.reshape(len(sums), len(chunk))
        negative_totals = weight_matrix @ trigram_bits.astype(np.float32)
        sums += (weight_matrix.sum(axis=1, keepdims=True) - 2 * negative_totals).astype(
            np.int64
        )
    return sums


def _count_trigrams(
    texts: list[str],
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel arrays of text ids, trigrams and counts, sorted by trigram.

    Texts are lowercased, and each run of characters other than letters and marks becomes one space.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    unique_chars = map(chr, np.flatnonzero(np.bincount(code_points)))
    alphabet = [
        " ",
        *(char for char in unique_chars if unicodedata.category(char)[0] in "LM"),
    ]
    symbol_lookup = np.zeros(
        code_points.max() + 1, np.min_scalar_type(len(alphabet) ** 3 * len(texts))
    )
    symbol_lookup[list(map(ord, alphabet))] = range(len(alphabet))

    symbols = symbol_lookup[code_points]
    offsets = sizes_to_offsets(list(map(len, padded)))
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    keep_mask[offsets[:-1]] = True
    text_ids = np.repeat(
        np.arange(len(texts), dtype=symbol_lookup.dtype), np.diff(offsets)
    )
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]
    trigrams = (symbols[:-2] * len(alphabet) + symbols[1:-1]) * len(alphabet) + symbols[
        2:
    ]
    packed_keys = np.sort(
        (trigrams * len(texts) + text_ids[2:])[text_ids[:-2] == text_ids[2:]]
    )
    starts, counts = runs(packed_keys)
    trigrams, text_ids = np.divmod(packed_keys[starts].astype(np.int64), len(texts))
    return alphabet, text_ids, trigrams, counts


def _letter_vectors(alphabet: list[str], dimensions: int) -> np.ndarray:
    """Hash each letter to a bit vector, so all tasks get the same one without a lookup table."""
    bits = b"".join(
        shake_128(letter.encode()).digest(dimensions // 8) for letter in alphabet
    )
    return np.frombuffer(bits, np.uint8).reshape(len(alphabet), -1)


def _sum_profiles(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in batches:
        for rows in _iter_chunks(batch["text"]):
            labels = batch["lang"][rows].dictionary_encode()
            texts = [
                text if _has_letter(text) else ""
                for text in batch["text"][rows].to_pylist()
            ]
            profiles = sum_profiles_by_group(
                texts, labels.indices.to_numpy(), dimensions
            )
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                sums[language] += profile
    for language, total in sums.items():
        if total.any():
            yield pa.record_batch({"lang": [language], "sum": [total]})


def _iter_chunks(texts: pa.Array) -> Iterator[slice]:
    for rows in chunk_texts(texts, _CHUNK_BYTES):
        for start in range(rows.start, rows.stop, _CHUNK_TEXTS):
            yield slice(start, min(start + _CHUNK_TEXTS, rows.stop))


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
