import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import anchors
from tableferry.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    order_of,
    random_text,
)


def brute_force(rows, length):
    """Yield (doc_id, byte count, removed count, removed spans, remaining bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    earliest = {}
    for doc_id, data in sorted(texts, key=lambda row: order_of(row[0])):
        for start in range(len(data) - length + 1):
            earliest.setdefault(data[start : start + length], order_of(doc_id))
    for doc_id, data in texts:
        removed = set()
        for start in range(len(data) - length + 1):
            if earliest[data[start : start + length]] < order_of(doc_id):
                removed.update(range(start, start + length))
        starts = sorted(offset for offset in removed if offset - 1 not in removed)
        stops = sorted(offset + 1 for offset in removed if offset + 1 not in removed)
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        yield doc_id, len(data), len(removed), list(zip(starts, stops)), kept_bytes


def assert_matches_brute_force(spark, rows, length=50, **options):
    result = remove_repeated_bytes(documents(spark, rows), length, **options)
    assert_rows(result.drop("text"), brute_force(rows, length))


@pytest.fixture
def many_ranges(monkeypatch):
    """Force seven ranges for any corpus size and treat anchors with 10+ occurrences as hot keys."""
    monkeypatch.setattr(anchors, "buckets_for", lambda spark, fingerprints: 7)
    monkeypatch.setattr(anchors, "_HOT_ANCHOR", 9)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), max_size=150).map(bytes),
    st.integers(1, 160),
)
def test_suffix_and_lcp_arrays(data, depth):
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert (
        list(build_lcp_array(np.frombuffer(data, np.uint8), suffixes, depth))
        == expected_lcp
    )


def test_sorts_shard_too_large_for_single_integer_keys():
    data = np.random.default_rng(1).integers(0, 12, 2**21 + 1000, dtype=np.uint8)
    text = data.tobytes()
    sample = [
        text[start : start + 12] for start in build_suffix_array(data, 12)[-50_000:]
    ]
    assert sample == sorted(sample)


def test_shared_passages_duplicates_and_edge_cases_across_shards(
    spark, many_ranges, either_join
):
    passage = random_text("passage", 20)
    rows = [
        (n, f"{random_text(n, n % 7)} {passage}\n{random_text(-n - 1, 25)}")
        for n in range(30)
    ]
    rows += [
        (40 + n, replace_random_words(random_text("article", 200), n, n % 4))
        for n in range(8)
    ]
    rows += [(50, "x" * 50), (51, "x" * 49), (52, "ax" + "x" * 900), (53, "\x00" * 50)]
    assert_matches_brute_force(spark, rows + edge_case_rows(passage), shard_bytes=700)


@pytest.mark.parametrize("length", [1, 12, 70])
def test_random_texts_from_few_phrases_match_brute_force(spark, many_ranges, length):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé", k=length // 6 + 1)) for _ in range(3)]
    rows = [
        (n % 35, "".join(rng.choices(phrases, k=rng.randrange(40)))) for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, length, shard_bytes=600)


def test_keeps_intra_document_repeats_unless_seen_in_earlier_document(spark):
    passage = random_text("chorus", 12) + " "
    rows = [(1, passage * 9), (2, f"again {passage * 5}")]
    assert_matches_brute_force(spark, rows, shard_bytes=500)


def test_long_text_is_fully_processed(spark):
    ending = random_text("ending", 12)
    assert_matches_brute_force(
        spark, [(1, ending), (2, f"{random_text(2, 170_000)} {ending}")]
    )


def test_corpus_without_duplicates_is_unchanged(spark):
    assert_matches_brute_force(spark, [(n, random_text(n, 30)) for n in range(5)])
