import random
from collections import Counter

import pytest

from tableferry.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    order_of,
    random_text,
    split_words,
)


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force(rows, length):
    """Yield (doc_id, word count, words remaining after deduplication) for each row."""
    earliest = {}
    for doc_id, text in sorted(rows, key=lambda row: order_of(row[0])):
        for window in windows(split_words(text), length):
            earliest.setdefault(window, order_of(doc_id))
    for doc_id, text in rows:
        words, seen, removed = split_words(text), set(), set()
        for start, window in enumerate(windows(words, length)):
            if window in seen or earliest[window] < order_of(doc_id):
                removed.update(range(start, start + length))
            seen.add(window)
        yield doc_id, len(words), tuple(
            w for i, w in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeated_passages(documents(spark, rows), length, **options)
    result_rows = collect_rows(result.select("doc_id", "n_words", "n_removed", "text"))
    assert all(
        len(split_words(text)) == n_words - n_removed
        for _, n_words, n_removed, text in result_rows
    )
    actual = Counter(
        (doc_id, n_words, tuple(split_words(text)))
        for doc_id, n_words, _, text in result_rows
    )
    assert actual == Counter(brute_force(rows, length))


def test_shared_passages_duplicates_and_edge_cases_across_blocks(spark, either_join):
    passage = random_text("passage", 33)
    rows = [
        (n, f"{random_text(n, n % 7)} {passage}\n{random_text(-n - 1, 25)}")
        for n in range(30)
    ]
    rows += [
        (40 + n, replace_random_words(random_text("article", 70), n, n % 3))
        for n in range(8)
    ]
    rows += [
        (50, " ".join(passage.split()[:19])),
        (51, "\t".join(passage.split()[:20])),
    ]
    assert_matches_brute_force(
        spark, rows + edge_case_rows(passage), 20, block_bytes=1500
    )


@pytest.mark.parametrize("length", [1, 13])
def test_random_texts_from_two_word_vocabulary_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, length, block_bytes=400)


def test_long_text_is_fully_processed(spark):
    ending = random_text("ending", 25)
    assert_matches_brute_force(
        spark, [(1, ending), (2, f"{random_text(2, 300_000)} {ending}")], 20
    )


def test_windows_do_not_cross_document_boundaries(spark):
    words = random_text("split", 20).split()
    rows = [(1, " ".join(words[:10])), (2, " ".join(words[10:])), (3, " ".join(words))]
    result = remove_repeated_passages(documents(spark, rows, partitions=1))
    assert_rows(result.select("doc_id", "text"), rows)


def test_preserves_whitespace_and_reports_longest_repeated_window(spark):
    chapter = random_text("chapter", 90)
    notice = random_text("notice", 21)
    rows = [
        (1, f"{chapter} x {notice}"),
        (2, f" A\n\n{chapter} B\tC"),
        (3, notice),
        (4, "new"),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(
        result.select("doc_id", "text", "removed_spans", "longest_repeat"),
        [
            (*rows[0], [], 80),
            (2, " A\n\nB\tC", [(1, 91)], 80),
            (3, "", [(0, 21)], 20),
            (*rows[3], [], 0),
        ],
    )
