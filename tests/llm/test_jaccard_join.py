import random
from itertools import combinations

import pytest

from tableferry.llm import jaccard_join
from tableferry.llm.jaccard_join import JaccardJoin
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lower_ascii,
    edge_case_rows,
    order_of,
    random_text,
    split_words,
)


def shingles(text, length):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + length]) for start in starts)


def meets_jaccard_threshold(left, right, join):
    return left and 100 * len(left & right) >= join.min_percent * len(left | right)


def brute_force(rows, join):
    """Yield each row's ID, its shingle count, and the smallest ID in its connected component."""
    sets, groups = [shingles(text, join.shingle_words) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(sets[i], sets[j], join):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), shingle_set, group in zip(rows, sets, groups):
        members = [row[0] for row, row_group in zip(rows, groups) if row_group == group]
        yield doc_id, len(shingle_set), min(members, key=order_of)


def assert_matches_brute_force(spark, rows, join=JaccardJoin()):
    assert_rows(
        join.group(documents(spark, rows)).drop("text"), brute_force(rows, join)
    )


def random_word_sets(seed, count):
    rng = random.Random(seed)
    sets = (rng.sample("abcdefghijklmnop", rng.randint(1, 9)) for _ in range(count))
    return list(enumerate(map(" ".join, sets)))


def test_matches_brute_force_on_chains_short_texts_threshold_and_edge_cases(spark):
    words = random_text("chain", 400).split()
    rows = [(100 - n, " ".join(words[10 * n : 10 * n + 100])) for n in range(25)]
    rows += [
        (200 + n, replace_random_words(random_text("article", 150), n, n % 8))
        for n in range(20)
    ]
    rows += enumerate(["Two WORDS", " two\twords\n", "two words more", "É", "é"], 300)
    boundary_words = random_text("threshold", 104).split()
    rows += [
        (400, " ".join(boundary_words)),
        (401, " ".join(boundary_words[:79])),
        (402, " ".join(boundary_words[26:])),
    ]
    rows += edge_case_rows(random_text("article", 150))
    assert_matches_brute_force(spark, rows, JaccardJoin(block_bytes=4000))


def test_finds_edges_missed_by_cluster_centres(spark, either_join):
    assert_matches_brute_force(
        spark, random_word_sets(1, 150), JaccardJoin(1, 70, fragments=3)
    )


def test_compares_long_texts_without_truncation(spark):
    prefix = random_text("start", 60_000)
    rows = [
        (1, prefix),
        (2, f"{prefix} {random_text(2, 19_000)}"),
        (3, f"{prefix} {random_text(3, 21_000)}"),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs compared in each ``_SetIndex.links`` call."""
    counts = []
    original_links = jaccard_join._SetIndex.links

    def links_spy(index, candidates):
        counts.append(candidates.distinct().count())
        return original_links(index, candidates)

    monkeypatch.setattr(jaccard_join._SetIndex, "links", links_spy)
    return counts


def test_avoids_all_pairs_comparison_of_near_duplicates(spark, compared):
    rows = [
        (n, replace_random_words(random_text("original", 200), n, n % 4))
        for n in range(1500)
    ]
    grouped_df = JaccardJoin().group(documents(spark, rows))
    assert_rows(grouped_df.select("component_id").distinct(), [(0,)])
    assert sum(compared) < 5 * len(rows)


def test_avoids_all_pairs_comparison_of_near_duplicate_excerpts(spark, compared):
    words = random_text("original", 300).split()
    copies = 600
    excerpts = [" ".join(words[:length]) for length in (300, 160, 90)]
    rows = [
        (n, replace_random_words(excerpts[n // copies], n, 1))
        for n in range(3 * copies)
    ]
    # Make the suffixes frequent so the longer texts' rarest shingles fall in the shortest excerpt.
    rows += [(3 * copies + n, " ".join(words[86:])) for n in range(4200)]
    sizes_df = (
        JaccardJoin().group(documents(spark, rows)).groupBy("component_id").count()
    )
    assert_rows(
        sizes_df,
        [(0, copies), (copies, copies), (2 * copies, copies), (3 * copies, 4200)],
    )
    assert sum(compared) < 30 * 3 * copies


def test_pairs_returns_all_edges_between_distinct_sets(spark):
    rows = random_word_sets(2, 80)
    join = JaccardJoin(1, 60)
    edges_df, members_df = join.pairs(documents(spark, rows))
    sets = {set_id: shingles(text, 1) for _, text, set_id in collect_rows(members_df)}
    actual = {
        frozenset([sets[left], sets[right]]): score
        for left, right, score in collect_rows(edges_df)
    }
    assert actual == {
        frozenset([left, right]): len(left & right) / len(left | right)
        for left, right in combinations({shingles(text, 1) for _, text in rows}, 2)
        if meets_jaccard_threshold(left, right, join)
    }


def test_keeps_one_row_per_group(spark):
    text = random_text("original", 100)
    expected = [
        (1, replace_random_words(text, 1, 1)),
        (7, random_text(7, 50)),
        (8, None),
        (9, None),
        (None, "alone"),
    ]
    rows = [*expected, expected[0], expected[1], (2, text), (3, text), (None, text)]
    assert_rows(JaccardJoin().keep_one_per_group(documents(spark, rows)), expected)


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        JaccardJoin(min_percent=0)
