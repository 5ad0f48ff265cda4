import re
from collections import defaultdict

import pytest

from tableferry.llm.decontamination import Decontaminator
from tests.helpers import assert_rows, frame
from tests.llm.corpus import documents, lower_ascii, edge_case_rows, random_text

QUESTION = random_text("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[10:25])),
    (9, "Short, item!"),
    (11, "?!"),
    (12, None),
    (None, "an item without a name"),
    (13, "ÉCOLE"),
]


def normalise_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalise_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in rows:
        words = normalise_words(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hits), sorted(matched_ids), bool(
            hits
        ) and 20 * len(hits) >= len(words)


def make_decontaminator(spark, items=BENCHMARK_ITEMS, **options):
    return Decontaminator(frame(spark, "item_id bigint, text string", items), **options)


@pytest.mark.parametrize("max_broadcast_hashes", [1000, 0])
def test_hits_match_brute_force_with_and_without_broadcast(spark, max_broadcast_hashes):
    words = QUESTION.split()
    rows = [
        (1, "; ".join(words).replace("w", "W")),
        (2, " ".join(words[:12])),
        (3, "short_ITEM"),
    ]
    rows += [
        (4 + n, " ".join([random_text(n, 247 + n), *words[3:16]])) for n in range(2)
    ]
    rows += [
        (6, "An item without a name, École, école"),
        (7, f"{random_text(7, 100_000)} {QUESTION}"),
    ]
    rows += edge_case_rows(f"{QUESTION} short item x short item")
    decontaminator = make_decontaminator(
        spark, max_broadcast_hashes=max_broadcast_hashes
    )
    marked_df = decontaminator.mark(documents(spark, rows))
    assert_rows(marked_df.drop("text", "hit_spans"), brute_force(rows, BENCHMARK_ITEMS))


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [
        (1, f"{random_text(1, 50)} short item."),
        (2, None),
        *[(3, "Nothing here.")] * 2,
    ]
    docs = documents(spark, [*clean_rows, (4, "- A SHORT item, indeed: short\nitem")])
    assert_rows(make_decontaminator(spark).remove_documents(docs), clean_rows)
    assert_rows(
        make_decontaminator(spark).remove_spans(docs),
        [(1, f"{random_text(1, 50)} "), *clean_rows[1:], (4, "- A indeed: ")],
    )


def test_empty_benchmark_produces_no_hits(spark):
    marked_df = make_decontaminator(spark, []).mark(
        documents(spark, [(1, "two words")])
    )
    assert_rows(marked_df, [(1, "two words", 2, 0, [], [], False)])
