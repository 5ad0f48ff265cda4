"""Small synthetic corpora for tests."""

import random
import re

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def documents(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return frame(spark, schema, rows).repartition(partitions)


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_text(seed, num_words, vocabulary=5000):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def order_of(doc_id):
    """Return a sort key for a document ID, ordering nulls last."""
    return float("inf") if doc_id is None else doc_id


def edge_case_rows(passage):
    """Return rows with null or empty text, null, duplicate or negative IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, f"nameless {passage}"),
        (None, f"{random_text('nameless', 30)} {random_text('twins', 30)}"),
        (9004, f"one twin {random_text('twins', 30)}"),
        (9004, f"{random_text('twins', 30)} the other"),
        (9005, f"\n {passage} \x00😀 "),
        (9005, f"\n {passage} \x00😀 "),
        (-7, "\x00" * 70),
    ]
