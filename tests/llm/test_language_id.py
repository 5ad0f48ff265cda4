import re
from collections import Counter
from hashlib import shake_128

import numpy as np
import pytest

from tableferry.llm.language_id import LanguageProfiles, sum_profiles_by_group
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import documents

LABELLED_SCHEMA = "lang string, text string"
# Synthetic training sentences.
TRAINING_ROWS = [
    (
        "en",
        "The weather was fine, and the children were playing in the garden with their friends.",
    ),
    (
        "en",
        "This is what they thought about the things that would happen when nobody was there.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder spielten mit ihren Freunden im Garten.",
    ),
    (
        "de",
        "Ich weiß nicht, ob sie sich über die Geschichte der Stadt unterhalten haben.",
    ),
    ("ru", "Погода была хорошая, и дети играли в саду со своими друзьями."),
    (None, "no label"),
    ("digits", "12345"),
    ("nothing", None),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.train(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def reference_profile(text, dimensions):
    def letter_vector(letter, shift):
        random_bytes = shake_128(letter.encode()).digest(dimensions // 8)
        bits = np.unpackbits(np.frombuffer(random_bytes, np.uint8))
        return np.roll(1 - 2 * bits.astype(int), shift)

    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    total = np.zeros(dimensions, int)
    for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items():
        total += (
            count.bit_length()
            * letter_vector(a, 2)
            * letter_vector(b, 1)
            * letter_vector(c, 0)
        )
    return total


def test_profiles_are_sums_of_bound_and_rotated_letter_vectors():
    many_trigrams = "".join(chr(0x4E00 + n * n % 2003) for n in range(3000))
    texts = [
        "",
        "a",
        "!?",
        "Banana, banana!\nBANANA",
        many_trigrams,
        TRAINING_ROWS[4][1],
    ]
    expected = [reference_profile(text, 64) for text in texts]
    assert np.array_equal(
        sum_profiles_by_group(texts, np.arange(len(texts)), 64), expected
    )


def test_training_ignores_invalid_rows_and_partitioning(spark, profiles):
    baseline = LanguageProfiles.train(
        documents(spark, TRAINING_ROWS[:5], LABELLED_SCHEMA, partitions=1)
    )
    assert profiles.languages == baseline.languages == ("de", "en", "ru")
    assert np.array_equal(profiles.prototypes, baseline.prototypes)


def test_identifies_unseen_edge_case_and_long_texts(spark, profiles):
    expected = [
        (1, "WHEN THEY WERE THERE", "en"),
        (1, "WHEN THEY WERE THERE", "en"),
        (None, "die schönen Geschichten", "de"),
        (3, "7 " * 1_000_000 + "дети были в саду", "ru"),
        *((4, text, "und") for text in (None, "", "12 - 34 ́ 😀")),
    ]
    result_df = profiles.identify(documents(spark, [row[:2] for row in expected]))
    assert_rows(result_df.drop("score"), expected)
    for language, score in collect_rows(result_df.select("lang_pred", "score")):
        assert score == 0 if language == "und" else profiles.chance_score < score <= 1


def test_unknown_script_scores_below_chance_threshold(spark, profiles):
    result_df = profiles.identify(
        documents(spark, [(1, "ο καιρός ήταν καλός και τα παιδιά έπαιζαν")])
    )
    assert 0 <= result_df.first().score < profiles.chance_score


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same")])
    tied_profiles = LanguageProfiles.train(
        documents(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    assert_rows(tied_profiles.identify(docs), [(1, "same", "a", 1.0)])
    empty_profiles = LanguageProfiles.train(documents(spark, [], LABELLED_SCHEMA))
    assert_rows(empty_profiles.identify(docs), [(1, "same", "und", 0.0)])
