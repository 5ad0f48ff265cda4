import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tableferry.llm.quality_measures import MEASUREMENTS
from tableferry.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    ablate,
    apply_policy,
    build_ledger,
    rule_bitmask,
)
from tableferry.storage import materialize
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words


def brute_force(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_unfinished_lines": sum(
            split_words(line)[-1][-1].encode().isalnum() for line in lines
        ),
        "n_letter_words": sum(
            bool(re.search("[a-zA-Z\x80-\U0010ffff]", word)) for word in words
        ),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_blocked_words": len(re.findall(r"\bab\b", text, re.IGNORECASE | re.ASCII)),
    }


def keeps(policy, failed):
    return (
        not failed & set(policy.fatal)
        and len(failed & set(policy.warnings)) <= policy.tolerated
    )


def test_measurements_match_brute_force(spark):
    rng = random.Random(1)
    chars = [*"aaB7|é😀\x00\xa0", " ", " ", " ", "\n", "\n", "\r", "\t"]
    rows = [(n, "".join(rng.choices(chars, k=rng.randrange(150)))) for n in range(500)]
    rows += [
        (500, random_text(1, 300_000, vocabulary=90)),
        *edge_case_rows("x y z x y z"),
    ]
    ledger_df = build_ledger(documents(spark, rows), blocked_words=["ab"])
    expected = [(doc_id, *brute_force(text).values()) for doc_id, text in rows]
    assert_rows(ledger_df.select("doc_id", *MEASUREMENTS), expected)


def test_failed_rules_set_bits_and_policies_apply_to_materialized_ledger(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
    sentence = " ".join(words) + "."
    # The low-quality and abusive samples are synthetic.
    failures = {
        sentence: set(),
        None: {"too_short"},
        " ".join(words[1:]) + ".": {"too_short"},
        f"{sentence} {sentence}": {"repeated_phrases"},
        sentence + "\nMenu." * 4: {"repeated_lines"},
        "# ".join(words) + ".": {"many_symbols"},
        " - ".join(words) + ".": {"few_letter_words", "one_word_dominates"},
        sentence.upper(): {"shouting"},
        f"You stupid CLOWN, {sentence}": {"abusive"},
        " ".join(words): {"unfinished_lines"},
        "12345 ".join(words) + ".": {"odd_word_length", "many_digits"},
    }
    ledger_df = materialize(
        build_ledger(documents(spark, list(enumerate(failures)))).drop("text")
    )
    for policy in (BASE_POLICY, PROSE_POLICY):
        assert_rows(
            apply_policy(ledger_df, policy).select(
                "doc_id", "failed_bits", "kept", "policy_version"
            ),
            [
                (n, rule_bitmask(failed), keeps(policy, failed), policy.version)
                for n, failed in enumerate(failures.values())
            ],
        )


def test_ablation_matches_policy_without_the_rule(spark):
    rng = random.Random(3)
    failures = [{rule for rule in RULES if rng.random() < 0.15} for _ in range(400)]
    ledger_df = frame(
        spark,
        "failed_bits bigint, n_words bigint",
        [(rule_bitmask(f), 3) for f in failures],
    )
    expected = []
    for rule in RULES:
        fatal = set(PROSE_POLICY.fatal) - {rule}
        warnings = set(PROSE_POLICY.warnings) - {rule}
        relaxed_policy = replace(PROSE_POLICY, fatal=fatal, warnings=warnings)
        n_recovered = sum(
            keeps(relaxed_policy, failed) - keeps(PROSE_POLICY, failed)
            for failed in failures
        )
        co_failures = [failed - {rule} for failed in failures if rule in failed]
        expected.append(
            (
                rule,
                len(co_failures),
                n_recovered,
                3 * n_recovered,
                rule_bitmask(set().union(*co_failures)),
            )
        )
    assert_rows(ablate(ledger_df), expected)
    assert not collect_rows(ablate(ledger_df.limit(0)))


def test_unknown_rule_raises_key_error():
    with pytest.raises(KeyError):
        rule_bitmask(["no_such_rule"])
