"""Quality filtering based on a ledger: a table of per-document rule failure bitmasks.

Scanning the texts is the expensive step, so it happens once: ``build_ledger`` measures each
document and sets one bit per failed rule. Once the ledger is persisted, any policy version can be
applied as a bitmask, and ``ablate`` can report each rule's impact, without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.documents import text_or_empty, with_struct_fields
from tableferry.llm.quality_measures import compute_measurements

# Failure condition for each rule. A rule's position here determines its bit, and stored ledgers
# depend on that: always append new rules, including variants with a different threshold.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "one_word_dominates": "100 * n_top_word > 20 * n_words",
    "many_digits": "100 * n_digits > 25 * word_chars",
    "unfinished_lines": "100 * n_unfinished_lines > 80 * n_lines",
    "abusive": "n_blocked_words >= 2 AND 1000 * n_blocked_words > n_words",
}

# Common English insults, the default blocklist for the ``abusive`` rule.
INSULTS = (
    "bastard clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid trash worthless"
).split()


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    bits = {rule: 1 << position for position, rule in enumerate(RULES)}
    return sum(bits[rule] for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerated`` warning rules."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        n_warnings = F.bit_count(failed_bits.bitwiseAND(rule_bitmask(self.warnings)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_short", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "repeated_lines",
        "many_symbols",
        "few_letter_words",
        "shouting",
        "abusive",
    ),
    warnings=(
        "odd_word_length",
        "one_word_dominates",
        "many_digits",
        "unfinished_lines",
    ),
    tolerated=1,
)


def build_ledger(docs: DataFrame, blocked_words: Sequence[str] = INSULTS) -> DataFrame:
    """Add the ``quality_measures`` columns and a ``failed_bits`` bitmask covering all ``RULES``.

    Requires no shuffle. A null or empty text has all-zero measurements and fails only
    ``too_short``. A value exactly at a rule's threshold passes. See the package docstring for
    other edge cases.
    """
    bits = (
        F.when(F.expr(condition), rule_bitmask([rule])).otherwise(0)
        for rule, condition in RULES.items()
    )
    measured_docs = with_struct_fields(
        docs, compute_measurements(text_or_empty(), tuple(blocked_words))
    )
    return measured_docs.withColumn(
        "failed_bits", sum(bit.cast("bigint") for bit in bits)
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add a ``kept`` flag for each document, and the ``policy_version`` that was applied."""
    is_kept = policy.keeps(F.col("failed_bits"))
    return ledger.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def ablate(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Report ``n_failed`` per ``rule``, and the documents and words regained by disabling it.

    ``fails_with`` is the bitmask of other rules failed by any document that fails this one. The
    ledger is pre-aggregated to one row per distinct bitmask. An empty ledger returns no rows.
    """
    failed_bits = F.col("failed_bits")
    rule_bit = F.col("bit")
    rule_to_bit = F.create_map(
        *(F.lit(item) for rule in RULES for item in (rule, rule_bitmask([rule])))
    )
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
    other_bits = failed_bits.bitwiseAND(F.bitwise_not(rule_bit))
    is_regained = policy.keeps(other_bits) & ~policy.keeps(failed_bits)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        ledger.groupBy("failed_bits")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.explode(rule_to_bit).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", is_regained).alias("documents_regained"),
            sum_if("words", is_regained).alias("words_regained"),
            F.bit_or(F.when(fails_rule, other_bits).otherwise(0)).alias("fails_with"),
        )
    )
