"""Apply URL allowlist and blocklist rules to pages without a join.

Each rule is encoded as a key of verdict, host and path prefix. Each URL yields a few candidate
keys, and a Bloom filter cascade built over all keys in the corpus gives an exact membership test.
Pages are therefore evaluated without a shuffle, regardless of the number of rules or host skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.planning import with_pushdown_barrier, collection_literal
from tableferry.llm.bloom_cascade import BloomCascade
from tableferry.llm.documents import unique_column_name
from tableferry.llm.expressions import let, lower_ascii, url_host, url_path
from tableferry.storage import ScratchSpace

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

# A key starts with its verdict. Both have five letters, so the longest key is the longest rule.
_VERDICT_PATTERN = f"^({ALLOW}|{BLOCK})"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule``, and the ``verdict``.

    ``rules`` have a ``verdict`` (``allow`` or ``block``), a ``host`` and a ``path`` that is empty
    or starts with a slash. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match takes precedence; ties prefer ``block``, then the rule that
    sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Rules
    without a host are ignored, a null path is treated as empty, and an invalid verdict or path
    raises ``ValueError``. ``pages`` is read more than once and must be deterministic. See the
    package docstring for other edge cases.
    """
    parsed_df = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        is_valid = F.col("verdict").isin(ALLOW, BLOCK) & F.col("path").rlike(r"^(/|\z)")
        normalized_rules = scratch.pin(
            _normalize_rules(rules),
            malformed=F.count_if(~F.equal_null(is_valid, F.lit(True))),
            labels=F.collect_set(F.size(F.split("host", r"\."))),
            path_lengths=F.collect_set(F.length("path")),
        )
        if normalized_rules.metrics["malformed"] or default not in (ALLOW, BLOCK):
            raise ValueError(
                "a verdict is allow or block, and a path is empty or starts with /"
            )
        keys = _build_join_keys(
            sorted(normalized_rules.metrics["labels"]),
            sorted(normalized_rules.metrics["path_lengths"]),
        )
        cascade = BloomCascade.build(
            normalized_rules.frame.select(
                F.concat("verdict", "host", "path").alias("key")
            ),
            parsed_df.select(F.explode(keys).alias("key")),
        )

    keys_col, matches_col, best_match_col = (
        unique_column_name(pages, name) for name in ("asked", "answers", "winner")
    )
    matching_keys = F.zip_with(
        keys_col,
        matches_col,
        lambda key, is_match: F.when(
            is_match, F.struct(F.length(key), key.alias("key"))
        ),
    )
    verdict = F.regexp_substr(best_match_col, F.lit(_VERDICT_PATTERN))
    return (
        parsed_df.select("*", with_pushdown_barrier(**{keys_col: keys}))
        .withColumn(matches_col, cascade.contains(F.col(keys_col)))
        .withColumn(best_match_col, F.array_max(matching_keys)["key"])
        .withColumn("rule", F.regexp_replace(best_match_col, _VERDICT_PATTERN, ""))
        .withColumn("verdict", F.coalesce(verdict, F.lit(default)))
        .drop(keys_col, matches_col, best_match_col)
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return rules.select("verdict", host.alias("host"), path.alias("path")).filter(
        "host != ''"
    )


def _build_join_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a key for each verdict, host suffix and path prefix, at the lengths the rules use."""
    host, path = F.col("host"), F.col("path")
    host_suffixes = F.transform(
        collection_literal(label_counts, "array<int>"),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    path_prefixes = F.transform(
        collection_literal(path_lengths, "array<int>"),
        lambda length: F.left(path, length),
    )
    keys = _cross_concat(F.lit([ALLOW, BLOCK]), F.array_distinct(host_suffixes))
    return _cross_concat(keys, F.array_distinct(path_prefixes))


def _cross_concat(prefixes: Column, suffixes: Column) -> Column:
    def concat_pairs(bound_suffixes: Column) -> Column:
        return F.transform(
            prefixes,
            lambda prefix: F.transform(
                bound_suffixes, lambda suffix: F.concat(prefix, suffix)
            ),
        )

    return F.flatten(let(suffixes, concat_pairs))
