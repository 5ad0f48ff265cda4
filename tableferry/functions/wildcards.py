"""Wildcard name matching: ``%`` matches any sequence of characters and everything else is literal."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD = "%"
# An anchor's position in a name (whole, start, end or inside) and its length in characters.
ANCHOR_KIND = "struct<place:string,size:int>"

_ANCHOR_SIZES = [0, 1, 3, 6, 12]


def fold_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_wildcard(pattern: Column) -> Column:
    return pattern.contains(WILDCARD)


def matches_pattern(name: Column, pattern: Column) -> Column:
    """Return whether the pattern matches the entire name.

    Literal segments are matched from left to right. ``LIKE`` would compile a regex per row and
    risk catastrophic backtracking on patterns with many wildcards.
    """
    segments = F.split(pattern, WILDCARD)

    def consume_segment(remaining: Column, segment: Column) -> Column:
        position = F.position(segment, remaining)
        return F.when(position > 0, F.substr(remaining, position + F.length(segment)))

    remainder = F.aggregate(
        F.slice(segments, 1, F.array_size(segments) - 1), name, consume_segment
    )
    suffix_matches = F.coalesce(
        F.endswith(remainder, _literal_suffix(pattern)), F.lit(False)
    )
    is_match = F.startswith(name, _literal_prefix(pattern)) & suffix_matches
    return F.when(has_wildcard(pattern), is_match).otherwise(name == pattern)


def extract_pattern_anchor(pattern: Column) -> Column:
    """Return a substring that every matching name contains, as a struct of ``kind`` and ``text``.

    Using anchors as join keys finds all candidate matches without cross joining patterns and names.
    The longest literal segment is truncated to one of a few sizes to limit the number of kinds.
    """

    def keep_longest(longest: Column, segment: Column) -> Column:
        return F.when(F.length(segment) > F.length(longest), segment).otherwise(longest)

    def to_anchor(segment: Column) -> Column:
        candidate_sizes = F.filter(
            F.lit(_ANCHOR_SIZES), lambda size: size <= F.length(segment)
        )
        size = F.array_max(candidate_sizes)
        return (
            F.when(
                segment == _literal_prefix(pattern),
                _make_anchor("start", size, F.left(segment, size)),
            )
            .when(
                segment == _literal_suffix(pattern),
                _make_anchor("end", size, F.right(segment, size)),
            )
            .otherwise(_make_anchor("inside", size, F.left(segment, size)))
        )

    wildcard_anchor = F.aggregate(
        F.split(pattern, WILDCARD), F.lit(""), keep_longest, to_anchor
    )
    exact_anchor = _make_anchor("whole", F.lit(0), pattern)
    return F.when(has_wildcard(pattern), wildcard_anchor).otherwise(exact_anchor)


def extract_name_anchors(name: Column, kind: Column) -> Column:
    """Return a name's distinct anchor substrings of the given kind."""
    position, size = kind["place"], kind["size"]
    starts = F.sequence(F.lit(1), F.length(name) - size + 1)
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.substring(name, start, size))
    )
    return (
        F.when(position == "whole", F.array(name))
        .when(position == "start", F.array(F.left(name, size)))
        .when(position == "end", F.array(F.right(name, size)))
        .when(size <= F.length(name), ngrams)
    )


def _make_anchor(position: str, size: Column, text: Column) -> Column:
    kind = F.struct(F.lit(position), size).cast(ANCHOR_KIND)
    return F.struct(kind.alias("kind"), text.alias("text"))


def _literal_prefix(pattern: Column) -> Column:
    return F.substring_index(pattern, WILDCARD, 1)


def _literal_suffix(pattern: Column) -> Column:
    return F.substring_index(pattern, WILDCARD, -1)
