"""Shared column expressions for text, spans and URLs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
# Sorted, non-overlapping ranges of lines, words or bytes. Zero-based, with ``stop`` exclusive.
SPANS_TYPE = "array<struct<start:int,stop:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside a higher-order function."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def span(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["stop"] - x["start"])


def remove_element_spans(elements: Column, spans: Column) -> Column:
    """Remove the elements covered by ``spans`` from an array."""
    return F.flatten(_slices_outside_spans(elements, spans, F.size, F.slice))


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans`` from a binary value."""
    parts = _slices_outside_spans(data, spans, F.length, F.substring)
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words covered by ``spans``, along with their trailing ``separators``."""
    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    remaining = F.concat(prefix, F.array_join(remove_element_spans(words, spans), ""))
    return F.when(F.size(spans) > 0, remaining).otherwise(text)


def url_host(url: Column) -> Column:
    """Extract the lowercase host from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _slices_outside_spans(
    column: Column, spans: Column, size_fn: Callable, slice_fn: Callable
) -> Column:
    """Return the slices of ``column`` before, between and after the spans."""
    return let(
        column,
        lambda value: F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], size_fn(value)),
            lambda start, stop: slice_fn(value, start + 1, stop - start),
        ),
    )
