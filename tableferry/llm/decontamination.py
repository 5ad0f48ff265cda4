"""Detect and remove benchmark contamination in training data.

Hashes of the benchmark's normalised word n-grams are broadcast, and every document window is
probed map-side. Only candidate matches leave the scan task. They are then verified word for word,
so a hash collision never flags a document.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.planning import with_pushdown_barrier
from tableferry.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    join_findings,
    exclude_documents,
)
from tableferry.llm.expressions import (
    total_span_length,
    lower_ascii,
    spans_or_empty,
    span,
    remove_word_spans,
)
from tableferry.operators.joins import lookup
from tableferry.storage import MaterializedFrame, ScratchSpace

# All non-alphanumeric ASCII characters, for use inside a regex character class.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


class Decontaminator:
    """Finds and removes passages of a ``benchmark`` (``item_id``, ``text``) in documents.

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. A
    window is ``window_words`` consecutive words of an item; a shorter item forms a single window,
    and an item without words has none. A document word is a hit if it lies inside a match of a
    window. A document is contaminated if it has at least one hit and at least ``min_percent``
    percent of its words are hits.

    The hash set is broadcast up to ``max_broadcast_hashes`` entries, about 32 bytes each. Larger
    benchmarks fall back to a shuffle join over all windows, with the same result.

    Items that share an id count as one. An item with a null id produces hits but is omitted from
    ``item_ids``. Null text has no words and stays null. See the package docstring for other edge
    cases.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = 13,
        min_percent: int = 5,
        max_broadcast_hashes: int = 8_000_000,
    ):
        if window_words < 1:
            raise ValueError("window_words must be at least 1")
        self._benchmark = benchmark
        self._window_words = window_words
        self._min_percent = min_percent
        self._max_broadcast_hashes = max_broadcast_hashes

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``hit_spans`` in words, ``item_ids`` and ``contaminated``."""
        findings = self._findings(docs)
        empty_item_ids = F.array().cast(findings.frame.schema["item_ids"].dataType)
        n_words = F.regexp_count(text_or_empty(), F.lit(f"[^{_SEPARATORS}]+")).cast(
            "bigint"
        )
        return join_findings(
            docs.withColumn("n_words", n_words),
            findings,
            lambda finding: {
                "n_hit": total_span_length(spans_or_empty(finding["spans"])),
                "hit_spans": spans_or_empty(finding["spans"]),
                "item_ids": F.coalesce(finding["item_ids"], empty_item_ids),
                "contaminated": F.coalesce(finding["contaminated"], F.lit(False)),
            },
        )

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents, leaving the rest unchanged."""
        return exclude_documents(
            docs, self._findings(docs).part(F.col("contaminated"), *DOC_KEY)
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words from ``text``, keeping all documents."""
        return join_findings(
            docs,
            self._findings(docs),
            lambda finding: {
                "text": remove_word_spans(
                    F.col("text"), spans_or_empty(finding["spans"]), _SEPARATORS
                )
            },
        )

    def _findings(self, docs: DataFrame) -> MaterializedFrame:
        with ScratchSpace(docs.sparkSession) as scratch:
            ngrams = scratch.pin(self._ngrams(), lengths=F.collect_set("length"))
            candidates = scratch.pin(self._suspects(docs, ngrams)).frame
            hits = lookup(candidates, ngrams, ["length", "ngram"])
            meets_threshold = 100 * total_span_length(
                F.col("spans")
            ) >= self._min_percent * F.col("n_words")
            return scratch.result(
                _aggregate_hits_by_document(hits).withColumn(
                    "contaminated", meets_threshold
                )
            )

    def _ngrams(self) -> DataFrame:
        """Return each distinct benchmark n-gram with the ids of the items that contain it."""
        items = (
            self._benchmark.select(
                "item_id", with_pushdown_barrier(words=_split_words(text_or_empty()))
            )
            .withColumn("length", F.least(F.size("words"), F.lit(self._window_words)))
            .filter(F.col("length") > 0)
        )
        return (
            _explode_windows(items)
            .groupBy("length", "hash", _ngram())
            .agg(F.collect_set("item_id").alias("item_ids"))
        )

    def _suspects(self, docs: DataFrame, ngrams: MaterializedFrame) -> DataFrame:
        """Return the candidate document windows that may match a benchmark n-gram."""
        lengths = F.lit(sorted(ngrams.metrics["lengths"])).cast("array<int>")
        windows = _explode_windows(
            select_keyed_texts(docs)
            .select(*DOC_KEY, with_pushdown_barrier(words=_split_words(F.col("text"))))
            .withColumn("length", F.explode(lengths))
        )
        if ngrams.rows <= self._max_broadcast_hashes:
            windows = windows.join(
                F.broadcast(ngrams.frame.select("hash")), "hash", "semi"
            )
        n_words = F.size("words").cast("bigint").alias("n_words")
        return windows.select(*DOC_KEY, n_words, "start", "length", _ngram())


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Emit one row per ``length`` consecutive ``words``. Codegen shares the array across rows."""
    last_start = F.size("words") - F.col("length")
    return (
        texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("hash", F.xxhash64(_slice_window("hashes")))
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("start") + 1, F.col("length"))


def _ngram() -> Column:
    return F.array_join(_slice_window("words"), " ").alias("ngram")


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    """Merge each document's hits into maximal ``spans`` and collect the matching ``item_ids``."""
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "length")
    stop = F.col("start") + F.col("length")
    prev_max_stop = F.max(stop).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    return (
        hits.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*DOC_KEY, "n_words", "run")
        .agg(span(F.min("start"), F.max(stop)).alias("span"), item_ids)
        .groupBy(*DOC_KEY, "n_words")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"), item_ids)
    )
