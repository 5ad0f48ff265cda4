"""Predefined jobs that each run one operator over a whole table, with production parameters.

Each takes a SparkSession and a directory with the ``documents``, ``pages`` and ``benchmark``
Parquet tables. Large outputs are returned as hashes, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.byte_bpe import DEFAULT_CACHE_SIZE, BytePairCodec, tokenize
from tableferry.llm.decontamination import Decontaminator
from tableferry.llm.documents import text_or_empty
from tableferry.llm.expressions import WHITE_SPACE
from tableferry.llm.html_extraction import extract_main_text
from tableferry.llm.jaccard_join import JaccardJoin
from tableferry.llm.language_id import LanguageProfiles
from tableferry.llm.line_dedup import remove_boilerplate_lines
from tableferry.llm.quality_rules import BASE_POLICY, apply_policy, build_ledger
from tableferry.llm.substring_dedup import remove_repeated_passages
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tableferry.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from tableferry.queries.inputs import read_table, read_tables
from tableferry.session import create_small_df
from tableferry.storage import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# URL rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def load_multilingual_codec(
    tokenizer_dir: str | None = None, memo_entries: int = DEFAULT_CACHE_SIZE
) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_rank_file(
        Path(tokenizer_dir, VOCABULARY_FILE), memo_entries=memo_entries
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and hash the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched item ids."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return (
        Decontaminator(benchmark)
        .mark(docs)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("bigint").alias("n_items"),
            F.sha2(item_ids_csv, 256).alias("items_sha256"),
            "contaminated",
        )
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    grouped = JaccardJoin().group(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def tokenize_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text with the multilingual vocabulary, and hash both outputs."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize(docs, load_multilingual_codec(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on a 75% split, and predict the language of every document."""
    is_held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    profiles = LanguageProfiles.train(docs.filter(~F.col("held_out")))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a ledger of every document's failed rules, and apply the prose policy to it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_policy(materialize(build_ledger(docs).drop("text"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(F.col("failed_bits"))).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def dedup_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes found in an earlier document, and hash the remainder."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked according to the longest matching URL rule."""
    rules = create_small_df(spark, URL_RULES, RULES_SCHEMA)
    classified_pages = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")
