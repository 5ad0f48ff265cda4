"""Validate the built-in jobs on the sample tables against SQL, brute force or held-out labels."""

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import pytest

from tableferry.llm import queries, queries_sql
from tests.helpers import assert_rows, collect_rows
from tests.llm import (
    test_byte_bpe,
    test_quality_rules,
    test_substring_dedup,
    test_suffix_dedup,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sql(data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark", "labels"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield lambda statement: conn.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return sql("SELECT doc_id, text FROM documents")


def digest(data):
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["dedup_lines", "find_contamination", "group_near_duplicates", "filter_urls"],
)
def test_job_matches_reference_sql(spark, data_dir, sql, name):
    assert_rows(
        getattr(queries, name)(spark, data_dir), sql(getattr(queries_sql, name.upper()))
    )


def test_dedup_substrings(spark, data_dir, texts):
    assert_rows(
        queries.dedup_substrings(spark, data_dir).drop("longest_repeat"),
        [
            (
                doc_id,
                n_words,
                n_words - len(kept_words),
                digest(" ".join(kept_words).encode()),
            )
            for doc_id, n_words, kept_words in test_substring_dedup.brute_force(
                texts, 20
            )
        ],
    )


def test_dedup_bytes(spark, data_dir, texts):
    expected = test_suffix_dedup.brute_force(texts, 50)
    assert_rows(
        queries.dedup_bytes(spark, data_dir),
        [
            (*fields, len(spans), digest(kept_bytes))
            for *fields, spans, kept_bytes in expected
        ],
    )


def test_tokenize_and_decode(spark, data_dir, texts):
    encoding = test_byte_bpe.make_encoding(
        test_byte_bpe.load_ranks(queries.VOCABULARY_FILE)
    )
    encoded = ((doc_id, text, encoding.encode_ordinary(text)) for doc_id, text in texts)
    assert_rows(
        queries.tokenize_and_decode(spark, data_dir),
        [
            (
                doc_id,
                len(ids),
                digest(test_byte_bpe.pack_token_ids(ids)),
                digest(text.encode()),
            )
            for doc_id, text, ids in encoded
        ],
    )


def test_extract_articles(spark, data_dir, sql):
    expected = []
    for page_id, url, markup in sql("SELECT page_id, url, html FROM pages"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.extract_articles(spark, data_dir), expected)


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, sql):
    labels = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = collect_rows(queries.identify_languages(spark, data_dir))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, predicted, _ in rows if is_held_out
    }
    assert set(held_out) == {n for n in labels if crc32(str(n).encode()) % 4 == 2}
    assert sum(
        labels[n] == predicted for n, predicted in held_out.items()
    ) > 0.97 * len(held_out)
    assert len(rows) == len(labels) and all(0 <= score <= 1 for *_, score in rows)


def test_quality_predictions_match_labels(spark, data_dir, sql, texts):
    quality_df = queries.judge_quality(spark, data_dir)
    metrics = (
        (n, *list(test_quality_rules.brute_force(text).values())[:5])
        for n, text in texts
    )
    assert_rows(
        quality_df.select(quality_df.columns[:7]),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics],
    )
    labels = dict(sql("SELECT doc_id, quality = 1 AND toxic = 0 FROM labels"))
    predictions = collect_rows(
        quality_df.filter("NOT base_failed").select("doc_id", "kept")
    )
    matches = [
        is_kept == labels[doc_id] for doc_id, is_kept in predictions if doc_id in labels
    ]
    assert sum(matches) > 0.95 * len(matches)
    assert quality_df.filter("base_failed AND kept").isEmpty()
