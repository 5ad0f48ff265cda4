import pytest
from pyspark.sql import functions as F

from tableferry.llm import documents as keyed
from tableferry.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    select_distinct_documents,
    exclude_documents,
)
from tableferry.storage import pin
from tests.helpers import assert_rows
from tests.llm.corpus import documents, edge_case_rows

ROWS = [(n, f"text {n}") for n in range(3000)] + edge_case_rows("a passage")
CONFLICTING_COLUMNS = dict.fromkeys(
    ["digest", "_digest", "_word", "_bits", "_stays", "_copy"], "mine"
)


def make_docs_with_conflicting_columns(spark):
    return documents(spark, ROWS).withColumns(
        {name: F.lit(v) for name, v in CONFLICTING_COLUMNS.items()}
    )


def materialize_keys(docs):
    return pin(select_keyed_texts(docs).select(*DOC_KEY).distinct())


@pytest.mark.parametrize("first_unwanted", [2000, 10_000])
def test_excludes_only_listed_documents(spark, either_join, first_unwanted):
    docs = make_docs_with_conflicting_columns(spark)
    remaining_df = exclude_documents(
        docs, materialize_keys(docs.filter(F.col("doc_id") >= first_unwanted))
    )
    assert remaining_df.columns == docs.columns
    expected = (row for row in ROWS if (row[0] or 0) < first_unwanted)
    assert_rows(
        remaining_df, [(*row, *CONFLICTING_COLUMNS.values()) for row in expected]
    )


def test_bloom_filter_has_few_false_positives(spark):
    docs = documents(spark, ROWS)
    _, candidates_df = keyed._split_by_bloom_filter(
        docs, materialize_keys(docs.filter("doc_id >= 2000"))
    )
    assert 0 < candidates_df.filter("doc_id < 2000").count() < 60


def test_select_distinct_documents_deduplicates_by_id_and_text(spark, either_join):
    docs = make_docs_with_conflicting_columns(spark)
    distinct_df = select_distinct_documents(
        docs, materialize_keys(docs.filter("doc_id >= 9004"))
    )
    assert_rows(
        distinct_df,
        {
            (*row, *CONFLICTING_COLUMNS.values())
            for row in ROWS
            if (row[0] or 0) >= 9004
        },
    )
