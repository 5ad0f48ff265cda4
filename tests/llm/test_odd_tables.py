"""Check that every operator handles empty tables, null values and column name collisions."""

import pytest
from pyspark.sql import functions as F

from tableferry.llm.byte_bpe import BytePairCodec, tokenize
from tableferry.llm.decontamination import Decontaminator
from tableferry.llm.html_extraction import extract_main_text
from tableferry.llm.jaccard_join import JaccardJoin
from tableferry.llm.language_id import LanguageProfiles
from tableferry.llm.line_dedup import remove_boilerplate_lines
from tableferry.llm.quality_rules import apply_policy, build_ledger
from tableferry.llm.substring_dedup import remove_repeated_passages
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tableferry.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.corpus import random_text

SCHEMA = "doc_id int, text string, lang string, source string, url string, html string"
TEXT = random_text("text", 21)
ROWS = [(n, TEXT, "en", f"site{n}", "http://a.net/", f"<p>{TEXT}") for n in (1, 2, 2)]
# Column names that the operators use internally, plus some that need quoting.
INTERNAL_COLUMN_NAMES = (
    "id digest _id _digest _found _result _host _template _asked _answers _winner _copy site line "
    "words start length hash size node leader first key block range count pos col a.b `"
).split()


def benchmark(docs_df):
    return frame(docs_df.sparkSession, "item_id bigint, text string", [(1, TEXT)])


def rules(docs_df):
    return frame(docs_df.sparkSession, RULES_SCHEMA, [("block", "net", "/")])


OPERATORS = {
    "lines": lambda df: remove_boilerplate_lines(df, min_sites=2),
    "substrings": remove_repeated_passages,
    "decontamination": lambda df: Decontaminator(benchmark(df)).mark(df),
    "jaccard": JaccardJoin().group,
    "tokens": lambda df: tokenize(
        df, BytePairCodec({bytes([n]): n for n in range(256)})
    ),
    "html": extract_main_text,
    "languages": lambda df: LanguageProfiles.train(df).identify(df),
    "quality": lambda df: apply_policy(build_ledger(df)),
    "suffixes": remove_repeated_bytes,
    "urls": lambda df: apply_url_rules(df, rules(df)),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_empty_tables_null_rows_and_column_collisions(spark, operator):
    docs_df = frame(spark, SCHEMA, [*ROWS, (None,) * 6]).coalesce(1)
    baseline_df = operator(docs_df)
    empty_df = operator(frame(spark, SCHEMA, []))
    assert empty_df.dtypes == baseline_df.dtypes and not collect_rows(empty_df)

    output_cols = [name for name in baseline_df.columns if name not in docs_df.columns]
    colliding_cols = [*INTERNAL_COLUMN_NAMES, *map(str.upper, output_cols)]
    result = operator(
        docs_df.select("*", *(F.lit("mine").alias(name) for name in colliding_cols))
    )
    n_cols = len(docs_df.columns)
    extra_values = ("mine",) * len(INTERNAL_COLUMN_NAMES)
    assert result.columns == [*docs_df.columns, *INTERNAL_COLUMN_NAMES, *output_cols]
    expected = [
        (*row[:n_cols], *extra_values, *row[n_cols:])
        for row in collect_rows(baseline_df)
    ]
    assert len(expected) == len(ROWS) + 1
    assert_rows(result, expected)
