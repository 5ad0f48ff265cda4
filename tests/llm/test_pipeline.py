import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tableferry.llm.byte_bpe import detokenize
from tableferry.llm.queries import load_multilingual_codec
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.corpus import replace_random_words, random_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = random_text("question", 20)


def make_document_row(doc_id, text, lang="xx"):
    return doc_id, text, lang, f"site{doc_id}", None if text is None else len(text)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = frame(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    footer = random_text("footer", 6)
    rows = [make_document_row(n, f"{random_text(n, 80)}\n{footer}") for n in range(10)]
    rows += [
        make_document_row(20, random_text(20, 80), lang=None),
        make_document_row(21, None),
        make_document_row(22, "12345 !!!"),
        make_document_row(23, footer),
        make_document_row(24, replace_random_words(random_text(3, 80), 24, 1)),
        make_document_row(25, f"{random_text(25, 80)} {QUESTION}"),
    ]
    frame(spark, SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    decoded_df = detokenize(
        run(spark, data_dir).filter("round_trip_ok"), load_multilingual_codec()
    )
    assert_rows(
        decoded_df.select(
            "doc_id", F.col("decoded").cast("string"), "lang", "source", "n_chars"
        ),
        [
            rows[0],
            *(make_document_row(n, random_text(n, 80)) for n in [*range(1, 10), 20]),
        ],
    )


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [
        make_document_row(1, random_text(1, 50_000)),
        *[make_document_row(2, random_text(2, 30))] * 2,
    ]
    rows += [make_document_row(3, ""), (None,) * 5]
    colliding_cols = [
        "score",
        "lang_pred",
        "n_lines_removed",
        "contaminated",
        "_id",
        "_further_5",
    ]
    docs_df = frame(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(colliding_cols, F.lit("mine"))
    )
    expected_ids = {"language_id": [1, 2, 2], "jaccard_join": [1, 2, 3, None]}.get(
        name, [1, 2, 2, 3, None]
    )

    result = stage(spark, docs_df, data_dir)
    empty_df = stage(spark, docs_df.limit(0), data_dir)
    assert_rows(
        result.select("doc_id", *colliding_cols),
        [(n, *["mine"] * len(colliding_cols)) for n in expected_ids],
    )
    assert empty_df.dtypes == result.dtypes and not collect_rows(empty_df)
    assert name == STAGES[-1][0] or result.dtypes == docs_df.dtypes
