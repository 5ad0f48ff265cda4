"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Edge cases follow the conventions of the
``tableferry.llm`` operators, and empty input produces empty output.

Stages that use Python workers lower the session's Arrow batch size. The setting is not restored
when they return, because their results are evaluated lazily at write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.byte_bpe import tokenize
from tableferry.llm.decontamination import Decontaminator
from tableferry.llm.documents import transform_preserving_columns
from tableferry.llm.expressions import WHITE_SPACE
from tableferry.llm.jaccard_join import JaccardJoin
from tableferry.llm.language_id import LanguageProfiles
from tableferry.llm.line_dedup import remove_boilerplate_lines
from tableferry.llm.queries import load_multilingual_codec
from tableferry.llm.tally import BLOCK_BYTES
from tableferry.queries.inputs import read_table
from tableferry.storage import ScratchSpace

# Slightly below the block size, so a batch still fits in one block when its last row hits the limit.
_ARROW_BATCH_BYTES = BLOCK_BYTES * 15 // 16
# The tokenizer shares executor memory with idle Python workers from earlier stages.
_TOKENIZER_CACHE_SIZE = 85_000


def _use_small_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size: tasks hold several off-heap copies, and idle workers retain them."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score above the chance baseline for a labelled language.

    Documents with null text or no letters are dropped, as are all documents if none is labelled.
    A null ``lang`` is filled with the predicted language.
    """
    _use_small_arrow_batches(spark)
    profiles = LanguageProfiles.train(docs)
    return transform_preserving_columns(
        docs,
        lambda df: profiles.identify(df)
        .filter(F.col("score") > profiles.chance_score)
        .withColumn("lang", F.coalesce("lang", "lang_pred")),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document that contains them.

    Documents that lose all their words are dropped. Those that had no words or null text to begin
    with are unchanged. ``n_chars`` is recomputed when the text changes.
    """
    is_modified = F.col("n_lines_removed") > 0
    return transform_preserving_columns(
        docs,
        lambda df: remove_boilerplate_lines(df, keep_first=True)
        .filter(~is_modified | F.col("text").rlike(f"[^{WHITE_SPACE}]"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Duplicate rows are reduced to one. Documents without words never match and are kept.
    """
    _use_small_arrow_batches(spark)
    return JaccardJoin().keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    All other rows are unchanged, including duplicates and documents without words.
    """
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).remove_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``. Null or empty text yields no tokens.

    The ids are decoded immediately, and ``round_trip_ok`` records whether that reproduces the text.
    """
    _use_small_arrow_batches(spark)
    round_trip_ok = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    encoded_df = tokenize(
        docs,
        load_multilingual_codec(memo_entries=_TOKENIZER_CACHE_SIZE),
        round_trip=True,
    )
    return encoded_df.withColumn("round_trip_ok", round_trip_ok).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    stale_tables = []
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            stage_output = scratch.pin(stage(spark, docs, sf_dir))
            scratch.discard(*stale_tables)
            docs, stale_tables = stage_output.frame, [stage_output]
        return scratch.result(final_stage(spark, docs, sf_dir)).frame
