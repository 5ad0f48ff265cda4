"""Helpers for deriving document join keys and joining operator findings back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.operators.joins import fits_broadcast, lookup
from tableferry.storage import MaterializedFrame

# Composite join key. It is never null and distinguishes different texts that share a ``doc_id``.
DOC_KEY = ("id", "digest")
DOC_KEY_SCHEMA = "id bigint, digest bigint"
# Sentinel ``id`` for rows with a null ``doc_id``.
MAX_DOC_ID = 2**63 - 1

_STANDARD_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# The Bloom filter of keys is broadcast as at most 2 ** 20 64-bit words, one per row. It rules out
# 99% of non-matching documents at 4 keys per word, and still five in six at 16.
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 2**20
_MAX_FILTER_KEYS = 16 * _MAX_FILTER_WORDS


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's ``DOC_KEY`` and ``text``, plus any extra columns."""
    key_cols = (column.alias(name) for name, column in zip(DOC_KEY, _key_columns()))
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    struct_col = unique_column_name(df, "result")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_findings(
    docs: DataFrame,
    findings: MaterializedFrame,
    build_cols: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to the documents and add the columns derived by ``build_cols``.

    ``findings`` must have at most one row per ``DOC_KEY``. ``build_cols`` receives that row as a
    struct, which is null for unmatched documents. Texts are shuffled only if the findings are too
    large to broadcast.
    """
    (df, key), finding_col = _with_key(docs), unique_column_name(docs, "found")
    lookup_df = (
        _with_join_hint(findings)
        .select(*DOC_KEY, F.struct("*"))
        .toDF(*key, finding_col)
    )
    return (
        df.join(lookup_df, key, "left")
        .withColumns(build_cols(F.col(finding_col)))
        .drop(*key, finding_col)
    )


def exclude_documents(docs: DataFrame, excluded: MaterializedFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``excluded``.

    If there are too many keys to broadcast, a Bloom filter rules out a match for most documents
    map-side, and only the remaining candidates are shuffled for an exact check. All texts are
    shuffled only if the keys also exceed the maximum filter capacity.
    """
    if fits_broadcast(excluded) or excluded.rows > _MAX_FILTER_KEYS:
        df, key = _with_key(docs)
        return df.join(
            _with_join_hint(excluded).select(*DOC_KEY).toDF(*key), key, "anti"
        ).drop(*key)
    unmatched, candidates = _split_by_bloom_filter(docs, excluded)
    # Use an outer join, because Spark would push an anti join below the Bloom filter.
    keep_col = unique_column_name(docs, "stays")
    checked = join_findings(
        candidates, excluded, lambda finding: {keep_col: finding.isNull()}
    )
    return unmatched.union(checked.filter(keep_col).drop(keep_col))


def select_distinct_documents(
    docs: DataFrame, included: MaterializedFrame
) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is in ``included``, deduplicated by that key."""
    (df, key), row_num_col = _with_key(docs), unique_column_name(docs, "copy")
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    df = lookup(df, included.renamed(**dict(zip(DOC_KEY, key))), key, "semi")
    return (
        df.withColumn(row_num_col, row_num)
        .filter(F.col(row_num_col) == 1)
        .drop(*key, row_num_col)
    )


def transform_preserving_columns(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` with non-standard columns aliased, returning exactly the original columns."""
    names = [
        name if name.lower() in _STANDARD_COLUMNS else f"_further_{idx}"
        for idx, name in enumerate(docs.columns)
    ]
    return func(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def _split_by_bloom_filter(
    docs: DataFrame, members: MaterializedFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those definitely not in ``members`` and candidate matches."""
    n_words = min(members.rows // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)

    def word_index(digest_col: str) -> Column:
        return F.pmod(F.shiftright(digest_col, 18), F.lit(n_words))

    def bit_mask(digest_col: str) -> Column:
        bits = (
            f"shiftleft(1L, int(shiftright({digest_col}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return F.expr(" | ".join(bits))

    (df, key), word_col, bits_col = (
        _with_key(docs),
        unique_column_name(docs, "word"),
        unique_column_name(docs, "bits"),
    )
    bloom_df = members.frame.groupBy(word_index("digest")).agg(
        F.bit_or(bit_mask("digest"))
    )
    df = df.withColumn(word_col, word_index(key[1]))
    df = df.join(F.broadcast(bloom_df.toDF(word_col, bits_col)), word_col, "left")
    may_match = F.equal_null(
        F.col(bits_col).bitwiseAND(bit_mask(key[1])), bit_mask(key[1])
    )
    return df.filter(~may_match).drop(*key, word_col, bits_col), df.filter(
        may_match
    ).drop(*key, word_col, bits_col)


def _with_join_hint(table: MaterializedFrame) -> DataFrame:
    return table.frame.hint("broadcast" if fits_broadcast(table) else "merge")


def _with_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    names = [unique_column_name(docs, name) for name in DOC_KEY]
    return docs.withColumns(dict(zip(names, _key_columns()))), names


def _key_columns() -> tuple[Column, Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return F.coalesce(doc_id, F.lit(MAX_DOC_ID)), F.xxhash64(doc_id, text_or_empty())
