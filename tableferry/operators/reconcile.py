"""Reconcile a target with its source by count, row, key, key range and control totals.

The sides are compared by aggregation rather than a row-level join, so heavily duplicated rows and
null keys each collapse into one group instead of causing skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.functions.digests import DIGEST_COLUMNS, group_digest, row_digest
from tableferry.functions.names import named

_IN_SOURCE = "_in_source"
_MONEY_TOTAL_TYPE = "decimal(38,2)"
_MIN_KEY = -(2**63)


def compare_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row with ``source_rows``, ``target_rows`` and a ``matches`` flag."""
    return (
        _union_source_and_target(source_df.select(), target_df.select())
        .agg(*_side_counts("source_rows", "target_rows"))
        .withColumn("matches", F.col("source_rows") == F.col("target_rows"))
    )


def compare_contents(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Like ``compare_counts``, but ``matches`` requires identical rows, including duplicates.

    Each task sums its row digests, so only the partial sums are shuffled.
    """
    return (
        _union_source_and_target(source_df, target_df)
        .select(_IN_SOURCE, *row_digest(source_df.schema))
        .agg(
            *_side_counts("source_rows", "target_rows"),
            _digests_match().alias("matches"),
        )
    )


def row_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each distinct row with ``source_count`` and ``target_count``. Nulls compare equal."""
    return (
        _union_source_and_target(source_df, target_df)
        .groupBy(*map(named, source_df.columns))
        .agg(*_side_counts("source_count", "target_count"))
    )


def diff_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between source and target."""
    return row_counts(source_df, target_df).filter(
        F.col("source_count") != F.col("target_count")
    )


def count_altered_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row with ``source_rows``, ``target_rows`` and ``altered_rows``.

    ``altered_rows`` counts source rows with no identical target row. Only digests are shuffled, so
    the cost is independent of row width.
    """
    altered_count = F.when(F.col("target_rows") == 0, F.col("source_rows"))
    counts_df = (
        _union_source_and_target(source_df, target_df)
        .select(_IN_SOURCE, *row_digest(source_df.schema))
        .groupBy(*DIGEST_COLUMNS)
        .agg(*_side_counts("source_rows", "target_rows"))
        .select("source_rows", "target_rows", altered_count.alias("altered_rows"))
    )
    return counts_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
    )


def diff_by_key(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return keys that are ``missing``, ``extra``, ``duplicated`` or ``changed`` in the target.

    The key must be unique and non-null in the source. ``changed_columns`` lists the columns in
    which any of the key's target rows differs from its source row.
    """

    def get_name_if_changed(name: str) -> Column:
        value = named(name)
        is_partially_null = F.count(value).between(1, F.count("*") - 1)
        return F.when(is_partially_null | (F.min(value) != F.max(value)), name)

    changed_names = F.concat_ws(
        ",", *(get_name_if_changed(name) for name in source_df.columns if name != key)
    )
    source_rows = F.col("source_rows")
    target_rows = F.col("target_rows")
    status = (
        F.when(target_rows == 0, "missing")
        .when(source_rows == 0, "extra")
        .when(target_rows > 1, "duplicated")
        .when(F.col("changed") != "", "changed")
    )
    changed_columns = F.when(
        (source_rows > 0) & (F.col("changed") != ""), F.col("changed")
    )
    return (
        _union_source_and_target(source_df, target_df)
        .groupBy(named(key))
        .agg(
            *_side_counts("source_rows", "target_rows"), changed_names.alias("changed")
        )
        .select(
            named(key),
            status.alias("status"),
            target_rows,
            changed_columns.alias("changed_columns"),
        )
        .filter(F.isnotnull("status"))
    )


def plan_repairs(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return each mismatched key with its ``action``: ``inserted``, ``replaced`` or ``deleted``.

    Unlike ``diff_by_key``, this omits the changed columns, so it shuffles only keys and digests.
    """
    # The digests of two identical rows XOR to zero.
    digests_differ = F.greatest(
        *(F.bit_xor(digest_col) != 0 for digest_col in DIGEST_COLUMNS)
    )
    action = (
        F.when(F.col("target_rows") == 0, "inserted")
        .when(F.col("source_rows") == 0, "deleted")
        .when((F.col("target_rows") > 1) | F.col("differs"), "replaced")
    )
    return (
        _union_source_and_target(source_df, target_df)
        .select(named(key), _IN_SOURCE, *row_digest(source_df.schema))
        .groupBy(named(key))
        .agg(
            *_side_counts("source_rows", "target_rows"), digests_differ.alias("differs")
        )
        .select(named(key), action.alias("action"))
        .filter(F.isnotnull("action"))
    )


def summarize_key_ranges(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    range_width: int,
    total_of: str,
) -> DataFrame:
    """Return each side's row count and monetary total per key range, and whether all rows match.

    Rows are compared by digest, so only a few sums per range are shuffled, not the full tables.
    """
    offset = F.pmod(named(key), F.lit(range_width))
    range_start = F.coalesce(
        F.try_subtract(named(key), offset), F.when(offset >= 0, _MIN_KEY)
    )
    combined_df = _union_source_and_target(source_df, target_df).select(
        range_start.alias("range_start"),
        _IN_SOURCE,
        named(total_of).alias("money"),
        *row_digest(source_df.schema),
    )
    side_filters = {"source": F.col(_IN_SOURCE), "target": ~F.col(_IN_SOURCE)}
    totals = (
        _money_total(F.when(condition, F.col("money"))).alias(f"{side}_{total_of}")
        for side, condition in side_filters.items()
    )
    return combined_df.groupBy("range_start").agg(
        *_side_counts("source_rows", "target_rows"),
        *totals,
        _digests_match().alias("matches"),
    )


def compute_control_totals(
    raw_df: DataFrame, account: str, amount: str, paid: str, precision: int = 12
) -> DataFrame:
    """Compute monetary totals per account and the loss from loading ``paid`` as an integer ID."""
    return (
        raw_df.groupBy(casts.to_integer(named(account)).alias(account))
        .agg(
            F.count("*").alias("postings"),
            _money_total(casts.to_decimal(named(amount), precision, 2)).alias(
                "amount_total"
            ),
            _money_total(casts.to_decimal(named(paid), precision, 2)).alias(
                "paid_declared"
            ),
            _money_total(casts.to_integer(named(paid)).cast("decimal(21,2)")).alias(
                "paid_loaded"
            ),
        )
        .withColumn(
            "paid_lost",
            (F.col("paid_declared") - F.col("paid_loaded")).cast(_MONEY_TOTAL_TYPE),
        )
    )


def get_latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Deduplicate to the latest row per non-null key, counting dropped rows in ``removed``.

    Keeps the highest version. Ties go to the greatest row, so input order does not matter.
    """
    latest = F.max(
        F.struct(named(version_col), F.struct(*map(named, df.columns)).alias("_row"))
    )
    return (
        df.filter(F.isnotnull(named(key)))
        .groupBy(named(key).alias("_key"))
        .agg(latest["_row"].alias("_row"), (F.count("*") - 1).alias("removed"))
        .select("_row.*", "removed")
    )


def _union_source_and_target(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    tagged_target_df = target_df.withColumn(_IN_SOURCE, F.lit(False))
    return source_df.withColumn(_IN_SOURCE, F.lit(True)).unionByName(tagged_target_df)


def _side_counts(source_alias: str, target_alias: str) -> tuple[Column, Column]:
    in_source = F.col(_IN_SOURCE)
    return F.count_if(in_source).alias(source_alias), F.count_if(~in_source).alias(
        target_alias
    )


def _digests_match() -> Column:
    return F.equal_null(
        group_digest(F.col(_IN_SOURCE)), group_digest(~F.col(_IN_SOURCE))
    )


def _money_total(amount: Column) -> Column:
    return F.zeroifnull(F.sum(amount)).cast(_MONEY_TOTAL_TYPE)
