"""Joins that adapt to table size and data skew."""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tableferry.functions.names import named
from tableferry.functions.planning import collection_literal
from tableferry.session import shuffle_partitions
from tableferry.storage import MaterializedFrame, pin

# Keys are counted by hash bucket. A bucket is hot if it exceeds one share of the rows, where a
# share is total rows / (shuffle partitions * _SHARES_PER_PARTITION).
_SHARES_PER_PARTITION = 4
_BUCKETS_PER_SHARE = 8
_SALT = "_join_salt"
_SECOND_SALT = "_second_join_salt"


def lookup(
    df: DataFrame,
    lookup_table: DataFrame | MaterializedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_table`` with few rows per key.

    The lookup table is materialized first to measure its size. If it fits the session's broadcast
    threshold, it is broadcast and ``df`` is not shuffled. Otherwise both sides are shuffled, and
    each hot key is salted across a number of tasks proportional to its row count.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. With ``null_safe``, null keys match.
    """
    spark = df.sparkSession
    join_keys = [on] if isinstance(on, str) else list(on)
    materialized = (
        lookup_table
        if isinstance(lookup_table, MaterializedFrame)
        else pin(lookup_table)
    )
    if fits_broadcast(materialized):
        return _join(df, F.broadcast(materialized.frame), join_keys, how, null_safe)
    # A shuffle hash join avoids sorting the large side, but a lookup partition must fit in memory.
    partition_fits = materialized.size_bytes <= broadcast_threshold(
        spark
    ) * shuffle_partitions(spark)
    df, replicated_df = _salt_hot_keys(df, materialized.frame, join_keys, _SALT)
    strategy = "shuffle_hash" if partition_fits else "merge"
    return _join(df, replicated_df.hint(strategy), join_keys, how, null_safe)


def join_many_to_many(
    left_df: DataFrame, right: MaterializedFrame, *join_keys: str
) -> DataFrame:
    """Perform an inner ``lookup`` where both sides may have hot keys."""
    if fits_broadcast(right):
        return lookup(left_df, right, join_keys)
    right_df, left_df = _salt_hot_keys(right.frame, left_df, join_keys, _SECOND_SALT)
    left_df, right_df = _salt_hot_keys(left_df, right_df, join_keys, _SALT)
    return _join(left_df, right_df.hint("merge"), join_keys, "inner", null_safe=False)


def fits_broadcast(table: MaterializedFrame) -> bool:
    return table.size_bytes <= broadcast_threshold(table.frame.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt any hot buckets in ``df`` and replicate the matching lookup rows for each salt value.

    Only per-bucket counts are shuffled and collected, regardless of key cardinality. Replication
    grows a lookup table with few rows per key by at most 25%.
    """
    num_shares = shuffle_partitions(df.sparkSession) * _SHARES_PER_PARTITION
    num_buckets = num_shares * _BUCKETS_PER_SHARE
    # Equal numbers of different types hash differently, so cast both sides to the key types of df.
    typed_keys = (named(key).try_cast(df.schema[key].dataType) for key in join_keys)
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(num_buckets)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_share = max(sum(bucket_counts.values()) / num_shares, 1)
    salts_per_bucket = [
        math.ceil(bucket_counts.get(bucket_id, 1) / rows_per_share)
        for bucket_id in range(num_buckets)
    ]
    if max(salts_per_bucket) == 1:
        return df, lookup_df
    num_salts = F.get(collection_literal(salts_per_bucket, "array<int>"), bucket)
    return (
        df.withColumn(salt_col, F.pmod(_salt_hash(df.schema), num_salts)),
        lookup_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _salt_hash(schema: StructType) -> Column:
    """Hash a row's values with its partition ID, so that even duplicate rows are distributed.

    The hash is independent of row order within the partition, so it is stable across task retries.
    """
    hashed_types = (NumericType, StringType)
    values = (
        named(field.name)
        for field in schema
        if isinstance(field.dataType, hashed_types)
    )
    return F.hash(F.spark_partition_id(), *values)


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    salt_cols = [
        salt_col for salt_col in (_SALT, _SECOND_SALT) if salt_col in left_df.columns
    ]
    key_aliases = {
        key: f"_join_key_{index}" for index, key in enumerate([*join_keys, *salt_cols])
    }
    equals = F.equal_null if null_safe else operator.eq
    conditions = [
        equals(named(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values(), *salt_cols
    )
