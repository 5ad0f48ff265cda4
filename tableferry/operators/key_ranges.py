"""Split a table into key ranges of approximately equal size."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import quote_identifier, named
from tableferry.functions.planning import collection_literal
from tableferry.storage import literal_path

# Maximum rank error of a bound, as a fraction of the row count.
RANK_ERROR = 0.0002

_MAX_EXACT_DOUBLE = 2**53


def compute_split_points(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return ``num_ranges - 1`` upper bounds that split an integer key into balanced ranges.

    Every bound is an existing key, so the list is empty if there are no keys. Bounds come from a
    tree-aggregated quantile sketch, so the table is scanned once and not shuffled.
    """
    keys_df = df.select(named(key).alias("key"))
    bounds = _quantiles(keys_df, "key", num_ranges, RANK_ERROR)
    if all(abs(bound) < _MAX_EXACT_DOUBLE for bound in bounds):
        return [int(bound) for bound in bounds]
    return _resolve_large_keys(keys_df.dropna(), bounds)


def describe_splits(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return one row per split point: 1-based ``split_no``, ``upper_bound`` and ``total_rows``."""
    bounds = collection_literal(
        compute_split_points(df, key, num_ranges), "array<bigint>"
    )
    return (
        df.agg(F.count("*").alias("total_rows"))
        .select(F.posexplode(bounds).alias("split_no", "upper_bound"), "total_rows")
        .withColumn("split_no", F.col("split_no") + 1)
    )


def with_slice(
    df: DataFrame, order_by: str, output_col: str, num_slices: int
) -> DataFrame:
    """Add a slice number that is non-decreasing in ``order_by`` and splits the rows evenly.

    Each boundary is accurate to within 10% of a slice.
    """
    return _with_bucket(
        df, order_by, output_col, _quantiles(df, order_by, num_slices, 0.1 / num_slices)
    )


def build_range_predicates(quoted_key: str, bounds: Sequence[int]) -> list[str]:
    """Build disjoint SQL predicates that cover all rows; null keys go to the first range."""
    bounds = sorted({int(bound) for bound in bounds})
    if not bounds:
        return ["1 = 1"]
    return [
        f"{quoted_key} <= {bounds[0]} OR {quoted_key} IS NULL",
        *(
            f"{quoted_key} > {lower} AND {quoted_key} <= {upper}"
            for lower, upper in pairwise(bounds)
        ),
        f"{quoted_key} > {bounds[-1]}",
    ]


def scan_in_ranges(parquet_df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Re-read a plain Parquet scan as a union of independent range scans on an integer key.

    Bounds are chosen from the per-file maximum keys, and each range reads only overlapping files.
    If the files are in key order, each is read once. Collects one row per file to the driver.
    """
    key_expr = named(key)
    reader = parquet_df.sparkSession.read.schema(parquet_df.schema)
    agg_exprs = (
        F.min(key_expr),
        F.max(key_expr),
        F.count(key_expr),
        F.count_if(key_expr.isNull()),
    )
    file_stats_df = parquet_df.groupBy(F.input_file_name()).agg(*agg_exprs)
    files = file_stats_df.toDF("path", "first", "last", "keyed", "nulls").collect()
    sorted_files = sorted(
        (file for file in files if file.keyed), key=lambda file: file.last
    )
    ranks = list(accumulate(file.keyed for file in sorted_files))
    target_ranks = (ranks[-1] * i / num_ranges for i in range(1, num_ranges) if ranks)
    bounds = sorted(
        {sorted_files[bisect_left(ranks, rank)].last for rank in target_ranks}
    )

    scans = []
    predicates = build_range_predicates(quote_identifier(key), bounds)
    for predicate, (lower, upper) in zip(
        predicates, pairwise([-math.inf, *bounds, math.inf])
    ):
        paths = {
            file.path
            for file in sorted_files
            if file.last > lower and file.first <= upper
        }
        paths |= {file.path for file in files if file.nulls and not scans}
        scans.append(
            reader.parquet(*map(literal_path, sorted(paths))).filter(predicate)
        )
    return reduce(DataFrame.union, scans)


def _quantiles(
    df: DataFrame, column: str, num_buckets: int, rank_error: float
) -> list[float]:
    if num_buckets < 2:
        return []
    return df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], rank_error
    )


def _with_bucket(
    df: DataFrame, input_col: str, output_col: str, bounds: Sequence[float]
) -> DataFrame:
    if not bounds:
        return df.withColumn(output_col, F.lit(0))
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed_df.withColumn(output_col, F.col(output_col).cast("int"))


def _resolve_large_keys(keys_df: DataFrame, bounds: list[float]) -> list[int]:
    """Resolve bounds that lost precision as doubles to existing integer keys.

    The sketch uses doubles, and beyond 2^53 up to 1,025 keys round to the same double. A second
    scan counts those keys individually and all others by range, which is enough to map every bound
    to an existing key. It collects at most 1,026 rows per bound.
    """
    boundary_key = F.when(F.col("key").cast("double").isin(bounds), F.col("key"))
    histogram = sorted(
        _with_bucket(keys_df, "key", "bucket", bounds)
        .groupBy("bucket", boundary_key)
        .agg(F.max("key").alias("last_key"), F.count("*").alias("rows"))
        .select("last_key", "rows")
        .collect()
    )
    ranks = list(accumulate(bucket.rows for bucket in histogram))
    ranked_keys = [(rank, bucket.last_key) for rank, bucket in zip(ranks, histogram)]
    candidates = [(rank, key) for rank, key in ranked_keys if float(key) in bounds]
    target_ranks = (
        ranks[-1] * i / (len(bounds) + 1) for i in range(1, len(bounds) + 1)
    )
    return [
        min((abs(rank - target), key) for rank, key in candidates)[1]
        for target in target_ranks
    ]
