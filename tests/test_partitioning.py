"""Tests for batching, row numbering, key ranges and skew handling in joins."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from tableferry.operators import batching, key_ranges
from tableferry.operators.joins import broadcast_threshold, join_many_to_many, lookup
from tableferry.session import settings
from tableferry.storage import pin
from tests.helpers import assert_rows, frame, get_executed_plan, collect_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "rows, batches", [(0, 1), (9_899, 1), (9_900, 2), (600_000, 61)]
)
def test_batch_count(rows, batches):
    assert batching.batch_count(rows) == batches


@pytest.mark.parametrize("rows, partitions", [(0, 3), (9_900, 1), (98_999, 64)])
def test_no_partition_exceeds_row_limit(spark, rows, partitions, either_join):
    duplicates_df = spark.range(rows, numPartitions=partitions).select(
        F.lit("same").alias("value")
    )
    partitioned_df = batching.partition_by_rows(duplicates_df)
    sizes = partition_sizes(partitioned_df)
    assert partitioned_df.columns == ["value"]
    assert sum(sizes) == rows and max(sizes, default=0) <= 9_900
    assert len(sizes) <= batching.batch_count(rows)


def test_waves_include_each_batch_exactly_once(spark):
    waves = list(
        batching.assign_batches(spark.range(95), batch_rows=10).waves(wave_batches=4)
    )
    assert [wave.numbers for wave in waves] == [range(4), range(4, 8), range(8, 10)]
    assert sorted(row.id for wave in waves for row in wave.rows.collect()) == list(
        range(95)
    )
    assert sorted(partition_sizes(waves[2].one_per_task())) == [5, 10]


def test_row_numbering_with_skewed_groups(spark, either_join):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), n * n) for n in range(2000)]
    source_df = frame(spark, "name string, position bigint", rows).repartition(7)
    groups = {
        name: [row for row in rows if row[0] == name] for name in ("hot", "a", None)
    }
    expected = [(*row, n) for group in groups.values() for n, row in enumerate(group)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            batching.number_rows(source_df, ["name"], "n", order_by="position"),
            expected,
        )
    unordered_df = batching.number_rows(source_df, ["name"], "n").drop("position")
    assert_rows(unordered_df, [(name, n) for name, _, n in expected])


@pytest.mark.parametrize(
    "keys",
    [
        [7],
        [5, -3, 9],
        [n**3 - 10**6 for n in range(20_000)],
        [2**62 + n for n in range(5_000)],
        [-(2**63), 2**63 - 1, *(2**60 + n * 1_000_003 for n in range(3_000))],
    ],
    ids=["one", "tiny", "uneven", "dense and huge", "sparse and huge"],
)
def test_split_points_are_keys_at_approximate_quantiles(spark, keys):
    bounds = key_ranges.compute_split_points(
        frame(spark, "key bigint", zip([*keys, None])), "key", 16
    )
    assert len(bounds) == 15 and bounds == sorted(bounds) and set(bounds) <= set(keys)
    for split_no, bound in enumerate(bounds, start=1):
        rank = bisect_right(sorted(keys), bound)
        assert abs(rank - len(keys) * split_no / 16) <= 0.001 * len(keys) + 1


def test_no_split_points_for_all_null_keys(spark):
    assert (
        key_ranges.compute_split_points(
            frame(spark, "key bigint", [(None,)]), "key", 16
        )
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("equals", ["=", "<=>"])
def test_lookup_matches_standard_join(spark, how, equals, either_join):
    df = spark.range(600).selectExpr("id", "if(id < 300, 1, nullif(id % 9, 0)) AS key")
    lookup_df = frame(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    renamed_df = lookup_df.withColumnRenamed("key", "twin")
    expected_df = df.join(renamed_df, F.expr(f"key {equals} twin"), how).drop("twin")
    assert_rows(
        lookup(df, lookup_df, "key", how, null_safe=equals == "<=>"),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("hot", ["7L", "CAST(NULL AS BIGINT)"])
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(spark, hot):
    df = spark.range(90_000, numPartitions=60).selectExpr(
        f"if(id % 2 = 0, {hot}, id) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS name")
    with settings(spark, NO_BROADCAST_CONF):
        sizes = partition_sizes(lookup(df, lookup_df, "key", "left"))
    assert sum(sizes) == 90_000 and max(sizes) < 0.3 * 90_000


def test_many_to_many_join_handles_skew_on_both_sides(spark):
    left_df = spark.range(9000, numPartitions=8).selectExpr(
        "id AS a", "if(id % 2 = 0, 1, id) AS key"
    )
    right_df = left_df.selectExpr("a AS b", "if(a % 2 = 0, 3, a) AS key")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_many_to_many(left_df, pin(right_df), "key")
        sizes = partition_sizes(joined_df)
        assert_rows(
            joined_df,
            collect_rows(left_df.join(right_df, "key").select(joined_df.columns)),
        )
    assert max(sizes) < 0.3 * sum(sizes)


def test_lookup_broadcasts_only_when_measured_size_is_below_threshold(spark):
    uniform_df = spark.range(10**6).selectExpr("id % 100 AS key")
    skewed_df = uniform_df.selectExpr("if(key < 40, 0, key) AS key")
    small_df = spark.range(100).selectExpr("id AS key", "'x' AS text")
    large_df = small_df.withColumn("text", F.repeat("text", 1000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert broadcast_threshold(spark) == 50 * 1024
        assert "hashpartitioning" not in get_executed_plan(
            lookup(skewed_df, small_df, "key")
        )
        assert "_join_salt" in get_executed_plan(lookup(skewed_df, large_df, "key"))
        assert "Broadcast" not in get_executed_plan(lookup(skewed_df, large_df, "key"))
        assert "Broadcast" not in get_executed_plan(lookup(uniform_df, large_df, "key"))
        assert "_join_salt" not in get_executed_plan(
            lookup(uniform_df, large_df, "key")
        )


def test_lookup_matches_hot_keys_of_different_types(spark):
    df = spark.range(400, numPartitions=4).selectExpr("id", "int(least(id, 9)) AS key")
    lookup_df = frame(spark, "key bigint", [(9,), (2**40,)])
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows(lookup(df, lookup_df, "key"), [(n, 9) for n in range(9, 400)])
