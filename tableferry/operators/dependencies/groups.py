"""Group tables that are connected by foreign keys and must be cut over together.

Finds connected components by randomised contraction (Boegeholz, Brand and Todor, 2020). Each
iteration merges every node into a leader, the reachable node with the lowest hash, until no edges
remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.dependencies import pieces
from tableferry.operators.dependencies.links import (
    range_partition_by_schema,
    get_valid_links,
    estimate_task_count,
)
from tableferry.operators.joins import fits_broadcast, lookup
from tableferry.storage import MaterializedFrame, pin

_EDGE_COLUMNS = ("child", "parent")


def cutover_groups(tables_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each table's ``group_name`` (the smallest name in its group) and ``group_size``."""
    nodes_df = tables_df.select(F.col("table_name").alias("node"))
    members_df = connected_components(
        nodes_df, get_valid_links(tables_df, links_df)
    ).frame
    groups_df = members_df.groupBy("leader").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup(members_df, groups_df, "leader").select(
        F.col("node").alias("table_name"), "group_name", "group_size"
    )


def connected_components(
    nodes_df: DataFrame, edges: MaterializedFrame
) -> MaterializedFrame:
    """Label each ``node`` with a ``leader`` that identifies its connected component.

    ``edges`` has ``child`` and ``parent`` columns. If it also has ``home`` (the schema ID), the
    first iteration is partitioned by schema, which reduces the number of iterations.
    """
    contractions = []
    while edges.rows:
        if "home" in edges.frame.columns:
            partitioned_df = range_partition_by_schema(edges.frame, edges.rows)
        else:
            partitioned_df = edges.frame.coalesce(
                estimate_task_count(edges.frame, edges.rows)
            )
        leaders = pin(_choose_leaders(partitioned_df, seed=len(contractions)))
        contractions.append(leaders)
        edges = pin(_contract_edges(edges.frame, leaders))
    singletons_df = nodes_df.select("node", F.col("node").alias("leader"))
    return _apply_contractions(singletons_df, _compose_contractions(contractions))


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    node_type = edges_df.schema["child"].dataType.simpleString()
    return (
        edges_df.select(
            *_EDGE_COLUMNS,
            *(
                F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_lot")
                for endpoint in _EDGE_COLUMNS
            ),
        )
        .mapInPandas(
            pieces.choose_leaders, f"node {node_type}, leader {node_type}, lot bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "lot").alias("leader"))
    )


def _contract_edges(edges_df: DataFrame, leaders: MaterializedFrame) -> DataFrame:
    return (
        _replace_with_leader(
            _replace_with_leader(edges_df, "child", leaders), "parent", leaders
        )
        .where(F.col("child") != F.col("parent"))
        .select(
            F.least(*_EDGE_COLUMNS).alias("child"),
            F.greatest(*_EDGE_COLUMNS).alias("parent"),
        )
        .distinct()
    )


def _compose_contractions(
    contractions: list[MaterializedFrame],
) -> list[MaterializedFrame]:
    """Compose contractions into an equivalent list where at most one is too large to broadcast.

    Later contractions are smaller, so composing in reverse order is cheapest.
    """
    composed = []
    for leaders in reversed(contractions):
        if fits_broadcast(leaders):
            composed = [leaders, *composed]
        else:
            composed = [_apply_contractions(leaders.frame, composed)]
    return composed


def _apply_contractions(
    members_df: DataFrame, contractions: list[MaterializedFrame]
) -> MaterializedFrame:
    for leaders in contractions:
        members_df = _replace_with_leader(members_df, "leader", leaders)
    return pin(members_df)


def _replace_with_leader(
    df: DataFrame, column: str, leaders: MaterializedFrame
) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    joined_df = lookup(
        df, leaders.renamed(node=column, leader="_leader"), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
