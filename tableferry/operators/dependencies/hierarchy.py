"""Compute row depths in a self-referencing table so that parents are committed first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import named
from tableferry.operators.dependencies.links import add_steps
from tableferry.operators.joins import lookup
from tableferry.storage import MaterializedFrame, pin


def parent_first_layers(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each row's ``status``, highest ancestor (``top_id``) and ``depth`` below it.

    The status is ``rooted`` if the ancestor chain ends at a row whose parent is null or itself,
    ``dangling`` if it ends at a parent missing from the table, and ``cycle`` if it never ends.

    Uses pointer jumping: each iteration replaces a row's ancestor pointer with that ancestor's own
    pointer. Once an iteration resolves no new rows, the rest are in a cycle or descend from one.
    """
    node, parent = named(key), named(parent_key)
    is_root = F.isnull(parent) | (parent == node)
    resolved_count = F.count("status")
    state = pin(
        df.select(
            node.alias("node"),
            F.when(is_root, "rooted").alias("status"),
            node.alias("top"),
            F.lit(0).cast("long").alias("steps"),
            F.when(~is_root, parent).alias("above"),
        ),
        ended=resolved_count,
    )
    previous_count = None
    while state.metrics["ended"] not in (previous_count, state.rows):
        previous_count = state.metrics["ended"]
        state = pin(_jump_to_ancestors(state), ended=resolved_count)
    is_resolved = F.isnotnull("status")
    return state.frame.select(
        F.col("node").alias(key),
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(is_resolved, F.col("top")).alias("top_id"),
        F.when(is_resolved, F.col("steps")).cast("int").alias("depth"),
    )


def with_ancestors(
    df: DataFrame, key: str, parent_key: str, start_nodes: MaterializedFrame
) -> MaterializedFrame:
    """Return each distinct ``node`` in ``start_nodes`` and all the ancestors they reference.

    After n iterations, all nodes within 2^n - 1 edges are visited and ``pointers`` spans 2^n edges.
    """
    pointers = pin(
        df.select(named(key).alias("node"), named(parent_key).alias("above")).dropna()
    )
    visited = start_nodes
    while pointers.rows:
        ancestors_df = lookup(pointers.frame, visited, "node", "semi").select("above")
        previous_count = visited.rows
        visited = pin(visited.frame.union(ancestors_df).distinct())
        if visited.rows == previous_count:
            break
        two_hop_df = lookup(
            pointers.frame, pointers.renamed(node="above", above="beyond"), "above"
        )
        pointers = pin(two_hop_df.select("node", F.col("beyond").alias("above")))
    return visited


def _jump_to_ancestors(state: MaterializedFrame) -> DataFrame:
    """Run one pointer-jumping iteration on the unresolved rows.

    ``top`` is the highest known ancestor, ``steps`` is its distance and ``above`` is its parent.
    """
    ancestors = state.renamed(
        above="its_above",
        status="its_status",
        top="its_top",
        steps="its_steps",
        node="above",
    )
    total_steps = add_steps(F.col("steps"), F.col("its_steps") + 1)
    is_dangling = F.isnull("its_top")
    updated_df = lookup(
        state.frame.filter(F.isnull("status")), ancestors, "above", "left"
    ).select(
        "node",
        F.when(is_dangling, "dangling").otherwise(F.col("its_status")).alias("status"),
        F.coalesce("its_top", "top").alias("top"),
        F.when(is_dangling, F.col("steps")).otherwise(total_steps).alias("steps"),
        F.col("its_above").alias("above"),
    )
    return state.frame.filter(F.isnotnull("status")).unionByName(updated_df)
