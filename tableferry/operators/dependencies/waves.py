"""Topologically sort tables into load waves so that each loads after the tables it references.

The algorithm tracks lower bounds: a table's wave is at least its ``parent``'s wave plus ``steps``,
or at least ``steps`` if the parent is null. The highest bound without a parent is the table's
``floor``. Bounds with a parent are unresolved and counted in ``open``. A table is resolved once it
has no unresolved bounds, at which point ``floor`` is its wave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.dependencies import pieces
from tableferry.operators.dependencies.groups import connected_components
from tableferry.operators.dependencies.links import (
    add_steps,
    range_partition_by_schema,
    assign_schema_ids,
    get_valid_links,
)
from tableferry.operators.joins import lookup
from tableferry.storage import MaterializedFrame, pin

# Iterations to run before partitioning by connected component instead of by schema. Needing more
# indicates that foreign keys do not follow schema boundaries.
_PASSES_BY_SCHEMA = 3


def load_waves(tables_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each table's distinct parent count (``parents``) and load ``wave``.

    The wave is the length of the table's longest dependency chain. It is null for tables that are
    in a cycle or depend on one; only those remain once an iteration resolves no new tables.
    """
    edges = get_valid_links(tables_df, links_df)
    initial_bounds_df = assign_schema_ids(tables_df).withColumn(
        "steps", F.lit(0).cast("long")
    )
    bounds_df = initial_bounds_df.unionByName(
        edges.frame.withColumn("steps", F.lit(1)), allowMissingColumns=True
    )
    resolved_count = F.count_if(_is_resolved())
    state = pin(
        _resolve_within_partitions(bounds_df, 2 * edges.rows), settled=resolved_count
    )
    count_history = [0]
    while state.metrics["settled"] not in (count_history[-1], state.rows):
        count_history.append(state.metrics["settled"])
        bounds_df = _substitute_resolved_parents(
            _compress_parent_chains(_get_unresolved_bounds(state), state), state
        )
        if len(count_history) == _PASSES_BY_SCHEMA + 1:
            bounds_df = _assign_partitions_by_component(bounds_df)
        updated_df = _resolve_within_partitions(
            bounds_df, state.rows - count_history[-1]
        )
        state = pin(
            updated_df.unionByName(state.frame.where(_is_resolved())),
            settled=resolved_count,
        )
    return (
        state.frame.where(_is_resolved())
        .unionByName(edges.frame, allowMissingColumns=True)
        .groupBy(F.col("child").alias("table_name"))
        .agg(
            F.count("parent").alias("parents"), F.max("floor").cast("int").alias("wave")
        )
    )


def _assign_partitions_by_component(bounds_df: DataFrame) -> DataFrame:
    """Assign one partition key (``home``) per connected component of the unresolved bounds."""
    materialized = pin(bounds_df)
    nodes_df = materialized.frame.where(F.isnull("parent")).select(
        F.col("child").alias("node")
    )
    components = connected_components(
        nodes_df, materialized.part(F.isnotnull("parent"), "child", "parent")
    )
    joined_df = lookup(materialized.frame, components.renamed(node="child"), "child")
    return joined_df.withColumn("home", F.hash("leader")).drop("leader")


def _resolve_within_partitions(bounds_df: DataFrame, row_count: int) -> DataFrame:
    """Resolve waves within each partition, returning one row per table and per unresolved bound."""
    is_constant_bound = F.isnull("parent")
    tables_df = bounds_df.groupBy("home", "child").agg(
        F.count("parent").alias("open"),
        F.max(F.when(is_constant_bound, F.col("steps"))).alias("floor"),
        F.max("parent").alias("next_parent"),
        F.max(F.when(~is_constant_bound, F.col("steps"))).alias("next_steps"),
    )
    state_df = tables_df.unionByName(
        bounds_df.where(~is_constant_bound), allowMissingColumns=True
    )
    return range_partition_by_schema(state_df, row_count).mapInPandas(
        pieces.settle_waves, state_df.schema
    )


def _get_unresolved_bounds(state: MaterializedFrame) -> DataFrame:
    """Return all bounds of the unresolved tables, including their ``floor`` values."""
    steps = F.coalesce("steps", "floor").alias("steps")
    return state.frame.where(~_is_resolved()).select("home", "child", "parent", steps)


def _compress_parent_chains(
    bounds_df: DataFrame, state: MaterializedFrame
) -> DataFrame:
    """Replace each parent that has one unresolved bound with that bound and its ``floor``.

    This halves the length of every chain.
    """
    chain_nodes = state.part(
        F.col("open") == 1, "child", "floor", "next_parent", "next_steps"
    )
    grandparent_bound = _build_bound(F.col("next_parent"), F.col("next_steps"))
    replacements = F.when(F.isnull("floor"), F.array(_current_bound())).otherwise(
        F.array(_floor_bound(), grandparent_bound)
    )
    joined_df = lookup(bounds_df, chain_nodes.renamed(child="parent"), "parent", "left")
    return joined_df.select("home", "child", F.inline(replacements))


def _substitute_resolved_parents(
    bounds_df: DataFrame, state: MaterializedFrame
) -> DataFrame:
    """Replace resolved parents with their waves and keep the highest bound per table and parent."""
    resolved = state.part(_is_resolved(), "child", "floor")
    bound = F.when(F.isnull("floor"), _current_bound()).otherwise(_floor_bound())
    return (
        lookup(bounds_df, resolved.renamed(child="parent"), "parent", "left")
        .groupBy("home", "child", bound["parent"].alias("parent"))
        .agg(F.max(bound["steps"]).alias("steps"))
    )


def _is_resolved() -> Column:
    return F.col("open").eqNullSafe(0)


def _current_bound() -> Column:
    return F.struct("parent", "steps")


def _floor_bound() -> Column:
    return _build_bound(F.lit(None).cast("string"), F.col("floor"))


def _build_bound(parent: Column, extra_steps: Column) -> Column:
    return F.struct(
        parent.alias("parent"), add_steps(F.col("steps"), extra_steps).alias("steps")
    )
