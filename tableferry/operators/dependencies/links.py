"""Build and partition the foreign key graph of a catalog's tables.

Foreign keys rarely cross schemas, so each edge carries its child's schema ID in ``home``. A task
that receives all edges of a schema can resolve most of them locally. Partitioning affects only the
number of iterations, never the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.dependencies import pieces
from tableferry.operators.joins import lookup
from tableferry.session import shuffle_partitions
from tableferry.storage import MaterializedFrame, pin

_MAX_STEPS = 2**40


def assign_schema_ids(tables_df: DataFrame) -> DataFrame:
    """Return each table as ``child``, with a hash of its source schema as ``home``.

    Falls back to hashing the table name if the catalog has no ``source_schema`` column.
    """
    schema_id = F.hash(
        "source_schema" if "source_schema" in tables_df.columns else "table_name"
    )
    return tables_df.select(schema_id.alias("home"), F.col("table_name").alias("child"))


def get_valid_links(tables_df: DataFrame, links_df: DataFrame) -> MaterializedFrame:
    """Return distinct child-parent edges between catalog tables, excluding self-references."""
    catalog = pin(assign_schema_ids(tables_df))
    edges_df = links_df.select(
        F.col("child_table").alias("child"), F.col("parent_table").alias("parent")
    )
    parent_matched_df = lookup(
        edges_df, catalog.renamed(child="parent"), "parent", "semi"
    )
    matched_df = lookup(parent_matched_df, catalog, "child")
    return pin(matched_df.filter(F.col("child") != F.col("parent")).distinct())


def range_partition_by_schema(links_df: DataFrame, row_count: int) -> DataFrame:
    """Range-partition approximately ``row_count`` rows, aiming for a full chunk per partition.

    Range partitioning keeps most schemas in one partition while splitting large ones.
    """
    sort_cols = ("home", "child", "parent")
    return links_df.repartitionByRange(
        estimate_task_count(links_df, row_count), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def estimate_task_count(links_df: DataFrame, row_count: int) -> int:
    """Return the task count for about one chunk per task, capped at the shuffle partition count.

    The count is kept low because each partition boundary may cost an extra iteration.
    """
    return min(
        row_count // pieces.PIECE_ROWS + 1, shuffle_partitions(links_df.sparkSession)
    )


def add_steps(left: Column, right: Column) -> Column:
    """Add two path lengths, capping the sum to prevent overflow.

    Lengths along a cycle are meaningless but double in every iteration.
    """
    return F.least(left + right, F.lit(_MAX_STEPS))
