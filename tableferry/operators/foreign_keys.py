"""Infer foreign key candidates from the data when the catalog does not declare them.

Avoids pairwise column comparisons: each value is mapped to the set of columns containing it, and
column pairs are generated only from the few distinct sets that occur (Kruse et al., 2015).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import casts
from tableferry.functions.names import named
from tableferry.functions.type_rules import is_identifier
from tableferry.operators.catalog import CatalogFrames, map_catalog
from tableferry.operators.cells import COLUMN_KEY, bind_cells, get_staged_columns
from tableferry.operators.joins import lookup
from tableferry.session import create_small_df
from tableferry.storage import pin, materialize

_CANDIDATE_KEY_COLUMNS = [*COLUMN_KEY, "location"]


class KeyCandidates:
    """Candidate integer key columns: one metadata row each, plus ``values`` by ``candidate`` ID."""

    def __init__(self, columns_df: DataFrame, values_df: DataFrame):
        self._columns = columns_df.select("candidate", *_CANDIDATE_KEY_COLUMNS)
        self._values = values_df.select("candidate", "value")

    @classmethod
    def staged(cls, staged_df: DataFrame, catalog: CatalogFrames) -> KeyCandidates:
        """Build candidates from all staged numeric identifier columns, cast as they would load."""
        is_numeric_id = is_identifier(F.col("column_name")) & (
            F.col("load_type") == "bigint"
        )
        columns_df = materialize(
            _assign_candidate_ids(
                map_catalog(get_staged_columns(staged_df, catalog)).filter(
                    is_numeric_id
                )
            )
        )
        positions_df = columns_df.select(
            "table_name", "location", "position", "candidate"
        )
        cells_df = bind_cells(staged_df, positions_df)
        return cls(
            columns_df, cells_df.withColumn("value", casts.to_integer(F.col("value")))
        )

    def plus(self, table_name: str, df: DataFrame, column: str) -> KeyCandidates:
        """Return these candidates plus a column of a typed table, treated as its own location."""
        metadata_rows = [
            (table_name, df.columns.index(column), column, f"table {table_name}")
        ]
        schema = "table_name string, ordinal int, column_name string, location string"
        candidate_df = _assign_candidate_ids(
            create_small_df(df.sparkSession, metadata_rows, schema)
        )
        values_df = df.select(
            F.xxhash64(*map(F.lit, metadata_rows[0])), named(column).cast("bigint")
        )
        return KeyCandidates(
            self._columns.unionByName(candidate_df), self._values.union(values_df)
        )

    def inclusions(self, min_percent: int = 90) -> DataFrame:
        """Find inclusion dependencies between child and parent columns at different locations.

        The parent must contain at least ``min_percent`` of the child's distinct values.
        ``child_values``, ``parent_values`` and ``shared_values`` are exact distinct counts.
        ``orphan_rows`` counts child rows with no matching parent value, and ``parent_repeats``
        counts duplicate rows that violate the parent's uniqueness. Nulls are ignored.
        """
        overlaps_df = materialize(self._overlaps())
        totals_df = overlaps_df.filter("child = parent").selectExpr(
            "child AS candidate", "values", "rows"
        )
        candidate_stats = pin(totals_df.join(self._columns, "candidate"))
        for side in ("child", "parent"):
            renames = {
                name: f"{side}_{name.removesuffix('_name')}"
                for name in candidate_stats.frame.columns
            }
            overlaps_df = lookup(
                overlaps_df,
                candidate_stats.renamed(**renames | {"candidate": side}),
                side,
            )
        return overlaps_df.filter(
            (F.col("child_location") != F.col("parent_location"))
            & (100 * F.col("values") >= min_percent * F.col("child_values"))
        ).select(
            *(f"child_{name}" for name in ("table", "ordinal", "column")),
            *(f"parent_{name}" for name in ("table", "ordinal", "column")),
            "child_values",
            "parent_values",
            F.col("values").alias("shared_values"),
            (F.col("child_rows") - F.col("rows")).alias("orphan_rows"),
            (F.col("parent_rows") - F.col("parent_values")).alias("parent_repeats"),
        )

    def _overlaps(self) -> DataFrame:
        """Count shared ``values`` and matching child ``rows`` per ``child`` and ``parent`` pair."""
        candidate_counts = F.sort_array(
            F.collect_list(F.struct(F.col("candidate").alias("child"), "count"))
        )
        return (
            self._values.groupBy("value", "candidate")
            .agg(F.count("value").alias("count"))
            .filter(F.col("count") > 0)
            .groupBy("value")
            .agg(candidate_counts.alias("holders"))
            .select(F.col("holders.child").alias("parents"), F.inline("holders"))
            .groupBy("child", "parents")
            .agg(F.count("*").alias("values"), F.sum("count").alias("rows"))
            .withColumn("parent", F.explode("parents"))
            .groupBy("child", "parent")
            .agg(F.sum("values").alias("values"), F.sum("rows").alias("rows"))
        )


def _assign_candidate_ids(columns_df: DataFrame) -> DataFrame:
    """Assign each column a numeric ID to avoid shuffling names along with the values."""
    return columns_df.withColumn("candidate", F.xxhash64(*_CANDIDATE_KEY_COLUMNS))
