"""Number rows and split them into write batches without a global sort or single-task bottleneck."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tableferry.functions.planning import collection_literal
from tableferry.operators.joins import lookup
from tableferry.storage import materialize, new_work_folder

# Maximum number of rows per write transaction.
BATCH_ROWS = 9_900
# Maximum number of batches, and therefore tasks, per Spark job. Larger loads run in multiple waves.
WAVE_BATCHES = 5_000
BATCH_COLUMN = "_batch_no"

_ROW_ID_COLUMN = "_row_serial"
_PARTITION_COLUMN = "_row_partition"
_OFFSET_COLUMN = "_row_shift"
_WAVE_COLUMN = "_wave"
# monotonically_increasing_id() stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33


def batch_count(row_count: int, batch_rows: int = BATCH_ROWS) -> int:
    """Return the number of batches for a load, which is always at least one."""
    return row_count // batch_rows + 1


def batch_count_expr(row_count: Column, batch_rows: int = BATCH_ROWS) -> Column:
    """Compute ``batch_count`` for a column of row counts."""
    return integer_divide(row_count, batch_rows) + 1


def integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class Batches:
    """Rows whose ``BATCH_COLUMN`` is in ``numbers``, already partitioned by batch if ``placed``."""

    rows: DataFrame
    numbers: range
    placed: bool = False

    @classmethod
    def within(cls, df: DataFrame, batch_numbers: range) -> Batches:
        """Select the rows whose batch is in ``batch_numbers``."""
        return cls(
            df.filter(
                F.col(BATCH_COLUMN).between(batch_numbers.start, batch_numbers.stop - 1)
            ),
            batch_numbers,
        )

    def one_per_task(self) -> DataFrame:
        """Return the rows with one partition per batch, which a writer commits atomically."""
        if self.placed:
            return self.rows
        partition_id = (F.col(BATCH_COLUMN) - self.numbers.start).cast("int")
        return self.rows.repartitionById(len(self.numbers), partition_id)

    def waves(self, wave_batches: int = WAVE_BATCHES) -> Iterator[Batches]:
        """Split into waves of consecutive batches, each small enough for one Spark job.

        With multiple waves, rows are first written partitioned by wave, so each reads only its own.
        """
        if len(self.numbers) <= wave_batches:
            yield self
            return
        spark = self.rows.sparkSession
        folder = new_work_folder(spark, "waves")
        wave = integer_divide(F.col(BATCH_COLUMN) - self.numbers.start, wave_batches)
        with_wave_df = self.rows.withColumn(_WAVE_COLUMN, wave)
        with_wave_df.hint("rebalance", _WAVE_COLUMN).write.partitionBy(
            _WAVE_COLUMN
        ).parquet(folder)
        stored_df = spark.read.schema(with_wave_df.schema).parquet(folder)
        for wave_no, start in enumerate(range(0, len(self.numbers), wave_batches)):
            wave_df = stored_df.filter(F.col(_WAVE_COLUMN) == wave_no).drop(
                _WAVE_COLUMN
            )
            yield Batches(wave_df, self.numbers[start : start + wave_batches])


def assign_batches(df: DataFrame, batch_rows: int = BATCH_ROWS) -> Batches:
    """Assign rows to batches of at most ``batch_rows``, regardless of input partitioning.

    ``repartition(n)`` balances partitions only approximately and can exceed the limit. Instead, a
    row's number is its position in its partition plus the row count of all preceding partitions,
    so only one count per partition is collected to the driver.
    """
    observation = Observation()
    indexed_df = _materialize_with_row_ids(
        df.observe(observation, F.count("*").alias("rows"))
    )
    if observation.get["rows"] < batch_rows:
        single_batch_df = indexed_df.drop(_ROW_ID_COLUMN, _PARTITION_COLUMN).withColumn(
            BATCH_COLUMN, F.lit(0).cast("bigint")
        )
        return Batches(single_batch_df.coalesce(1), range(1), placed=True)
    partition_sizes = dict(indexed_df.groupBy(_PARTITION_COLUMN).count().collect())
    partitions = range(max(partition_sizes, default=0) + 1)
    *offsets, total_rows = accumulate(
        (partition_sizes.get(partition, 0) for partition in partitions), initial=0
    )
    offset = F.get(
        collection_literal(offsets, "array<bigint>"),
        F.col(_PARTITION_COLUMN).cast("int"),
    )
    position = F.col(_ROW_ID_COLUMN).bitwiseAND(2**_POSITION_BITS - 1)
    batched_df = indexed_df.withColumn(
        BATCH_COLUMN, integer_divide(offset + position, batch_rows)
    )
    return Batches(
        batched_df.drop(_ROW_ID_COLUMN, _PARTITION_COLUMN),
        range(batch_count(total_rows, batch_rows)),
    )


def partition_by_rows(df: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Repartition ``n`` rows into ``batch_count(n)`` partitions of at most ``batch_rows`` each."""
    return assign_batches(df, batch_rows).one_per_task().drop(BATCH_COLUMN)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    order_by: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 0, even if a group is far too large for one task.

    Each partition numbers its own run of a group's rows. A window over the runs, at most one per
    partition and group, computes their offsets. Without ``order_by`` the rows are not shuffled.
    """
    if order_by is None:
        sorted_df = df.sortWithinPartitions(*group_cols)
    else:
        sorted_df = df.repartitionByRange(*group_cols, order_by).sortWithinPartitions(
            *group_cols, order_by
        )
    indexed_df = _materialize_with_row_ids(sorted_df)
    run_key = [*group_cols, _PARTITION_COLUMN]
    runs_df = indexed_df.groupBy(*run_key).agg(
        F.count("*").alias("_run_rows"), F.max(_ROW_ID_COLUMN).alias("_run_end")
    )
    cumulative_rows = F.sum("_run_rows").over(
        Window.partitionBy(*group_cols).orderBy(_PARTITION_COLUMN)
    )
    offsets_df = runs_df.select(
        *run_key, (cumulative_rows - 1 - F.col("_run_end")).alias(_OFFSET_COLUMN)
    )
    return (
        lookup(indexed_df, offsets_df, run_key, null_safe=True)
        .withColumn(output_col, F.col(_ROW_ID_COLUMN) + F.col(_OFFSET_COLUMN))
        .drop(_ROW_ID_COLUMN, _PARTITION_COLUMN, _OFFSET_COLUMN)
    )


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add row ids and materialize them, since they depend on the order a task reads its rows."""
    indexed_df = df.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
    return materialize(
        indexed_df.withColumn(
            _PARTITION_COLUMN, F.shiftright(_ROW_ID_COLUMN, _POSITION_BITS)
        )
    )
