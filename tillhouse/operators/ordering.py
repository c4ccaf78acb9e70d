"""Row numbers, running totals and lag/lead values over groups of any size, up to the whole table.

A standard window processes each group in one task. Here, large groups are range-partitioned and processed in
parallel, and one summary row per range carries totals and boundary values across partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.skew import HotKeys, sample_keys, get_shuffle_partitions
from tillhouse.sources.scratch import freeze

_RANGE_COL = "_range"


def sum_preceding(amount_col: str, window: WindowSpec) -> Column:
    """Sum `amount_col` over the window's preceding rows, returning 0 for the first row."""
    return coalesce(
        F.sum(amount_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 in the given order, shuffling the rows once."""
    partitioned_df = freeze(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_RANGE_COL: spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = {
        partition_id: (row_count, min_id)
        for partition_id, row_count, min_id in partitioned_df.groupBy(_RANGE_COL)
        .agg(count("*"), F.min("_tick"))
        .collect()
    }
    offsets, rows_before = [], 0
    for partition_id in range(max(partition_stats, default=0) + 1):
        row_count, first_id = partition_stats.get(partition_id, (0, 0))
        offsets.append(rows_before + 1 - first_id)
        rows_before += row_count
    offset = get(lit(np.array(offsets, dtype=np.int64)), col(_RANGE_COL))
    return partitioned_df.select(*df.columns, (col("_tick") + offset).alias(output_col))


@dataclass(frozen=True, eq=False)
class RunningTotal:
    """The cumulative sum of a non-null `amount` within a group, including the current row."""

    amount: Column

    def within(self, window: WindowSpec, carryover: Column | None = None) -> Column:
        running_total = F.sum(self.amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return running_total if carryover is None else running_total + carryover

    def summarize(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.amount)

    def carry(self, summary_col: str, range_window: WindowSpec) -> Column:
        return sum_preceding(summary_col, range_window)


@dataclass(frozen=True, eq=False)
class AdjacentValue:
    """The lag of `value` within a group, or its lead if `following` is set. Null if there is no such row."""

    value: Column
    following: bool = False

    def within(self, window: WindowSpec, carryover: Column | None = None) -> Column:
        if carryover is None:
            return self._shifted(self.value, window)
        has_adjacent_row = self._shifted(lit(True), window)
        return when(has_adjacent_row, self._shifted(self.value, window)).otherwise(
            carryover
        )

    def summarize(self, order_by: Sequence[str]) -> Column:
        return (min_by if self.following else max_by)(self.value, struct(*order_by))

    def carry(self, summary_col: str, range_window: WindowSpec) -> Column:
        return self._shifted(col(summary_col), range_window)

    def _shifted(self, value: Column, window: WindowSpec) -> Column:
        return (lead if self.following else lag)(value).over(window)


WindowStep = RunningTotal | AdjacentValue


def with_window_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **steps: WindowStep
) -> DataFrame:
    """Add one column per step, partitioned by `keys` and sorted ascending by `order_by`, which must have no ties.

    Hot keys are range-partitioned and other keys use a standard window. Without keys, the table is one group.
    """
    if not keys:
        return _apply_steps_by_range(df, keys, order_by, steps)
    hot_keys = HotKeys.find(sample_keys(df, keys), keys)
    if not hot_keys:
        return _apply_steps_by_window(df, keys, order_by, steps)
    skewed_df, non_skewed_df = hot_keys.split(df)
    return _apply_steps_by_range(skewed_df, keys, order_by, steps).unionByName(
        _apply_steps_by_window(non_skewed_df, keys, order_by, steps)
    )


def _apply_steps_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({name: step.within(window) for name, step in steps.items()})


def _apply_steps_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    partitioned_df = freeze(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COL, spark_partition_id()
        )
    )
    partition_cols = [*keys, _RANGE_COL]

    # One row per hot key and range, so at most three per shuffle partition.
    summaries = partitioned_df.groupBy(*partition_cols).agg(
        *(step.summarize(order_by).alias(name) for name, step in steps.items())
    )
    range_window = Window.partitionBy(*keys).orderBy(_RANGE_COL)
    carryover = struct(
        *(step.carry(name, range_window).alias(name) for name, step in steps.items())
    )
    carryover_df = summaries.select(
        struct(*partition_cols).alias("_piece"), carryover.alias("_carried")
    )

    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    result_cols = (
        step.within(window, col("_carried")[name]).alias(name)
        for name, step in steps.items()
    )
    # Repartition by range id, since the window's default hash partitioning would put several ranges in one task.
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _RANGE_COL
    )
    return repartitioned_df.join(
        broadcast(carryover_df), struct(*partition_cols) == col("_piece")
    ).select(*df.columns, *result_cols)
