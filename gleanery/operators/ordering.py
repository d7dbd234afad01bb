"""Compute row numbers, running totals and lag values without sorting a whole group in one task.

A regular window function sends each group, or the entire table, to a single task. This module first
range-partitions the rows into *slices*, contiguous ranges of the sort order. Windows are evaluated
within each slice, and one summary row per slice carries over the state from preceding slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.sources.workspace import checkpoint, stage

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"
# `monotonically_increasing_id` stores the row number in the low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    stay_sorted: bool = False,
) -> DataFrame:
    """Add consecutive global row numbers. `stay_sorted` preserves partition and row order."""
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    sorted_df = checkpoint(sorted_df) if stay_sorted else stage(sorted_df)
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        output_col, partition_offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def slice_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into similarly sized slices. `order_by` must start with the group keys.

    The result is staged because range boundaries are resampled on every evaluation.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group cumulative sums through the current row (`running`) and totals (`overall`).

    `sliced_df` must come from `slice_by_range` or have a `SLICE_COLUMN` that is non-decreasing in
    each group's sort order.
    """
    overall = overall or {}
    values_df = sliced_df.withColumns({**running, **overall})
    subtotals_df = values_df.groupBy(*group_by, SLICE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in [*running, *overall]]
    )
    group_window = Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = subtotals_df.withColumns(
        {name: F.sum(name).over(preceding_window) for name in running}
        | {name: F.sum(name).over(full_window) for name in overall}
    )
    running_window = _slice_window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {name: F.sum(name).over(running_window) for name in running}
    totals |= {name: F.first(name).over(running_window) for name in overall}
    return _apply_windows_with_carry(values_df, carry_df, totals)


def with_previous(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's `value_col` as `output_col`, or null for each group's first row."""
    last_values_df = sliced_df.groupBy(*group_by, SLICE_COLUMN).agg(
        F.max_by(value_col, F.struct(*order_by)).alias(value_col)
    )
    group_window = Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    carry_df = last_values_df.withColumn(
        value_col, F.lag(value_col).over(group_window)
    ).filter(F.col(value_col).isNotNull())
    previous_value = F.lag(value_col).over(_slice_window(group_by, order_by))
    return _apply_windows_with_carry(sliced_df, carry_df, {output_col: previous_value})


def _slice_window(group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by, SLICE_COLUMN).orderBy(
        F.desc(_CARRY_COLUMN), *order_by
    )


def _apply_windows_with_carry(
    df: DataFrame, carry_df: DataFrame, window_exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate window expressions with each carry row temporarily prepended to its slice."""
    combined_df = df.withColumn(_CARRY_COLUMN, F.lit(False)).unionByName(
        carry_df.withColumn(_CARRY_COLUMN, F.lit(True)), allowMissingColumns=True
    )
    return (
        combined_df.withColumns(dict(window_exprs))
        .filter(~F.col(_CARRY_COLUMN))
        .drop(_CARRY_COLUMN)
    )
