"""Row numbers and running aggregates for groups too large for one task.

A window function sends an entire group to one task. These operators instead range-partition the
rows into slices of roughly equal size, regardless of group skew, and propagate each slice's total
to the following slices.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from offerlink.operators import hot_keys
from offerlink.sources.folders import materialize

_SAMPLES_PER_SLICE = 20


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. Group columns must not be null."""
    sliced = partition_into_sorted_slices(df, group_cols, order_cols)
    rows_before = zeroifnull(F.sum("size").over(_preceding_slices_window(group_cols)))
    offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("size"), F.min("_position").alias("start"))
        .select(*group_cols, "_slice", (rows_before - col("start")).alias("_shift"))
    )
    return sliced.join(materialize(offsets, "shifts"), [*group_cols, "_slice"]).select(
        *df.columns, (col("_position") + col("_shift")).alias(output_col)
    )


def with_row_number_by_id(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    output_col: str,
    group_attrs: DataFrame,
) -> DataFrame:
    """Like `with_row_number`, but order by `id_col` and left-join the columns of `group_attrs`.

    A sample is used to size the tasks and detect groups that must be split into slices, which take
    an extra pass to count. Slices are id ranges that any task can compute locally, so the rows are
    shuffled only once, even if there are too many groups to broadcast.
    """
    df = df.dropna(subset=list(group_cols))
    partition_cols = list(group_cols)
    fraction = _SAMPLES_PER_SLICE / hot_keys.ROWS_PER_TASK
    sample = df.select(id_col, *group_cols).sample(fraction, 0).collect()
    # Add three standard deviations so that a sample that undercounts does not oversize the tasks.
    max_rows = math.ceil((len(sample) + 3 * math.sqrt(len(sample))) / fraction)
    if any(
        count > _SAMPLES_PER_SLICE / 2
        for count in Counter(row[1:] for row in sample).values()
    ):
        df = _assign_id_slices(df, id_col, [row[0] for row in sample])
        partition_cols = [*group_cols, "_slice"]
        offsets = (
            df.groupBy(partition_cols)
            .count()
            .select(
                *partition_cols,
                F.sum("count")
                .over(_preceding_slices_window(group_cols))
                .alias("_start"),
            )
            .join(group_attrs, list(group_cols), "left")
        )
    else:
        offsets = group_attrs.withColumn("_start", lit(0).cast("long"))
    return (
        hot_keys.spread(df, partition_cols, max_rows)
        .withColumn(
            output_col,
            row_number().over(Window.partitionBy(partition_cols).orderBy(id_col)),
        )
        .join(offsets.hint("merge"), partition_cols, "left")
        .withColumn(output_col, zeroifnull("_start") + col(output_col) - 1)
        .drop("_slice", "_start")
    )


def with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Replace `value_col` with its running aggregate within the group, including the current row.

    `agg_func` must be able to merge its own partial results, as `sum`, `min` and `max` can.
    """
    sliced = partition_into_sorted_slices(df, group_cols, order_cols)
    prefix_aggregates = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(
            value_col, agg_func(value_col).over(_preceding_slices_window(group_cols))
        )
        .filter(col(value_col).isNotNull())
    )
    # Prefix aggregate rows have a null position, so they sort first within their slice.
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(col("_position").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(value_col, agg_func(value_col).over(running_window))
        .filter(col("_position").isNotNull())
        .select(df.columns)
    )


def partition_into_sorted_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence
) -> DataFrame:
    """Range-partition and sort `df`, adding `_slice` and a `_position` consecutive in each slice.

    The source partition id breaks ties, so even equal rows can span slices. Range bounds are
    sampled, so the result is materialized to give all consumers the same partitioning.
    """
    sliced = (
        df.withColumn("_tie", spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_tie")
        .sortWithinPartitions(*group_cols, *order_cols)
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_position"),
        )
    )
    return materialize(sliced, "slices")


def _assign_id_slices(df: DataFrame, id_col: str, sampled_ids: list) -> DataFrame:
    """Add `_slice`, which increases with the id, by binary search over bounds from `sampled_ids`."""
    sliced = df.withColumn("_slice", lit(0))
    bounds = sorted(value for value in sampled_ids if value is not None)[
        _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
    ]
    bounds_array = lit(bounds)
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = col("_slice") + (1 << bit)
        meets_bound = col(id_col) >= get(bounds_array, candidate - 1)
        sliced = sliced.withColumn(
            "_slice", when(meets_bound, candidate).otherwise(col("_slice"))
        )
    return sliced


def _preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    return window.rowsBetween(Window.unboundedPreceding, -1)
