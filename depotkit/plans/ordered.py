"""Row numbers and running aggregates that scale to large or skewed groups.

A window function sorts an entire group in one task. To avoid that, rows are range-partitioned by
the group and sort columns into evenly sized partitions (`_slice`), so a large group spans many of
them. The window runs within each partition, and its result is merged with an offset: the group's
aggregate over all preceding partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from depotkit.functions.decimals import zero_if_null
from depotkit.plans.staging import stage_counted, stage_measured

# Groups up to this size are small enough to sort in a single task.
ROWS_PER_WINDOW = 50_000


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be computed per partition and merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column, data_type: str = "long") -> RunningAggregate:
    """Define a running sum over preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: zero_if_null(left).cast(data_type)
        + zero_if_null(right).cast(data_type),
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum over preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum over preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate over the group's preceding rows, excluding the current row."""
    # Range boundaries are sampled, so stage the result to give both branches the same partitions.
    partitioned_df, max_partition_id = stage_measured(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", spark_partition_id()
        ),
        F.max("_slice"),
    )
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*group) if group else lit(0)
    )

    preceding_window = (
        Window.partitionBy("_slice", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = partitioned_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )
    offsets = dict.fromkeys(aggregates, lit(None))
    if max_partition_id:
        # Safe to broadcast: there is at most one row per shuffle partition.
        offsets_df = broadcast(_compute_slice_offsets(partitioned_df, aggregates))
        totals_df = totals_df.join(offsets_df, ["_slice", "_group"], "left")
        offsets = {name: col("_carried")[name] for name in aggregates}
    return totals_df.select(
        *rows.columns,
        *[
            agg.merge(offsets[name], col(name)).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    counted_df = with_running_aggregates(
        rows, group, order, **{output_column: running_sum(lit(1))}
    )
    return counted_df.withColumn(output_column, col(output_column) + 1)


def with_row_number_in_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Like `with_row_number`, for wide rows in many groups. Only large groups are shuffled twice."""
    rows, row_count = stage_counted(rows)
    row_number = (
        F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")
    )
    if row_count > rows_per_window:
        group_sizes_df = (
            rows.groupBy(*group).count().where(col("count") > rows_per_window)
        )
        large_groups_df, large_group_count = stage_counted(
            group_sizes_df.select(struct(*group).alias("_large"))
        )
        if large_group_count:
            is_large = struct(*group) == col("_large")
            numbered_df = with_row_number(
                rows.join(large_groups_df, is_large, "left_semi"),
                group,
                order,
                output_column,
            )
            return numbered_df.union(
                rows.join(large_groups_df, is_large, "left_anti").withColumn(
                    output_column, row_number
                )
            )
    return rows.withColumn(output_column, row_number)


def _compute_slice_offsets(
    partitioned_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each partition, return the cumulative aggregates of the previous partition's last group."""
    partials_df = partitioned_df.groupBy("_slice", "_group").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    last_partials_df = (
        partials_df.groupBy("_slice")
        .agg(F.max(struct("_group", *aggregates)).alias("piece"))
        .select("_slice", "piece.*")
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    cumulative_columns = [
        agg.aggregate(col(name)).over(cumulative_window).alias(name)
        for name, agg in aggregates.items()
    ]
    # Every partition but the last ends with its sampled boundary row, so the IDs have no gaps.
    return last_partials_df.select(
        "_slice", "_group", struct(*cumulative_columns).alias("_carried")
    ).withColumn("_slice", col("_slice") + 1)
