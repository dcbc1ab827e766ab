"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from shelflink.storage.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the rank limit on both sides of the shuffle, so each task shuffles at most ``k`` rows per
    group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 0-based ``position`` and ``group_size`` to each row, without shuffling a whole group to one task.

    Rows are range-partitioned and sorted, so a large group can span partitions. Each partition is numbered locally,
    and offsets come from a window over just the per-partition counts. ``order_by`` must have no ties within a group,
    and ``group_by`` columns must not be null. Range partitioning samples ``df``, so it should be cheap to compute.
    """
    sort_key = [*group_by, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = partitioned.groupBy(*group_by, "_slice").agg(
        F.max("_serial").alias("_last"), count("*").alias("_n")
    )
    group_window = Window.partitionBy(*group_by)
    offsets = stats.select(
        *group_by,
        "_slice",
        (F.sum("_n").over(group_window.orderBy("_slice")) - col("_last") - 1).alias(
            "_shift"
        ),
        F.sum("_n").over(group_window).alias("group_size"),
    )
    position = col("_serial") + col("_shift")
    return partitioned.join(materialize(offsets), [*group_by, "_slice"]).select(
        *df.columns, position.alias("position"), "group_size"
    )


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a column per named expression with its sum over the preceding rows of the group, for groups of any size.

    Rows are range-partitioned and summed locally, and offsets come from a window over just the per-partition totals.
    The preconditions of ``number_rows`` apply, and the summed values must not be null.
    """

    def sum_preceding(expr: Column | str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    key = [*group_by, "_slice"]
    local_window = Window.partitionBy(*key).orderBy(*order_by)
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    local_sums = materialize(
        partitioned.withColumns(
            {name: sum_preceding(expr, local_window) for name, expr in exprs.items()}
        )
    )
    totals = local_sums.groupBy(*key).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    offsets = totals.select(
        *key,
        struct(
            *(sum_preceding(name, group_window).alias(name) for name in exprs)
        ).alias("_carried"),
    )
    running_totals = ((col(name) + col("_carried")[name]).alias(name) for name in exprs)
    return local_sums.join(materialize(offsets), key).select(
        *df.columns, *running_totals
    )
