"""Order-dependent operators that avoid sorting a whole table or group in a single task.

Rows are range-partitioned on the sort order, so a large group spans many evenly sized partitions.
Each partition is processed independently, and a few summary rows per partition are then used to
combine the results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from launchyard.sources.folders import ScratchDir

RANGE_ID = "_slice"

# Each logarithmic bucket spans a factor of e ** (1 / 64), about 1.6%.
_BUCKETS_PER_LOG = 64


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` and add the `RANGE_ID` column. Tied rows share a partition.

    Spark resamples the boundaries on each evaluation, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    scratch: ScratchDir,
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from `after + 1`, ordered by `order_by`, which must be unique."""
    # These ids are consecutive within a partition, so each partition only needs an offset.
    sorted_df = range_partition(df, order_by).sortWithinPartitions(*order_by)
    with_ids = scratch.keep(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    range_stats = sorted(
        with_ids.groupBy(RANGE_ID).agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][RANGE_ID] + 1 if range_stats else 1)
    for range_id, first_id, row_count in range_stats:
        offsets[range_id] = after + 1 - first_id
        after += row_count
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{RANGE_ID}]")
    return with_ids.withColumn(output_col, col(output_col) + offset).drop(RANGE_ID)


def lag_distinct_values(
    df: DataFrame, group: str, value: str, scratch: ScratchDir
) -> DataFrame:
    """Return `(group, previous, value)`: each distinct value and the group's next lower value."""
    distinct = df.select(group, value).distinct()
    range_window = Window.partitionBy(group, RANGE_ID).orderBy(value)
    lagged = scratch.keep(
        range_partition(distinct, [group, value]).withColumn(
            "previous", lag(value).over(range_window)
        )
    )
    bounds = lagged.groupBy(group, RANGE_ID).agg(
        F.min(value).alias(value), F.max(value).alias("_last")
    )
    prev_range_max = lag("_last").over(Window.partitionBy(group).orderBy(RANGE_ID))
    boundary_rows = bounds.select(group, prev_range_max.alias("previous"), value)
    return boundary_rows.unionByName(lagged.dropna(subset="previous").drop(RANGE_ID))


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Return `(group, median)` of a non-negative `value`, ignoring null groups and null values.

    A logarithmic histogram, with at most a few thousand buckets per group, locates the buckets
    containing the two middle ranks. Only the distinct values in those buckets are then sorted.
    """
    bucket = floor(log1p(value) * _BUCKETS_PER_LOG).alias("band")
    bucketed = df.dropna(subset=value).select(group, bucket, value)
    contains_median = expr("upto >= total / 2 AND upto - count <= total / 2")
    group_window = Window.partitionBy(group)
    median_buckets = (
        bucketed.groupBy(group, "band")
        .count()
        .withColumn("upto", F.sum("count").over(group_window.orderBy("band")))
        .withColumn("total", F.sum("count").over(group_window))
        .where(contains_median)
        .selectExpr(group, "band", "upto - count AS below", "total")
    )
    bucket_window = Window.partitionBy(group, "band").orderBy(value)
    return (
        bucketed.groupBy(group, "band", value)
        .count()
        .join(median_buckets, [group, "band"])
        .withColumn("upto", col("below") + F.sum("count").over(bucket_window))
        .where(contains_median)
        .groupBy(group)
        .agg(avg(value).alias("median"))
    )


def compute_streaks(
    df: DataFrame, group: str, order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Summarise each group's streaks of consecutive rows that satisfy `condition`.

    Returns the row count (`rows`), the `first` and `last` values of the leading sort column, and
    the lengths of the `longest` streak and the `current` streak (the one the group ends with).
    """
    group_window = Window.partitionBy(group).orderBy(RANGE_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Positions are relative to the whole group. A streak that spans partitions runs from the last
    # non-matching row of an earlier partition to the end of this partition's leading streak.
    partial_streaks = (
        _compute_partial_streaks(df, group, order_by, condition)
        .withColumn("upto", F.sum("rows").over(group_window))
        .withColumn("last_miss", expr("IF(tail < rows, upto - tail, 0)"))
        .withColumn(
            "earlier_miss", coalesce(F.max("last_miss").over(preceding_window), lit(0))
        )
    )
    return partial_streaks.groupBy(group).agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        expr("max(greatest(longest, upto - rows + head - earlier_miss)) AS longest"),
        expr("max(upto) - max(last_miss) AS current"),
    )


def _compute_partial_streaks(
    df: DataFrame, group: str, order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Summarise streaks per group and partition, including leading `head` and trailing `tail`."""
    range_window = Window.partitionBy(group, RANGE_ID).orderBy(*order_by)
    streak_id = count_if(~condition).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    streaks = (
        range_partition(df, [group, *order_by])
        .withColumn("misses", streak_id)
        .groupBy(group, RANGE_ID, "misses")
        .agg(
            count_if(condition).alias("length"),
            count("*").alias("rows"),
            F.min(order_by[0]).alias("first"),
            F.max(order_by[0]).alias("last"),
        )
    )
    return streaks.groupBy(group, RANGE_ID).agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("length").alias("longest"),
        expr("max(IF(misses = 0, length, 0)) AS head"),
        max_by("length", "misses").alias("tail"),
    )
