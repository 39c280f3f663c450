"""Build SCD Type 2 validity periods from timestamped state observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from launchyard.operators.ordered import RANGE_ID, range_partition
from launchyard.sources.folders import ScratchDir


def periods(
    observations: DataFrame,
    key: Sequence[str],
    is_hot: Column | None,
    scratch: ScratchDir,
) -> DataFrame:
    """Merge consecutive observations with the same `state` into versioned periods.

    The input must have a non-null key, `state` and a `valid_from` that is unique per key. The
    output keeps each period's first row and adds a 1-based `version` and `valid_to`, which is null
    for the current period. Keys matching `is_hot` are range-partitioned and their results merged.
    """
    if is_hot is None:
        return _detect_state_changes(observations, key)
    partitioned = range_partition(observations.where(is_hot), [*key, "valid_from"])
    hot_periods = _merge_periods_across_ranges(
        scratch.keep(_detect_state_changes(partitioned, [*key, RANGE_ID])), key
    )
    return _detect_state_changes(observations.where(~is_hot), key).unionByName(
        hot_periods
    )


def _detect_state_changes(
    observations: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy("valid_from")
    return (
        observations.withColumn(
            "repeats", lag("state").over(window).eqNullSafe(col("state"))
        )
        .where("NOT repeats")
        .drop("repeats")
        .withColumn("version", row_number().over(window))
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def _merge_periods_across_ranges(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge periods that span partition boundaries, then adjust `version` and `valid_to`."""
    range_stats = changes.groupBy(*key, RANGE_ID).agg(
        count("*").alias("periods"),
        min_by(struct("state", "valid_from", "valid_to"), "version").alias("head"),
        max_by("state", "version").alias("last_state"),
    )
    asc_window = Window.partitionBy(*key).orderBy(RANGE_ID)
    desc_window = Window.partitionBy(*key).orderBy(desc(RANGE_ID))
    is_continuation = lag("last_state").over(asc_window).eqNullSafe(col("head.state"))
    cumulative_periods = F.sum(expr("periods - int(continues)")).over(asc_window)
    first_change = expr("IF(continues, head.valid_to, head.valid_from)")
    next_change = F.min(first_change).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustments = range_stats.withColumn("continues", is_continuation).select(
        *key,
        RANGE_ID,
        "continues",
        (cumulative_periods - col("periods")).alias("shift"),
        next_change.alias("next_change"),
    )
    return (
        changes.join(adjustments, [*key, RANGE_ID])
        .where("version > 1 OR NOT continues")
        .withColumn("version", expr("int(version + shift)"))
        .withColumn("valid_to", coalesce("valid_to", "next_change"))
        .drop(RANGE_ID, "continues", "shift", "next_change")
    )
