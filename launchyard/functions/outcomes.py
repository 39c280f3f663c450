"""Launch status predicates and the outcome aggregates used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, year

from launchyard.model import COMPLETED_STATUSES, FAILED_STATUSES, SUCCESSFUL_STATUSES


def status_in(statuses: tuple[int, ...]) -> str:
    """Return a portable SQL predicate that matches the given statuses."""
    return f"status_id IN ({', '.join(map(str, statuses))})"


def is_successful() -> Column:
    return col("status_id").isin(*SUCCESSFUL_STATUSES)


def is_failed() -> Column:
    return col("status_id").isin(*FAILED_STATUSES)


def is_completed() -> Column:
    return col("status_id").isin(*COMPLETED_STATUSES)


def launch_year() -> Column:
    return year("launch_time").alias("year")


def outcome_counts() -> list[Column]:
    """Return the `successful_launches` and `failed_launches` aggregates."""
    return [
        count_if(is_successful()).alias("successful_launches"),
        count_if(is_failed()).alias("failed_launches"),
    ]


def sum_counts(*count_cols: str) -> list[Column]:
    """Return aggregates that sum partial counts, preserving their column names."""
    return [F.sum(col_name).alias(col_name) for col_name in count_cols]


def truncated_percent(part: str, total: str) -> Column:
    """Return a percentage truncated to an integer (2 of 3 is 66), or null if the total is 0."""
    return expr(f"{part} * 100 div nullif({total}, 0)")
