"""Deduplicate by selecting the first or last row per key.

These operators use aggregates rather than window functions, so partial aggregation reduces the
rows before the shuffle and hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def _pick(
    df: DataFrame,
    key: Sequence[str],
    agg_func: str,
    order_by: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    value_cols = [
        column for column in df.columns if column not in key and column not in aggs
    ]
    selected_row = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _chosen"
    )
    grouped = df.groupBy(*key).agg(
        selected_row, *(aggs[name].alias(name) for name in aggs)
    )
    columns = dict.fromkeys([*df.columns, *aggs])
    return grouped.selectExpr(
        *(f"_chosen.{c} AS {c}" if c in value_cols else c for c in columns)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by` (nulls first), plus any aggregates in `aggs`."""
    return _pick(df, key, "min_by", order_by, aggs)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls first), plus any aggregates in `aggs`."""
    return _pick(df, key, "max_by", order_by, aggs)
