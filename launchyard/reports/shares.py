"""Top-N rankings with each row's share of the total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number


def top_with_share(counts: DataFrame, tiebreak_col: str, top_n: int) -> DataFrame:
    """Return the `top_n` rows by `total_launches`, adding `place`, `share` and `cumulative_share`.

    `place` is the first column. Ties are broken by `tiebreak_col` ascending, with nulls last.
    """
    sort_cols = [desc("total_launches"), asc_nulls_last(tiebreak_col)]
    grand_total = counts.agg(F.sum("total_launches")).scalar()
    top_rows = (
        counts.withColumn("grand_total", grand_total).orderBy(*sort_cols).limit(top_n)
    )
    rank_window = Window.partitionBy("grand_total").orderBy(*sort_cols)
    running_total = F.sum("total_launches").over(rank_window)
    return top_rows.select(
        row_number().over(rank_window).alias("place"),
        *counts.columns,
        (col("total_launches") / col("grand_total")).alias("share"),
        (running_total / col("grand_total")).alias("cumulative_share"),
    )
