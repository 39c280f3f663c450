"""Number the rows that share an id, so that no step has to process them as a single group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from launchyard.operators.ordered import add_row_numbers
from launchyard.operators.sieve import split_by_key_bitmap
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir


def number_duplicates(df: DataFrame, *order_by: str) -> DataFrame:
    """Add `copy`, a zero-based row number within each `doc_id`, sorted by `order_by`.

    Null ids form one group. Most rows with a unique id skip the shuffle. The rest are numbered
    across all partitions and materialized, so an id can have any number of rows and the numbering
    is stable.
    """
    scratch = ScratchDir(df.sparkSession)
    duplicate_ids = scratch.keep(df.groupBy("doc_id").count().where("count > 1"))
    if duplicate_ids.isEmpty():
        return df.selectExpr("*", "0L AS copy")
    candidates, unique_rows = split_by_key_bitmap(df, duplicate_ids, ["doc_id"])
    # The struct makes id equality null-safe. `_split` breaks ties so equal rows can span partitions.
    candidates = candidates.selectExpr(
        "*", "struct(doc_id) AS _id", "spark_partition_id() AS _split"
    )
    ranked = add_row_numbers(candidates, ["_id", *order_by, "_split"], "_rank", scratch)
    min_ranks = scratch.keep(ranked.groupBy("_id").agg(F.min("_rank").alias("_first")))
    numbered = lookup(ranked, min_ranks, ["_id"], "inner", spread_by="_rank")
    numbered = numbered.select(*df.columns, expr("_rank - _first AS copy"))
    return unique_rows.selectExpr("*", "0L AS copy").unionByName(numbered)
