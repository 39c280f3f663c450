"""Prefilter large tables with a broadcast bitmap so that only candidate rows are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from launchyard.operators.picking import last_per_key
from launchyard.sources.tables import broadcast_limit

_BYTES_PER_SLOT = 16


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that cannot.

    Keys are hashed into a bitmap capped at the session's broadcast threshold. As with a Bloom
    filter, false positives increase as the bitmap fills. If broadcasting is disabled, every row is
    a possible match. The key columns must have the same types in both DataFrames.
    """
    num_slots = broadcast_limit(df.sparkSession) // _BYTES_PER_SLOT
    if num_slots < 1:
        return df, df.where("false")
    key_hash = f"xxhash64({', '.join(key)})"
    slot = f"pmod(shiftright({key_hash}, 6), {num_slots}L)"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(expr(f"{slot} AS _slot")).agg(
        expr(f"bit_or({bit}) AS _bits")
    )
    may_match = expr(f"(coalesce(_bits, 0) & {bit}) <> 0")

    def filter_by_bitmap(how: str, condition: Column) -> DataFrame:
        joined = df.join(broadcast(bitmap), expr(f"_slot = {slot}"), how)
        return joined.where(condition).drop("_slot", "_bits")

    # The inner join lets Spark skip the scan for possible matches once it finds the bitmap empty.
    return filter_by_bitmap("inner", may_match), filter_by_bitmap("left", ~may_match)


def deduplicate_wide_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `last_per_key`, optimised for wide, materialised rows with few duplicates.

    Duplicate keys are found from the key columns alone, and only candidate rows are shuffled.
    """
    duplicate_keys = df.groupBy(*key).count().where("count > 1")
    candidate_df, unique_df = split_by_key_bitmap(df, duplicate_keys, key)
    return unique_df.unionByName(last_per_key(candidate_df, key, order_by))
