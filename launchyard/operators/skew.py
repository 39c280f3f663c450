"""Hot key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from launchyard.session import get_shuffle_partitions
from launchyard.sources.tables import fits_broadcast

# The sketch's count error is at most 3.5 / (items tracked) of the total row count.
_SKETCH_ERROR = 3.5
# Sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 512
# The smallest share that Spark's largest sketch can detect: half a partition out of 25,000.
_MIN_HOT_KEY_SHARE = 2e-5
# Use several salts per partition that a key would fill, since hashing distributes them unevenly.
_SALTS_PER_PARTITION = 4

# Maps each hot key's hash to the number of shuffle partitions its rows would fill.
HotKeys = dict[int, float]


def frequent_values(
    rows: DataFrame, value: Column, min_share: float, tolerance: float
) -> DataFrame:
    """Return `(value, approx_rows)` for values in at least `min_share` of the non-null rows.

    A fixed-size sketch is built in one pass, so no values are shuffled. The count error is at most
    `tolerance` times the row count, and values within that margin below the threshold may appear.
    """
    return _estimate_frequent_values(rows, value, min_share, tolerance).drop("total")


def _estimate_frequent_values(
    rows: DataFrame, value: Column, min_share: float, tolerance: float
) -> DataFrame:
    error = tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    max_tracked = max(top_k, math.ceil(_SKETCH_ERROR / error))
    sketches = (
        rows.select(value.alias("value"))
        .where("value IS NOT NULL")
        .groupBy(expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            expr("count(*) AS counted"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no group for empty input.
    merged = sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
        ),
        expr("sum(counted) AS total"),
    )
    estimates = merged.selectExpr("inline(top) AS (value, approx_rows)", "total")
    return estimates.where(f"approx_rows >= total * {min_share - error}D")


def _key_hash(key: Sequence[str]) -> str:
    """Build a SQL expression that hashes both the key's column names and its values."""
    return f"xxhash64('{' '.join(key)}', {', '.join(key)})"


def _key_hash_in(key: Sequence[str], hashes: Iterable[int]) -> str:
    return f"{_key_hash(key)} IN ({', '.join(f'{value}L' for value in hashes)})"


def find_hot_keys(rows: DataFrame, *keys: Sequence[str]) -> HotKeys:
    """Find, in one pass, the values of `keys` that would each fill at least half a partition."""
    num_partitions = get_shuffle_partitions(rows.sparkSession) * len(keys)
    min_share = max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    hashes = expr(f"explode(array({', '.join(map(_key_hash, keys))}))")
    estimates = _estimate_frequent_values(
        rows, hashes, min_share, min_share / 2
    ).collect()
    return {
        key_hash: num_partitions * count / total for key_hash, count, total in estimates
    }


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching hot keys, or None if there are none.

    A key is hot if it would fill at least half a shuffle partition. Null counts as a key. The
    predicate applies to any DataFrame with the same key columns and types.
    """
    hot_keys = find_hot_keys(rows, key)
    return expr(_key_hash_in(key, hot_keys)) if hot_keys else None


def _salt_count(key: Sequence[str], hot_keys: HotKeys) -> str:
    """Build SQL for a key's salt count: a power of two scaled to its frequency if hot, else 1."""
    hashes_by_count = defaultdict(list)
    for key_hash, num_partitions in hot_keys.items():
        hashes_by_count[
            2 ** int(_SALTS_PER_PARTITION * num_partitions).bit_length()
        ].append(key_hash)
    cases = (
        f"WHEN {_key_hash_in(key, hashes)} THEN {count}"
        for count, hashes in hashes_by_count.items()
    )
    return f"CASE {' '.join(cases)} ELSE 1 END"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    keys_from: DataFrame | Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one row per join key.

    The table is broadcast if it is small enough. Otherwise each hot key is salted: its rows are
    distributed by hashing the `spread_by` expression, and its lookup row is replicated per salt.
    Pass `keys_from` to detect hot keys in a DataFrame that has the same keys but is cheaper to
    scan, or pass a callable returning them so that several joins share one detection pass.
    `how` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), [*key], how)
    source = rows if keys_from is None else keys_from
    hot_keys = find_hot_keys(source, key) if isinstance(source, DataFrame) else source()
    if not hot_keys:
        return rows.join(table, [*key], how)
    num_salts = _salt_count(key, hot_keys)
    salted_rows = rows.withColumn(
        "_salt", expr(f"pmod(hash({spread_by}), {num_salts})")
    )
    salted_table = table.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return salted_rows.join(salted_table, [*key, "_salt"], how).drop("_salt")
