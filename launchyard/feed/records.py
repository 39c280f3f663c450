"""Process raw records: rows of `(seq, page_no, fetched_at)` plus nested string fields.

`seq` is a record's ordinal in its crawl and the deduplication key. A record is *invalid* if a value
violates its column's type or length limit, or a required ID is missing. Otherwise it is *valid*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchyard.functions.clock import ceil_to_second
from launchyard.functions.conversions import converted, is_invalid
from launchyard.model import LAUNCH_NATURAL_KEY, LAUNCH_RECORDS, LEAF_FIELDS
from launchyard.operators.picking import last_per_key
from launchyard.operators.sieve import deduplicate_wide_rows
from launchyard.sources.tables import read_table


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    return records_df.dropDuplicates(["seq"])


def read_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate raw records, shuffling only those that have duplicates."""
    return deduplicate_wide_rows(
        read_table(spark, data_dir, LAUNCH_RECORDS), ["seq"], ["fetched_at"]
    )


def convert_records(records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten to `seq`, typed leaf fields and the load timestamp, plus any `passthrough_cols`."""
    load_timestamp_expr = f"{ceil_to_second('fetched_at')} AS last_updated_db"
    return records_df.selectExpr(
        "seq", *map(converted, LEAF_FIELDS), load_timestamp_expr, *passthrough_cols
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return valid records as typed rows. Duplicates are kept, as most callers are unaffected."""
    return convert_records(records_df.where(f"NOT {is_invalid()}"))


def newest_versions(converted_records: DataFrame) -> DataFrame:
    """Return the latest record per non-null launch natural key, breaking ties by highest `seq`."""
    keyed_df = converted_records.dropna(subset=LAUNCH_NATURAL_KEY)
    return last_per_key(keyed_df, LAUNCH_NATURAL_KEY, ["last_updated_api", "seq"])


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct raw record to a flat, typed row with a load timestamp.

    Empty strings, 'NaN' coordinates and values that fail to cast become null. Invalid records are
    kept, which makes this useful for exploring a crawl before deciding how to load it.
    """
    return convert_records(read_distinct_records(spark, data_dir))
