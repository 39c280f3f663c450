"""Launch change history, derived from the record versions in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchyard.feed.records import convert_records, get_valid_records
from launchyard.model import LAUNCH_NATURAL_KEY, LAUNCH_RECORDS
from launchyard.operators.periods import periods
from launchyard.operators.picking import last_per_key
from launchyard.operators.skew import build_hot_key_predicate
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table


def launch_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each launch's status and planned time history as contiguous SCD Type 2 periods."""
    records = read_table(spark, data_dir, LAUNCH_RECORDS)
    version_key = [*LAUNCH_NATURAL_KEY, "valid_from"]
    updates = get_valid_records(records).selectExpr(
        *LAUNCH_NATURAL_KEY,
        "last_updated_api AS valid_from",
        "struct(status_id, launch_time) AS state",
        "seq",
    )
    deduplicated = last_per_key(
        updates.dropna(subset=version_key), version_key, ["seq"]
    )
    is_hot_key = build_hot_key_predicate(
        convert_records(records).dropna(subset=LAUNCH_NATURAL_KEY), LAUNCH_NATURAL_KEY
    )
    return periods(
        deduplicated, LAUNCH_NATURAL_KEY, is_hot_key, ScratchDir(spark)
    ).select(*LAUNCH_NATURAL_KEY, "version", "state.*", "valid_from", "valid_to")
