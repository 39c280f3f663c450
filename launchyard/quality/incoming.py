"""Data quality checks on incoming records, to be run before they are loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from launchyard.feed.records import get_valid_records, deduplicate_records
from launchyard.functions.conversions import converted, is_missing, invalid_values
from launchyard.model import (
    DIMENSIONS,
    LAUNCH_NATURAL_KEY,
    LAUNCH_RECORDS,
    LAUNCHES,
    MISSION_ID,
    MISSIONS,
    Field,
)
from launchyard.operators.star import (
    count_keys,
    unpivot_dimension_keys,
    read_dimension_keys,
    union_all,
)
from launchyard.sources.tables import read_table, read_tables


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that are malformed or exceed their target column's length limit."""
    records = read_table(spark, data_dir, LAUNCH_RECORDS)
    return records.selectExpr("seq", f"inline({invalid_values()})").distinct()


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate keys that a plain append would leave in each dimension."""
    read = partial(read_table, spark, data_dir)
    key_exprs = [converted(dimension.fields[0]) for dimension in DIMENSIONS]
    records = read(LAUNCH_RECORDS).selectExpr(
        "seq", *key_exprs, f"{is_missing(MISSION_ID)} no_mission"
    )
    incoming_keys = (
        records.distinct()
        .select(unpivot_dimension_keys(DIMENSIONS), "no_mission")
        .where(f"NOT (no_mission AND table_name = '{MISSIONS.name}')")
    )
    return (
        count_keys(
            stored_rows=read_dimension_keys(read, DIMENSIONS),
            incoming_rows=incoming_keys,
        )
        .where("key_value IS NULL OR stored_rows + incoming_rows > 1")
        .selectExpr(
            "table_name",
            "key_value",
            "IF(key_value IS NULL, 'null_key', 'repeated_key') AS problem",
            "stored_rows",
            "incoming_rows",
        )
    )


def _comparable_text(field: Field) -> str:
    # Adding zero normalizes -0.0 to 0.0, so the two still compare equal as strings.
    return (
        f"string({field.name} + 0F)"
        if field.type == "float"
        else f"string({field.name})"
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension keys with conflicting values in the feed. A load keeps only the first."""
    stack_args = [
        f"'{table.name}', {table.key}, '{field.name}', {_comparable_text(field)}"
        for table in DIMENSIONS
        for field in table.fields[1:]
    ]
    group_cols = ["table_name", "key_value", "column_name"]
    value_counts = (
        deduplicate_records(
            get_valid_records(read_table(spark, data_dir, LAUNCH_RECORDS))
        )
        .selectExpr(
            "seq",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({', '.join(group_cols)}, value)",
        )
        .dropna(subset="key_value")
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("records"), F.min("seq").alias("seq"))
    )
    return (
        value_counts.groupBy(*group_cols)
        .agg(
            count("*").alias("distinct_values"),
            F.min("seq").alias("first_seq"),
            (F.sum("records") - min_by("records", "seq")).alias("differing_records"),
        )
        .where("distinct_values > 1")
    )


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a new crawl with the stored launches: new, changed, unchanged or stored only.

    The comparison uses the most recently updated version of each launch on both sides.
    """
    records, launches = read_tables(spark, data_dir, LAUNCH_RECORDS, LAUNCHES)

    def select_versions(df: DataFrame, arrival_col: str, alias: str) -> DataFrame:
        version_expr = f"struct(last_updated_api, {arrival_col} AS arrival, status_id, launch_time)"
        keyed_rows = df.dropna(subset=LAUNCH_NATURAL_KEY)
        return keyed_rows.selectExpr(*LAUNCH_NATURAL_KEY, f"{version_expr} AS {alias}")

    feed_versions = select_versions(get_valid_records(records), "seq", "feed")
    stored_versions = select_versions(launches, "launch_id", "held")
    by_launch = union_all([feed_versions, stored_versions]).groupBy(*LAUNCH_NATURAL_KEY)
    return by_launch.agg(
        F.max("feed").alias("feed"), F.max("held").alias("held")
    ).selectExpr(
        *LAUNCH_NATURAL_KEY,
        """CASE WHEN held IS NULL THEN 'new'
                WHEN feed IS NULL THEN 'stored_only'
                WHEN held.status_id <=> feed.status_id AND held.launch_time <=> feed.launch_time
                THEN 'unchanged'
                ELSE 'changed' END AS change""",
        "held.status_id AS stored_status_id",
        "feed.status_id AS feed_status_id",
        "held.launch_time AS stored_launch_time",
        "feed.launch_time AS feed_launch_time",
    )
