"""Validate pages and records before loading, and quarantine rejects with their reasons."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from launchyard.feed.pages import validate_pages
from launchyard.feed.records import (
    convert_records,
    read_distinct_records,
    deduplicate_records,
)
from launchyard.functions.conversions import validation_errors, is_invalid
from launchyard.functions.paging import first_ordinal
from launchyard.model import FEED_PAGES, LAUNCH_RECORDS
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir, materialize_partitions
from launchyard.sources.page_files import read_distinct_pages
from launchyard.sources.tables import fits_broadcast
from launchyard.sources.warehouse import Warehouse

REJECTED_PAGES = FEED_PAGES.extended(
    "rejected_pages", reason="string", faults="array<string>"
)
REJECTED_RECORDS = LAUNCH_RECORDS.extended("rejected_records", reasons="string")
VALIDATED_PAGES = REJECTED_PAGES.extended(
    "screened_pages",
    records="int",
    faulty_records="int",
    first_faulty_position="int",
    accepted="boolean",
)
VALIDATED_RECORDS = REJECTED_RECORDS.extended("screened_records", accepted="boolean")

# Whether an invalid record causes its whole page or only that record to be rejected.
RejectLevel = Literal["page", "record"]
_KEY_BY_REJECT_LEVEL = {"page": "page_no", "record": "seq"}

# Rejection reason for a valid record on a rejected page.
INVALID_PAGE_REASON = "page:faulty_record"


class ValidatedRecords(NamedTuple):
    """`accepted` is converted and may contain duplicates; `rejected` is raw, with `reasons`."""

    accepted: DataFrame
    rejected: DataFrame


class ValidatedPages(NamedTuple):
    """Converted `records` of accepted pages, `rejected` pages, and per-page results (`verdicts`).

    `ordinals` holds the minimum and maximum record ordinal, or None if there are no records.
    """

    records: DataFrame
    rejected: DataFrame
    verdicts: DataFrame
    ordinals: tuple[int, int] | None
    has_pages: bool
    has_rejected: bool


def validate_raw_records(
    records: DataFrame, scratch: ScratchDir, reject_level: RejectLevel = "page"
) -> ValidatedRecords:
    """Validate raw records and split them into accepted and rejected.

    Usually only the keys of rejected pages or records are materialized, and each downstream table
    load reads just the input columns it needs. If there are too many keys to broadcast, the join
    result is also materialized, so the records are shuffled once instead of once per table.
    """
    join_key = _KEY_BY_REJECT_LEVEL[reject_level]
    rejected_keys = scratch.keep(
        records.where(is_invalid()).selectExpr(join_key, "true AS is_bad").distinct()
    )
    # Salt with the partition id too, since duplicate records differ only in their input partition.
    flagged = lookup(
        records,
        rejected_keys,
        [join_key],
        spread_by="struct(seq, spark_partition_id())",
    )
    if not fits_broadcast(rejected_keys):
        flagged = scratch.keep(flagged)
    rejected = deduplicate_records(flagged.where("is_bad")).selectExpr(
        *records.columns, f"{validation_errors()} AS reasons"
    )
    return ValidatedRecords(
        accepted=convert_records(flagged.where("is_bad IS NULL")),
        rejected=rejected.replace("", INVALID_PAGE_REASON, "reasons"),
    )


def validate_raw_pages(pages: DataFrame, scratch: ScratchDir) -> ValidatedPages:
    """Parse, validate and convert distinct pages in one pass, and stage them in columnar form.

    Each page produces a header row followed by its records. Header rows are written to a separate
    partition, so page-level queries do not need to scan the records.
    """
    entries = validate_pages(pages).selectExpr(
        "page_no",
        "fetched_at",
        "IF(reason IS NULL, NULL, body) AS body",
        "reason",
        "faults",
        "IF(reason IS NULL, records, 0) AS accepted",
        "posexplode(array_prepend(IF(reason IS NULL, results, array()), NULL)) AS (index, record)",
    )
    metadata_columns = [*REJECTED_PAGES.columns, "accepted", "index"]
    seq = when(col("index") > 0, first_ordinal() + (col("index") - 1))
    converted = convert_records(
        entries.select(*metadata_columns, seq.alias("seq"), "record.*"),
        *metadata_columns,
    )
    row_type = expr("IF(index = 0, 'pages', 'records')")
    staged = materialize_partitions(
        converted.withColumn("part", row_type), "part", scratch
    )
    records = staged["records"].where("seq IS NOT NULL").drop(*metadata_columns)
    rejected = (
        staged["pages"].where("reason IS NOT NULL").select(*REJECTED_PAGES.columns)
    )
    page_results = staged["pages"].select("page_no", "fetched_at", "reason")
    first_seq = when(col("accepted") > 0, first_ordinal())
    seq_bounds = F.min(first_seq), F.max(first_seq + (col("accepted") - 1))
    summary = staged["pages"].agg(*seq_bounds, count("*") > 0, count("reason") > 0)
    min_seq, max_seq, *page_flags = summary.first()
    ordinals = None if min_seq is None else (min_seq, max_seq)
    # Both hold a small fraction of each task's rows, so rebalance to avoid one small file per task.
    rebalanced = rejected.hint("rebalance"), page_results.hint("rebalance")
    return ValidatedPages(records, *rebalanced, ordinals, *page_flags)


def keep_rejected_records(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Append to the `rejected_records` table, skipping records saved by a previous run."""
    existing = warehouse.read(REJECTED_RECORDS)
    warehouse.append(
        REJECTED_RECORDS, rejected.join(existing, ["seq", "fetched_at"], "left_anti")
    )


def save_rejected_pages(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Append to the `rejected_pages` table, skipping pages saved by a previous run."""
    existing = warehouse.read(REJECTED_PAGES)
    warehouse.append(
        REJECTED_PAGES, rejected.join(existing, ["page_no", "fetched_at"], "left_anti")
    )


def reject_bad_pages(
    spark: SparkSession, source: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split a crawl into accepted and rejected pages, with the reason for each rejection.

    Complete pages are written in one pass to the `accepted=true` and `accepted=false` partitions
    of the `screened_pages` table.
    """
    validated = validate_pages(read_distinct_pages(spark, source))
    flagged = validated.withColumn("accepted", col("reason").isNull())
    written = Warehouse(spark, warehouse_dir).replace(
        VALIDATED_PAGES,
        flagged.select(*VALIDATED_PAGES.columns),
        partition_by="accepted",
    )
    return written.select(
        "page_no",
        "accepted",
        "reason",
        "records",
        "faulty_records",
        "first_faulty_position",
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine only the invalid records, with their reasons, instead of rejecting whole pages.

    Records are written unchanged, in one pass, to the `screened_records` table. Its
    `accepted=false` partition is the quarantine.
    """
    records = read_distinct_records(spark, data_dir)
    flagged = records.selectExpr("*", f"{validation_errors()} AS faults").selectExpr(
        *LAUNCH_RECORDS.columns,
        "nullif(faults, '') AS reasons",
        "faults = '' AS accepted",
    )
    written = Warehouse(spark, warehouse_dir).replace(
        VALIDATED_RECORDS, flagged, partition_by="accepted"
    )
    return written.select("seq", "page_no", "accepted", "reasons")
