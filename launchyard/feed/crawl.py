"""Inspect a crawl before loading: landed pages, missing pages and pagination links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract

from launchyard.feed.pages import flatten, read_envelopes
from launchyard.functions.paging import first_ordinal, last_ordinal
from launchyard.model import PAGE_SIZE, REQUESTS_PER_HOUR
from launchyard.operators.graph import find_terminal_nodes
from launchyard.operators.ordered import lag_distinct_values
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir
from launchyard.sources.page_files import read_distinct_pages, read_pages
from launchyard.sources.tables import repartition_if_few_splits

_URL_OFFSET_PATTERN = r"offset=(\d{1,18})\z"


def _read_distinct_envelopes(spark: SparkSession, source: str) -> DataFrame:
    """Return one envelope per page, deduplicating after parsing to avoid shuffling page bodies."""
    return read_envelopes(
        repartition_if_few_splits(read_pages(spark, source))
    ).distinct()


def scan_pages(spark: SparkSession, source: str) -> DataFrame:
    """Classify pages as readable, malformed or error responses, with envelopes where readable."""
    return _read_distinct_envelopes(spark, source).drop("has_next")


def flatten_records(spark: SparkSession, source: str) -> DataFrame:
    """Flatten pages to one row per record, with the 25 stored leaf fields as raw strings."""
    return flatten(read_distinct_pages(spark, source))


def _read_landed_pages(spark: SparkSession, source: str) -> tuple[DataFrame, int, int]:
    """Return the landed pages with `found_records`, plus the feed's record and page counts."""
    envelopes_df = _read_distinct_envelopes(spark, source).selectExpr(
        "page_no", "feed_count", "records AS found_records", "true AS landed"
    )
    landed_df = ScratchDir(spark).keep(envelopes_df)
    feed_size = max(landed_df.agg(F.max("feed_count")).first()[0] or 0, 0)
    return landed_df, feed_size, (feed_size + PAGE_SIZE - 1) // PAGE_SIZE


def _expected_record_count(feed_size: int, page_no_col: str) -> str:
    """Build a SQL expression for a page's expected record count."""
    return f"int(least({feed_size} - ({page_no_col} - 1) * {PAGE_SIZE}, {PAGE_SIZE}))"


def page_manifest(spark: SparkSession, source: str) -> DataFrame:
    """List the pages required for a full load, flagging missing pages and record count mismatches.

    The feed grows during a crawl, so its size is the maximum count reported by any page.
    """
    landed_df, feed_size, page_count = _read_landed_pages(spark, source)
    expected_df = spark.range(1, page_count + 1).selectExpr(
        "id AS page_no", f"{_expected_record_count(feed_size, 'id')} AS due"
    )
    state_expr = """CASE WHEN landed IS NULL THEN 'missing'
                    WHEN found_records IS NULL THEN 'unreadable'
                    WHEN due IS NULL THEN 'unexpected'
                    WHEN found_records < due THEN 'short'
                    WHEN found_records > due THEN 'oversized'
                    ELSE 'complete' END"""
    return expected_df.join(landed_df, "page_no", "full").select(
        "page_no",
        first_ordinal().alias("first_id"),
        last_ordinal().alias("last_id"),
        coalesce("due", lit(0)).alias("expected_records"),
        "found_records",
        expr(state_expr).alias("state"),
    )


def follow_next_links(spark: SparkSession, source: str) -> DataFrame:
    """Follow `next` links from each readable page and report where the chain terminates.

    `ending` is 'end' for a page with no link, 'broken' for a link that does not resolve to a
    readable page, and 'loop' if the chain enters a cycle.
    """
    scratch = ScratchDir(spark)
    offset = regexp_extract("next_url", _URL_OFFSET_PATTERN, 1).try_cast("bigint")
    pages_df = scratch.keep(
        _read_distinct_envelopes(spark, source)
        .where("records IS NOT NULL")
        .withColumn("skipped", offset)
        .selectExpr(
            "page_no AS node",
            f"IF(skipped % {PAGE_SIZE} = 0, skipped div {PAGE_SIZE} + 1, NULL) AS named",
            "has_next",
        )
    )
    targets_df = pages_df.selectExpr("node AS named", "node AS target")
    terminal_nodes_df = find_terminal_nodes(
        lookup(pages_df, targets_df, ["named"], spread_by="node"), scratch
    )
    end_states_df = pages_df.selectExpr(
        "node AS last", "IF(has_next, 'broken', 'end') AS ending"
    )
    return lookup(
        terminal_nodes_df, end_states_df, ["last"], spread_by="node"
    ).selectExpr(
        "node AS page_no",
        "coalesce(ending, 'loop') AS ending",
        "last AS last_page_no",
        "hops",
    )


def recrawl_plan(
    spark: SparkSession, source: str, requests_per_hour: int = REQUESTS_PER_HOUR
) -> DataFrame:
    """List the page ranges to backfill, so a crawl can be repaired without restarting it.

    A page is included if it is missing, unreadable or has the wrong record count. Each range has
    the `first_offset` to request and the `hours` needed to fetch it at the feed's rate limit.
    """
    landed_df, feed_size, page_count = _read_landed_pages(spark, source)
    is_complete = f"found_records = {_expected_record_count(feed_size, 'page_no')}"
    complete_df = landed_df.where(
        f"IF(page_no BETWEEN 1 AND {page_count}, {is_complete}, false)"
    )
    # Find gaps between complete pages, with a sentinel at each end, so missing pages need no rows.
    sentinels_df = spark.sql(f"SELECT explode(array(0L, {page_count + 1}L))")
    boundaries_df = (
        complete_df.select("page_no").union(sentinels_df).withColumn("crawl", lit(0))
    )
    last_id_expr = (
        f"IF(last_page_no = {page_count}, {feed_size}, last_page_no * {PAGE_SIZE})"
    )
    return (
        lag_distinct_values(boundaries_df, "crawl", "page_no", ScratchDir(spark))
        .where("page_no > previous + 1")
        .selectExpr(
            "previous + 1 AS first_page_no",
            "page_no - 1 AS last_page_no",
            f"previous * {PAGE_SIZE} AS first_offset",
            f"{last_id_expr} - first_offset AS expected_records",
            f"(last_page_no - previous) / {requests_per_hour} AS hours",
        )
    )
