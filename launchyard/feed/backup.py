"""Back up a crawl as JSON page files, from which the warehouse can be rebuilt at any time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    from_json,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
)

from launchyard.feed.pages import RECORD_TYPE
from launchyard.feed.records import deduplicate_records
from launchyard.functions.paging import first_ordinal, last_ordinal
from launchyard.model import LAUNCH_RECORDS, RECORD
from launchyard.operators.ordered import add_row_numbers
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir
from launchyard.sources.named_files import write_lists, write_long_lists
from launchyard.sources.page_files import (
    ARCHIVE,
    EXPORT,
    relative_page_path,
    read_page_files,
    read_pages,
    write_page_files,
)
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse

# The number of records per page is unbounded. Skewed pages, from about 100x the typical size,
# are written and read in parallel across tasks.
_HUGE_PAGE_RECORDS = 10_000
_MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024


def write_archive(warehouse: Warehouse, pages_df: DataFrame) -> str:
    """Replace the warehouse archive with the given pages and return the output directory."""
    with warehouse.versions(ARCHIVE).next_version() as output_dir:
        write_page_files(pages_df, output_dir)
    return output_dir


def export_records(
    warehouse: Warehouse, records_df: DataFrame, huge_page: int = _HUGE_PAGE_RECORDS
) -> str:
    """Replace the warehouse export with the records as JSON pages and return its directory.

    Records are streamed to their files one per line, so a full page is never held in memory.
    """
    record_json = to_json(struct(*RECORD.columns), {"ignoreNullFields": "false"})
    entries_df = deduplicate_records(records_df).select(
        "page_no",
        relative_page_path(),
        col("seq").alias("order"),
        record_json.alias("item"),
    )
    page_sizes_df = (
        records_df.select("page_no", "seq").distinct().groupBy("page_no").count()
    )
    feed_count, max_page_size = page_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    envelope = f'{{"count":{feed_count},"results":[', "]}"
    with ScratchDir(warehouse.spark) as scratch, warehouse.versions(
        EXPORT
    ).next_version() as output_dir:
        if max_page_size and max_page_size >= huge_page:
            skewed_pages_df = scratch.keep(
                page_sizes_df.where(col("count") >= huge_page)
            )
            join_skewed_pages = partial(
                lookup, entries_df, skewed_pages_df, ["page_no"], spread_by="order"
            )
            write_long_lists(join_skewed_pages("left_semi"), *envelope, output_dir)
            entries_df = join_skewed_pages("left_anti")
        write_lists(entries_df, *envelope, output_dir)
    return output_dir


def read_export(
    spark: SparkSession,
    export_dir: str,
    largest_whole_file: int = _MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return `(file_name, position, feed_count, record)` for every record in an export.

    Files up to `largest_whole_file` bytes are parsed whole, and larger files line by line.
    """
    is_small = col("_metadata.file_size") <= largest_whole_file
    pages_df = spark.read.text(export_dir, wholetext=True, recursiveFileLookup=True)
    parsed_page = from_json("value", f"count bigint, results array<{RECORD_TYPE}>")
    records_df = (
        pages_df.where(is_small)
        .select("_metadata.file_name", parsed_page.alias("page"))
        .selectExpr(
            "file_name",
            "page.count",
            "posexplode_outer(page.results) AS (index, record)",
        )
        .selectExpr(
            "file_name", "index + 1 AS position", "count AS feed_count", "record"
        )
    )
    lines_df = spark.read.text(export_dir, recursiveFileLookup=True).where(~is_small)
    return (
        records_df
        if lines_df.isEmpty()
        else records_df.unionByName(_parse_record_lines(lines_df))
    )


def _parse_record_lines(lines_df: DataFrame) -> DataFrame:
    positioned_df = lines_df.where("value <> ']}'").selectExpr(
        "value",
        "_metadata.file_name",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS id) AS place",
    )
    numbered_df = add_row_numbers(
        positioned_df, ["file_name", "place"], "line", ScratchDir(lines_df.sparkSession)
    )
    is_header = col("value").startswith('{"count"')
    headers_df = numbered_df.where(is_header).selectExpr(
        "file_name",
        "line AS first_line",
        "bigint(regexp_substr(value, '[0-9]+')) AS feed_count",
    )
    return lookup(
        numbered_df.where(~is_header), headers_df, ["file_name"], spread_by="line"
    ).select(
        "file_name",
        expr("int(line - first_line) AS position"),
        "feed_count",
        from_json(btrim("value", lit(",")), RECORD_TYPE).alias("record"),
    )


def archive_pages(
    spark: SparkSession, source: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Back up every raw page byte for byte, and list the files with their sizes and checksums."""
    archive_dir = write_archive(
        Warehouse(spark, warehouse_dir), read_pages(spark, source)
    )
    return read_page_files(spark, archive_dir).select(
        "page_no",
        "file_name",
        first_ordinal().alias("first_id"),
        last_ordinal().alias("last_id"),
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def export_record_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Serialize parsed records to replayable page files and read them back."""
    records_df = read_table(spark, data_dir, LAUNCH_RECORDS)
    export_dir = export_records(Warehouse(spark, warehouse_dir), records_df)
    return read_export(spark, export_dir).selectExpr(
        "file_name",
        "position",
        "feed_count",
        "record.name",
        "record.net",
        "record.rocket.id AS rocket_id",
        "record.mission.description AS mission_description",
        "record.pad.latitude",
        "record.mission IS NOT NULL AS has_mission",
    )
