"""Read and write folders of raw pages, stored as one JSON file per page.

The writer buckets files into subfolders and records each page's fetch time in an index. Pages
without an index entry use the file modification time instead. Files are listed and read on the
executors, so the same reader scales to any folder size. If a page was fetched more than once, the
latest fetch is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, expr

from launchyard.functions.clock import to_utc_ntz
from launchyard.functions.paging import (
    FILE_NAME_GLOB,
    page_file_name,
    parse_page_number,
)
from launchyard.model import FEED_PAGES
from launchyard.operators.picking import last_per_key
from launchyard.operators.sieve import deduplicate_wide_rows
from launchyard.session import run_concurrently
from launchyard.sources.folders import ScratchDir, VersionedFolder, exists, qualify_path
from launchyard.sources.named_files import Batches, open_folder, read_files, write_texts
from launchyard.sources.tables import LATE_FILE_OPTIONS, read_table, table_path

# Warehouse folders that store versioned page files.
ARCHIVE = "page_archive"
EXPORT = "page_export"

# About 200 MB of pages: a reasonable task size, and few enough entries for any file system.
_PAGES_PER_SUBFOLDER = 2_000
_INDEX = "_index/pages"
_INDEX_SCHEMA = "page_no bigint, fetched_at timestamp_ntz"

_ENTRIES = "path string, is_file boolean, size bigint, millis bigint"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "millis": pa.int64(),
    }
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": FILE_NAME_GLOB}
_FILE_COLUMNS = [
    "_metadata.file_name",
    "modificationTime AS modified",
    "string(content) AS body",
]


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read a crawl's pages from its `feed_pages` table, falling back to its page files.

    Rows with the same page number are duplicates.
    """
    if has_page_table(spark, source):
        return read_table(spark, source, FEED_PAGES)
    return read_page_files(spark, resolve_page_folder(spark, source)).select(
        *FEED_PAGES.columns
    )


def read_distinct_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read pages like `read_pages`, deduplicated to one row per page."""
    pages = read_pages(spark, source)
    return get_latest_fetches(pages) if has_page_table(spark, source) else pages


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each page. Only the bodies of duplicated pages are shuffled."""
    return deduplicate_wide_rows(pages, ["page_no"], ["fetched_at"])


def has_page_table(spark: SparkSession, source: str) -> bool:
    return exists(spark, table_path(spark, source, FEED_PAGES))


def resolve_page_folder(spark: SparkSession, source: str) -> str:
    """Return the path of a warehouse's current archive or export, falling back to `source`."""
    roots = [f"{source}/{ARCHIVE}", f"{source}/{EXPORT}"]
    if source.rstrip("/").endswith((ARCHIVE, EXPORT)):
        roots = [source]
    return next(
        filter(None, (VersionedFolder(spark, root).current() for root in roots)), source
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one `(page_no, fetched_at, body, file_name)` row per page, including empty files."""
    return open_page_files(list_page_files(spark, folder), folder)


def list_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(page_no, fetched_at, file_name, path, size)` for each page's latest file.

    A single task lists the top-level folder, then its subfolders are listed in parallel.
    """
    folder = qualify_path(spark, folder)
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")

    def expand_folders(batches: Batches) -> Batches:
        filesystem, root = open_folder(folder)
        for batch in batches:
            yield batch.filter(batch["is_file"]).cast(_ENTRY_SCHEMA)
            for entry in batch.to_pylist():
                if not entry["is_file"]:
                    yield from _list_entries(
                        filesystem, root, entry["path"]
                    ).to_batches(_PAGES_PER_SUBFOLDER)

    root_entry = spark.sql(
        "SELECT '' AS path, false AS is_file, 0L AS size, 0L AS millis"
    )
    top_level_entries = root_entry.mapInArrow(expand_folders, _ENTRIES).repartition(
        _get_default_parallelism(spark), "path"
    )
    files = top_level_entries.mapInArrow(expand_folders, _ENTRIES).selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "timestamp_millis(millis) AS modified",
        "path",
        "size",
    )
    return last_per_key(
        _parse_page_file_names(files, folder),
        ["page_no"],
        ["fetched_at", "modified", "path"],
    )


def open_page_files(file_listing: DataFrame, folder: str) -> DataFrame:
    """Read pages for rows from `list_page_files`. A file is opened only if its body is used."""
    spark, folder = file_listing.sparkSession, qualify_path(
        file_listing.sparkSession, folder
    )

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root = open_folder(folder)
        for paths in batches:
            yield from read_files(
                filesystem, (f"{root}/{path}" for path in paths.to_pylist())
            )

    file_listing = ScratchDir(spark).keep(file_listing)
    num_partitions = max(
        _get_default_parallelism(spark), file_listing.count() // _PAGES_PER_SUBFOLDER
    )
    return file_listing.repartition(num_partitions, "page_no").select(
        "page_no",
        "fetched_at",
        read_content("path").cast("string").alias("body"),
        "file_name",
    )


def stream_page_files(
    spark: SparkSession, folder: str, pages_per_batch: int
) -> DataFrame:
    """Stream a folder's page files, oldest first. Pass each micro-batch to `get_batch_pages`.

    Spark's file source skips empty files and ignores overwrites of files it has already seen.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        **_FILE_OPTIONS, **LATE_FILE_OPTIONS, maxFilesPerTrigger=pages_per_batch
    )
    return reader.load(folder).selectExpr(*_FILE_COLUMNS)


def get_batch_pages(files: DataFrame, folder: str) -> DataFrame:
    """Return the pages in a `stream_page_files` micro-batch. A page may have multiple fetches."""
    return _parse_page_file_names(files, folder).select(*FEED_PAGES.columns)


def write_page_files(pages: DataFrame, folder: str) -> None:
    """Write each page's body verbatim to its own file. A null body produces an empty file.

    Bodies are not deduplicated, which avoids a shuffle; a duplicate only rewrites the same file.
    """
    bodies = pages.select(relative_page_path(), "body")
    index_writer = pages.select("page_no", "fetched_at").distinct().write.mode("append")
    run_concurrently(
        pages.sparkSession,
        [
            partial(write_texts, bodies, folder),
            partial(index_writer.parquet, f"{folder}/{_INDEX}"),
        ],
    )


def relative_page_path() -> Column:
    """Build a page's relative file path from the `page_no` column."""
    subfolder = expr(f"'pages_' || (page_no - pmod(page_no, {_PAGES_PER_SUBFOLDER}))")
    return concat_ws("/", subfolder, page_file_name()).alias("path")


def _get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _list_entries(filesystem: fs.FileSystem, root: str, subfolder: str) -> pa.Table:
    """List a subfolder's page files recursively, or the root's direct page files and subfolders."""
    selector = fs.FileSelector(
        f"{root}/{subfolder}".rstrip("/"), recursive=bool(subfolder)
    )
    rows = []
    for entry in filesystem.get_file_info(selector):
        path = entry.path.removeprefix(f"{root}/")
        is_match = (
            fnmatchcase(entry.base_name, FILE_NAME_GLOB)
            if entry.is_file
            else not subfolder
        )
        if is_match and not any(
            name.startswith(("_", ".")) for name in path.split("/")
        ):
            rows.append(
                (path, entry.is_file, entry.size, (entry.mtime_ns or 0) // 10**6)
            )
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_ENTRY_SCHEMA)))


def _parse_page_file_names(files: DataFrame, folder: str) -> DataFrame:
    """Add `page_no` and `fetched_at`, dropping files without a valid page file name."""
    spark = files.sparkSession
    index_path = f"{folder}/{_INDEX}"
    pages = files.withColumn("page_no", parse_page_number(col("file_name"))).dropna(
        subset="page_no"
    )
    fetched_at = to_utc_ntz("modified")
    if exists(spark, index_path):
        fetches_by_page = (
            spark.read.schema(_INDEX_SCHEMA).parquet(index_path).groupBy("page_no")
        )
        pages = pages.join(
            fetches_by_page.agg(F.max("fetched_at").alias("fetched_at")),
            "page_no",
            "left",
        )
        fetched_at = f"coalesce(fetched_at, {fetched_at})"
    return pages.withColumn("fetched_at", expr(fetched_at))
