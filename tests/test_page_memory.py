"""Tests that Python worker memory stays bounded regardless of how many pages a task reads or writes."""

import tracemalloc

import pyarrow as pa
import pytest

from launchyard.feed.backup import archive_pages
from launchyard.feed.crawl import scan_pages
from launchyard.sources import named_files, page_files
from launchyard.streaming.pages import stream_ingest
from tests.support.builders import entry, write_landing_files, page
from tests.support.compare import assert_rows

PAGE_BYTES = 400_000
PAGES_PER_CORE = 24
MOST_HELD_BYTES = 7_000_000


@pytest.fixture
def pages(spark):
    """Build synthetic single-record pages, padded so that each task's input exceeds the memory limit."""
    num_pages = PAGES_PER_CORE * spark.sparkContext.defaultParallelism
    return [page(n + 1, [entry()], padding="x" * PAGE_BYTES) for n in range(num_pages)]


@pytest.fixture(autouse=True)
def watched_workers(monkeypatch):
    """Check worker memory on each filesystem access and fail the task if it exceeds the limit."""
    original_open_folder = named_files.open_folder

    class MemoryLimitedFileSystem:
        def __init__(self, filesystem):
            self._store = filesystem
            # Trigger Arrow's lazy pandas import before tracing so it isn't counted as page memory.
            pa.array([b""])
            tracemalloc.start()

        def __getattr__(self, name):
            allocated_bytes, _ = tracemalloc.get_traced_memory()
            if allocated_bytes > MOST_HELD_BYTES:
                raise MemoryError(f"A worker holds {allocated_bytes} bytes.")
            return getattr(self._store, name)

        def __del__(self):
            tracemalloc.stop()

    def open_with_memory_limit(folder):
        filesystem, root = original_open_folder(folder)
        return MemoryLimitedFileSystem(filesystem), root

    for module in (named_files, page_files):
        monkeypatch.setattr(module, "open_folder", open_with_memory_limit)


def test_archiving_uses_bounded_memory(spark, data, warehouse, pages):
    manifest_df = archive_pages(spark, data(feed_pages=pages), warehouse.root)
    expected = [(row["page_no"], len(row["body"])) for row in pages]
    assert_rows(manifest_df.select("page_no", "body_bytes"), expected)


def test_scan_uses_bounded_memory_and_matches_bodies_to_pages(spark, tmp_path, pages):
    page_numbers = [row["page_no"] for row in pages]
    pages_with_counts = [
        page(n, [], count=n, padding="x" * PAGE_BYTES) for n in page_numbers
    ]
    scanned_df = scan_pages(spark, write_landing_files(tmp_path, pages_with_counts))
    assert_rows(
        scanned_df.select("page_no", "feed_count"), [(n, n) for n in page_numbers]
    )


def test_landing_and_streaming_use_bounded_memory(
    spark, data, tmp_path, warehouse, pages
):
    landing_dir = str(tmp_path / "landing")
    page_files.write_page_files(
        page_files.read_pages(spark, data(feed_pages=pages)), landing_dir
    )
    launches_df = stream_ingest(spark, landing_dir, warehouse.root)
    assert_rows(
        launches_df.select("launch_id"), [(100 * n + 1,) for n in range(len(pages))]
    )
