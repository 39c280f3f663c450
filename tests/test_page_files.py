"""Tests for backing up pages as files and reading directories of page files."""

import json
from datetime import datetime

import pytest

from launchyard.feed.backup import (
    ARCHIVE,
    EXPORT,
    archive_pages,
    write_archive,
    export_record_pages,
    export_records,
    read_export,
)
from launchyard.model import LAUNCH_RECORDS
from launchyard.plans.entities import load_missions
from launchyard.session import overriding
from launchyard.sources.named_files import write_lists
from launchyard.sources.page_files import read_pages
from launchyard.sources.tables import read_table
from tests.support.builders import write_landing_files, local, page, raw_page, record
from tests.support.compare import assert_rows, collect_tuples

# Synthetic bodies containing bytes that a text writer would alter.
PAGES = [
    raw_page(1, '{"results": []}\r\n', datetime(2026, 3, 8, 2, 30, 0, 1)),
    raw_page(2, "\ufeff星🚀\x00"),
    raw_page(11, ""),
    raw_page(5000, None),
    raw_page(0, "before the first page"),
]


def read_json_files(directory):
    return {path.name: path.read_bytes() for path in local(directory).rglob("*.json")}


def test_archive_preserves_bodies_byte_for_byte(spark, data, warehouse):
    archive_pages(spark, data(feed_pages=PAGES * 3), warehouse.root)
    assert read_json_files(warehouse.versions(ARCHIVE).current()) == {
        "ids_1-100.json": b'{"results": []}\r\n',
        "ids_101-200.json": "\ufeff星🚀\x00".encode(),
        "ids_1001-1100.json": b"",
        "ids_499901-500000.json": b"",
        "ids_-99-0.json": b"before the first page",
    }


def test_new_archive_excludes_previously_archived_pages(spark, data, warehouse):
    archive_pages(spark, data(feed_pages=PAGES), warehouse.root)
    manifest_df = archive_pages(
        spark, data(feed_pages=[raw_page(3, "new")]), warehouse.root
    )
    assert collect_tuples(manifest_df, "page_no") == [(3,)]
    assert read_json_files(warehouse.versions(ARCHIVE).current()) == {
        "ids_201-300.json": b"new"
    }
    for source_dir in (warehouse.root, f"{warehouse.root}/{ARCHIVE}"):
        assert collect_tuples(read_pages(spark, source_dir), "page_no") == [(3,)]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_archive_round_trip_preserves_fetch_timestamps(
    spark, data, warehouse, broadcast_limit
):
    archive_dir = write_archive(warehouse, read_pages(spark, data(feed_pages=PAGES)))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows(
            read_pages(spark, archive_dir),
            [(row["page_no"], row["fetched_at"], row["body"] or "") for row in PAGES],
        )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_page_range_filter_prunes_files(spark, data, warehouse, broadcast_limit):
    archive_dir = write_archive(warehouse, read_pages(spark, data(feed_pages=PAGES)))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        pages_df = read_pages(spark, archive_dir)
        next(local(archive_dir).rglob("ids_101-200.json")).unlink()
        assert len(pages_df.where("page_no BETWEEN 0 AND 1").collect()) == 2


def test_failed_write_leaves_no_partial_file_and_can_be_retried(spark, tmp_path):
    items_df = spark.range(3).selectExpr(
        "'list.json' AS path", "-id AS order", "string(id) AS item"
    )
    # An unpaired surrogate cannot be encoded, so the task fails on the file's last line.
    with pytest.raises(Exception, match="surrogate"):
        write_lists(items_df, "[", "\ud83d", str(tmp_path))
    assert read_json_files(str(tmp_path)) == {}
    for _ in range(2):
        write_lists(items_df, "[", "]", str(tmp_path))
        assert read_json_files(str(tmp_path)) == {"list.json": b"[\n2\n,1\n,0\n]"}


def test_reads_landing_directory_without_index(spark, tmp_path):
    pages = [raw_page(11, "late"), raw_page(2, "", datetime(2026, 3, 8, 2, 30))]
    write_landing_files(tmp_path, pages[:1])
    write_landing_files(tmp_path / "night" / "shift", pages[1:])
    (tmp_path / "notes.txt").write_text("not a page")
    (tmp_path / "ids_old.json").write_text("not a page either")
    assert_rows(read_pages(spark, str(tmp_path)), [row.values() for row in pages])


RECORDS_TO_EXPORT = [
    record(
        3, launch_name="", mission_id=5, mission_description='line\r\n"two"\u2028\\🚀'
    ),
    record(1, latitude="north") | {"rocket": None},
    *(record(seq) | {"page_no": 2} for seq in range(900, 100, -1)),
]


def test_export_writes_plain_json_with_explicit_nulls(spark, data, warehouse):
    export_record_pages(
        spark, data(launch_records=RECORDS_TO_EXPORT * 2), warehouse.root
    )
    first_page = json.loads(
        read_json_files(warehouse.versions(EXPORT).current())["ids_1-100.json"]
    )
    assert first_page["count"] == len(RECORDS_TO_EXPORT)
    assert [
        (r["name"], r["rocket"] is None, r["mission"] is None)
        for r in first_page["results"]
    ] == [
        ("Flight", True, True),
        ("", False, False),
    ]


def test_chunked_export_of_large_page_is_byte_identical(
    spark, data, warehouse, as_if_large
):
    records_df = read_table(
        spark, data(launch_records=RECORDS_TO_EXPORT), LAUNCH_RECORDS
    )
    chunked_dir = export_records(warehouse, records_df, huge_page=100)
    assert read_json_files(chunked_dir) == read_json_files(
        export_records(warehouse, records_df)
    )


def test_split_read_of_large_exported_page_matches_whole_file_read(
    spark, data, warehouse
):
    records_df = read_table(
        spark, data(launch_records=RECORDS_TO_EXPORT), LAUNCH_RECORDS
    )
    export_dir = export_records(warehouse, records_df)
    expected = read_export(spark, export_dir).collect()
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert_rows(read_export(spark, export_dir, largest_whole_file=10_000), expected)
