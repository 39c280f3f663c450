"""Tests for warehouse state after loads, including reruns and interrupted loads."""

from datetime import datetime

import pytest

from launchyard.feed.crawl import page_manifest
from launchyard.model import LAUNCHES, STAR_TABLES
from launchyard.plans.entities import insert_if_absent, load_launches, load_rockets
from launchyard.plans.merges import remove_duplicate_launches, upsert_launches
from launchyard.plans.screening import validate_raw_pages
from launchyard.sources.page_files import read_pages
from launchyard.sources.warehouse import Warehouse
from launchyard.streaming.pages import stream_ingest
from tests.support.builders import entry, write_landing_files, page, raw_page, record
from tests.support.compare import assert_rows, to_multiset, collect_tuples

CRAWL = [
    page(
        1,
        [
            entry(rocket_family=None),
            entry(rocket_id=2, mission_id=10, mission_name="First"),
        ],
    ),
    page(
        2,
        [
            entry(rocket_family="Changed", mission_id=10),
            entry(rocket_id=3, location_id=2),
        ],
    ),
    page(3, [entry(rocket_id=4), entry(status_id=None)]),
    raw_page(4, ""),
    page(
        11,
        [
            entry(rocket_id=3, rocket_family="Later"),
            entry(rocket_id=4, rocket_family="Kept"),
        ],
    ),
]
FAMILIES = [(1, None), (2, "Alpha"), (3, "Alpha"), (4, "Kept")]
LAUNCH_IDS = [(1,), (2,), (101,), (102,), (1001,), (1002,)]


def collect_tables(warehouse, tables=STAR_TABLES):
    return {
        table.name: to_multiset(warehouse.read(table).collect()) for table in tables
    }


def fail_next_append(monkeypatch, failing_table):
    """Make the next append to `failing_table` raise, simulating a cluster failure."""
    original_append = Warehouse.append

    def append_or_fail(warehouse, table, rows):
        if table is failing_table:
            monkeypatch.undo()
            raise OSError("made-up outage")
        original_append(warehouse, table, rows)

    monkeypatch.setattr(Warehouse, "append", append_or_fail)


@pytest.mark.parametrize("load", [stream_ingest])
def test_load_uses_latest_fetch_of_each_page(spark, warehouse, tmp_path, load):
    landing_dir = tmp_path / "landing"
    write_landing_files(
        landing_dir / "a", [page(1, [entry()] * 2, datetime(2026, 4, 1), count=2)]
    )
    write_landing_files(landing_dir / "b", [raw_page(1, '{"detail": "busy"}')])
    load(spark, str(landing_dir), warehouse.root)
    assert warehouse.read(LAUNCHES).count() == 2
    assert collect_tuples(page_manifest(spark, str(landing_dir)), "state") == [
        ("complete",)
    ]


def test_stream_ingests_page_overwritten_by_refetch(spark, warehouse, tmp_path):
    for fetch in (
        raw_page(1, '{"detail": "busy"}'),
        page(1, [entry()], datetime(2026, 4, 1)),
    ):
        launches_df = stream_ingest(
            spark, write_landing_files(tmp_path / "landing", [fetch]), warehouse.root
        )
    assert launches_df.count() == 1


def test_validation_returns_one_result_per_page_and_ordinals_only_for_records(
    spark, data, scratch
):
    edge_case_pages = [
        page(1, []),
        raw_page(2, None),
        page(None, [entry()]),
        page(9, [entry(), None]),
    ]
    expected_reasons = [
        (1, None),
        (2, "unreadable"),
        (None, None),
        (9, "faulty_record"),
    ]
    batch = validate_raw_pages(
        read_pages(spark, data(feed_pages=[*edge_case_pages, CRAWL[4]])), scratch
    )
    assert_rows(
        batch.verdicts.select("page_no", "reason"), [*expected_reasons, (11, None)]
    )
    assert_rows(batch.records.select("seq"), [(1001,), (1002,)])
    assert batch.ordinals == (1001, 1002)
    for pages in (edge_case_pages[:2], []):
        batch = validate_raw_pages(read_pages(spark, data(feed_pages=pages)), scratch)
        assert batch.records.isEmpty() and batch.ordinals is None
        assert batch.has_pages == batch.has_rejected == bool(pages)


BATCH = [
    record(5, rocket_id=2),
    record(9),
    record(101, rocket_id=3),
    record(102, latitude="north"),
]
STORED = {
    "launches": [{"launch_id": 40, "rocket_id": 1}],
    "rockets": [{"rocket_id": 1, "rocket_family": "Stored"}],
}


def test_later_crawl_can_reuse_ordinals(spark, data, warehouse):
    load_launches(spark, data(launch_records=[record(1)]), warehouse.root)
    later_crawl_dir = data(launch_records=[record(1, datetime(2026, 4, 1))])
    assert (
        load_launches(spark, later_crawl_dir, warehouse.root, mode="append").count()
        == 2
    )
    assert (
        load_launches(spark, later_crawl_dir, warehouse.root, mode="replace").count()
        == 1
    )


def test_insert_if_absent_is_idempotent(spark, data, warehouse):
    data_dir = data(launch_records=BATCH, **STORED)
    for is_new in (True, False):
        merged_df = insert_if_absent(spark, data_dir, warehouse.root)
        assert_rows(
            merged_df.select("rocket_family", "inserted"),
            [("Stored", False), ("Alpha", is_new)],
        )
