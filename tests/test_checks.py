"""Test data quality checks and dashboards against manually computed results."""

from datetime import datetime

from launchyard.feed.crawl import page_manifest
from launchyard.model import LAUNCHES, ROCKETS
from launchyard.plans.constraints import QUARANTINE, enforce_constraints
from launchyard.quality.incoming import (
    check_primary_keys,
    dimension_conflicts,
    reconcile_feed,
)
from launchyard.quality.stored import (
    check_foreign_keys,
    check_location_counters,
    check_pad_locations,
    check_stored_tables,
    unused_dimension_rows,
)
from launchyard.reports.dashboards import launch_details, launch_rollup, mission_mix
from launchyard.reports.spaceports import launch_map_grid
from tests.support.builders import entry, page, raw_page, record
from tests.support.compare import assert_rows, collect_tuples

JUNE = datetime(2020, 6, 1, 12)
STAR_ROWS = {
    "launches": [
        dict(zip(LAUNCHES.columns, values), launch_time=JUNE)
        for values in [
            (1, "Same", 1, 1, 1, 1, 3),
            (2, "Moved", 1, 1, 2, 1, 4),
            (3, "Gone", 404, None, 1, 2, 1),
        ]
    ],
    "rockets": [
        {"rocket_id": 1, "rocket_family": "Alpha"},
        {"rocket_id": 2, "rocket_name": "Spare"},
    ],
    "missions": [{"mission_id": 1, "type": "Relay", "orbit_name": "Low"}],
    "locations": [
        {"location_id": 1, "country_code": "XAA", "total_launch_count": 5},
        {"location_id": 2, "country_code": "XBB"},
    ],
    "pads": [
        {"pad_id": 1, "location_id": 1, "latitude": -0.5, "longitude": 12.0},
        {"pad_id": 2, "location_id": 9},
    ],
    "statuses": [{"status_id": 3, "status_name": "Success"}, {"status_id": 4}],
}


def test_star_schema_integrity_checks(spark, data):
    data_dir = data(**STAR_ROWS)
    assert_rows(
        check_foreign_keys(spark, data_dir),
        [(3, "rocket_id", 404), (3, "status_id", 1)],
    )
    assert_rows(unused_dimension_rows(spark, data_dir), [("rockets", 2, "Spare")])
    assert_rows(
        check_pad_locations(spark, data_dir),
        [(1, 2, 1, True, 1, 2), (2, 1, 9, False, 1, 3)],
    )
    assert_rows(
        check_location_counters(spark, data_dir), [(1, 5, 1, -4), (2, None, 1, None)]
    )


def test_dashboards(spark, data):
    data_dir = data(**STAR_ROWS)
    assert_rows(
        launch_details(spark, data_dir).select(
            "rocket_family", "mission_type", "status_name"
        ),
        [("Alpha", "Relay", "Success"), ("Alpha", "Relay", None), (None, None, None)],
    )
    assert_rows(mission_mix(spark, data_dir), [(2020, "Relay", "Low", 2, 1, 50, 1.0)])
    assert_rows(
        launch_map_grid(spark, data_dir), [(-5, 10, 2, 1, 1), (None, None, 1, 0, 1)]
    )
    rollup_df = launch_rollup(spark, data_dir)
    assert rollup_df.count() == 2 * (1 + 2 + 2 + 3)
    assert_rows(
        rollup_df.where("NOT by_year AND NOT by_country").select(
            "by_family", *rollup_df.columns[5:]
        ),
        [(False, None, 3, 1, 1), (True, "Alpha", 2, 1, 1), (True, None, 1, 0, 0)],
    )


def test_incoming_record_checks(spark, data):
    records = [
        record(1, launch_name="Same"),
        record(2, launch_name="Moved", rocket_family="Beta"),
        record(3, launch_name="Fresh", rocket_family="Beta"),
        record(4, rocket_id=None),
    ]
    data_dir = data(launch_records=records * 2, **STAR_ROWS)
    assert_rows(
        check_primary_keys(spark, data_dir).where(
            "table_name IN ('rockets', 'missions')"
        ),
        [("rockets", 1, "repeated_key", 1, 3), ("rockets", None, "null_key", 0, 1)],
    )
    assert_rows(
        dimension_conflicts(spark, data_dir), [("rockets", 1, "rocket_family", 2, 1, 2)]
    )
    assert_rows(
        reconcile_feed(spark, data_dir).select("launch_name", "change"),
        [
            ("Same", "unchanged"),
            ("Moved", "changed"),
            ("Fresh", "new"),
            ("Gone", "stored_only"),
        ],
    )


def test_page_manifest_reports_every_state(spark, data):
    entries = [entry()] * 100
    pages = [
        page(1, entries, count=401),
        raw_page(3, "{"),
        page(4, entries[:9]),
        page(5, entries[:2]),
    ]
    assert_rows(
        page_manifest(spark, data(feed_pages=[*pages, page(9, [])] * 2)).drop(
            "last_id"
        ),
        [
            (1, 1, 100, 100, "complete"),
            (2, 101, 100, None, "missing"),
            (3, 201, 100, None, "unreadable"),
            (4, 301, 100, 9, "short"),
            (5, 401, 1, 2, "oversized"),
            (9, 801, 0, 0, "unexpected"),
        ],
    )


def test_stored_table_audit_counts_constraint_violations(spark, data):
    codes = [
        (None, "XAA"),
        (None, "TOO LONG"),
        (1, "🚀" * 5 + "  "),
        (1, "SIXSIX"),
        (1, None),
    ]
    data_dir = data(
        locations=[{"location_id": key, "country_code": code} for key, code in codes]
    )
    audit_df = check_stored_tables(spark, data_dir).where("row_count > 0")
    assert_rows(audit_df, [("locations", 5, 2, 2, 2)])


def test_rejected_row_does_not_block_later_row_with_same_key(spark, data, warehouse):
    rockets = [
        (1, "x" * 256),
        (1, "Kept"),
        (1, "Again"),
        (None, "x" * 256),
        (2, "x" * 256),
    ]
    data_dir = data(
        unchecked_rockets=[
            {"row_no": n, "rocket_id": key, "rocket_name": name}
            for n, (key, name) in enumerate(rockets)
        ],
        unchecked_launches=[
            {"row_no": n, "launch_id": 7, "rocket_id": key}
            for n, key in enumerate([2, None, 1])
        ],
    )
    outcomes_df = enforce_constraints(spark, data_dir, warehouse.root).orderBy(
        "table_name", "row_no"
    )
    assert [row.outcome for row in outcomes_df.collect()] == [
        *("unknown_key", "kept", "repeated_key"),
        *("too_long", "kept", "repeated_key", "null_key", "too_long"),
    ]
    assert collect_tuples(warehouse.read(ROCKETS), "rocket_name") == [("Kept",)]
    assert collect_tuples(warehouse.read(LAUNCHES), "launch_id", "rocket_id") == [
        (7, None)
    ]
    assert_rows(
        warehouse.read(QUARANTINE[ROCKETS]).select("rocket_id", "rocket_name"),
        rockets[:1] + rockets[2:],
    )
