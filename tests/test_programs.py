"""Tests for loading providers and programs, with intentionally malformed synthetic references."""

from launchyard.plans.programs import PROGRAMS, load_providers_and_programs
from launchyard.plans.screening import REJECTED_PAGES
from tests.support.builders import entry, page
from tests.support.compare import assert_rows, collect_tuples


def test_keeps_first_loaded_reference_and_ignores_invalid_references(
    spark, data, warehouse
):
    invalid_programs = [
        None,
        5,
        '{"id": 8}',
        [{"id": 8}],
        {"id": 1.5},
        {"id": ""},
        {"name": "No id"},
    ]
    duplicate_programs = [{"id": "07", "name": ""}, {"id": 7, "name": "B"}]
    distinct_programs = [{"id": 7}, {"id": 3, "name": "C"}]
    pages = [
        page(1, [entry(pad_id=None) | {"provider": {"id": 1, "name": "Rejected"}}]),
        page(
            2,
            [
                entry() | {"program": invalid_programs + duplicate_programs},
                entry() | {"provider": {"id": 1, "name": 2.5}, "program": {"id": 9}},
                entry() | {"provider": '{"id": 2}', "program": '[{"id": 9}]'},
            ],
        ),
        page(3, [entry() | {"provider": {"id": 1}, "program": distinct_programs}]),
    ]
    assert_rows(
        load_providers_and_programs(spark, data(feed_pages=pages * 2), warehouse.root),
        [
            (101, 7, None, None, None),
            (102, None, None, 1, "2.5"),
            (103, None, None, None, None),
            (201, 7, None, 1, "2.5"),
            (201, 3, "C", 1, "2.5"),
        ],
    )
    assert_rows(warehouse.read(PROGRAMS), [(7, None), (3, "C")])
    assert collect_tuples(warehouse.read(REJECTED_PAGES), "page_no") == [(1,)]
