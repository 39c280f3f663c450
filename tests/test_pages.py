"""Tests for parsing page bodies. The corrupt JSON is intentional, synthetic test data."""

import json
import random

from launchyard.feed.crawl import flatten_records, recrawl_plan, scan_pages
from launchyard.feed.fields import flatten_all_fields
from launchyard.model import LEAF_FIELDS
from launchyard.plans.screening import VALIDATED_PAGES, reject_bad_pages
from tests.support import by_hand
from tests.support.builders import entry, page, raw_page
from tests.support.compare import assert_rows

MALFORMED_BODIES = [
    *[
        None,
        "",
        " \n",
        "null",
        "5",
        '"text"',
        "[]",
        '[{"results": []}]',
        "<html>",
        "{",
        "}",
    ],
    *[
        '{"results": []} x',
        '{"results": []}{}',
        '{"results": []},{}',
        '{"results": []}]}',
    ],
    *[
        '{"results": [{"name": "cut',
        '{"results": [{}',
        '{"results": [{},]}',
        "{'results': []}",
    ],
    *[
        '{"results": [{"name": NaN}]}',
        '{"results": [{"id": 01.5}]}',
        '{"results": ["a\nb"]}',
    ],
    *[
        '{"results": [], "unused": [1 2]}',
        '\ufeff{"results": []}',
        '{"results": [] // note\n}',
    ],
    '{"results": []},{"_end_of_text":true}',
]
BODIES_WITHOUT_RESULTS = [
    *["{}", '{"Results": []}', '{"detail": {"results": []}}'],
    *(
        f'{{"results": {value}}}'
        for value in ("null", "{}", '""', '"[]"', "3", '{"name": "x"}')
    ),
]
EDGE_CASE_ENTRIES = [
    *["null", "5", '""', '"text"', "[]", '[{"name": "inner"}]', "{}", "true"],
    r'"{\"name\": \"only text\"}"',
    '{"name": 1.10, "net": 1e3, "last_updated": -0, "status": {"id": 12345678901234567890123}}',
    '{"name": true, "pad": {"latitude" :\n -28.50, "longitude": 1E-7, "id": -0.0}}',
    r'{"name": "a \"latitude\": 1.50, \u661f\ud83d\ude80\n", "Name": "other", "net": ""}',
    '{"name": "kept", "pad": "nowhere", "rocket": {"id": 3, "configuration": [1]}}',
    '{"name"' + " " * 65 + ': 1.10, "net": ": 1.10"}',
    r'{"n\u0061me": 1.10, "last\u005Fupdated": 2e0}',
    '{"mission": "", "status": [{"id": 1}], "name": "after"}',
    r'{"name": "kept", "pad": "{\"id\": 1}"}',
    '{"name": "first", "name": "last", "rocket": {"id": 1, "id": 2}}',
    '{"name": "first", "name": "last", "mission": 7, "pad": {"location": 1, "id": 4}}',
]


def body_of(*entries):
    return f'{{"results": [{", ".join(entries)}]}}'


def write_feed_pages(data, bodies):
    return data(
        feed_pages=[raw_page(page_no, body) for page_no, body in enumerate(bodies)]
    )


def test_only_valid_json_objects_with_results_array_are_readable(spark, data):
    expected_states = {
        **dict.fromkeys(MALFORMED_BODIES, "malformed"),
        **dict.fromkeys(BODIES_WITHOUT_RESULTS, "no_results"),
        **dict.fromkeys(
            [' \n{"results"\n:[]}\r\n', *map(body_of, EDGE_CASE_ENTRIES)], "ok"
        ),
    }
    data_dir = write_feed_pages(data, expected_states)
    assert_rows(
        scan_pages(spark, data_dir).select("page_no", "state"),
        enumerate(expected_states.values()),
    )
    validation_df = reject_bad_pages(spark, data_dir).selectExpr(
        "page_no", "reason <=> 'unreadable'"
    )
    assert_rows(
        validation_df, enumerate(state != "ok" for state in expected_states.values())
    )
    assert flatten_all_fields(spark, data_dir).count() == len(EDGE_CASE_ENTRIES)


def test_envelope_fields_require_expected_json_type(spark, data):
    counts = {"7": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    counts |= dict.fromkeys(
        ['"7"', "7.0", "1e2", str(2**63), "null", "true", '{"a": 1, "a": 2}']
    )
    bodies = [
        f'{{"count": {literal}, "next": {literal}, "results": []}}'
        for literal in counts
    ]
    expected = [
        (page_no, "ok", count, "7" if literal == '"7"' else None, 0)
        for page_no, (literal, count) in enumerate(counts.items())
    ]
    assert_rows(scan_pages(spark, write_feed_pages(data, bodies)), expected)


def assert_flatten_matches_reference(spark, data, bodies):
    expected = [
        (
            page_no,
            position,
            *(by_hand.scalar_text(record, field) for field in LEAF_FIELDS),
        )
        for page_no, body in enumerate(bodies)
        for position, record in enumerate(by_hand.results(body) or [], 1)
    ]
    assert_rows(flatten_records(spark, write_feed_pages(data, bodies)), expected)


def test_edge_case_entry_does_not_affect_adjacent_entries(spark, data):
    valid_entry = json.dumps(entry())
    bodies = [
        body_of(first, valid_entry, last)
        for first in EDGE_CASE_ENTRIES
        for last in EDGE_CASE_ENTRIES
    ]
    assert_flatten_matches_reference(spark, data, bodies + MALFORMED_BODIES)


def test_randomly_corrupted_pages_match_reference_parser(spark, data):
    rng = random.Random(1)
    body = page(1, [entry(latitude=28.5, rocket_id=10), entry(mission_id=-3)], count=2)[
        "body"
    ]

    def corrupt_body():
        offset = rng.randrange(len(body))
        char = rng.choice([*'{}[]",:\\0.e- ', ""])
        return body[:offset] + char + body[offset + rng.randrange(2) :]

    truncated = [body[:length] for length in range(len(body))]
    assert_flatten_matches_reference(
        spark, data, [corrupt_body() for _ in range(3000)] + truncated
    )


def test_array_or_object_in_leaf_field_is_returned_as_json(spark, data):
    values = [[1, "two", None], {"id": 5, "ratio": 1.5}, {"id": 1.5}, [{"name": -0.25}]]
    data_dir = data(
        feed_pages=[page(1, [entry(launch_name=value) for value in values])]
    )
    names = (
        flatten_records(spark, data_dir)
        .orderBy("position")
        .select("launch_name")
        .collect()
    )
    assert [json.loads(name) for (name,) in names] == values


def test_each_page_is_written_intact_to_exactly_one_output(spark, data, warehouse):
    pages = [
        page(1, [entry()]),
        page(2, [entry(), entry(pad_id=None), entry(pad_id=None, latitude="north")]),
        page(3, [entry()] * 101),
        raw_page(4, "{"),
    ]
    reject_bad_pages(spark, data(feed_pages=pages * 2), warehouse.root)
    assert_rows(
        warehouse.read(VALIDATED_PAGES).selectExpr(
            "body", "accepted", "reason", "string(faults)"
        ),
        [
            (pages[0]["body"], True, None, "[]"),
            (
                pages[1]["body"],
                False,
                "faulty_record",
                "[latitude:malformed, pad_id:missing]",
            ),
            (pages[2]["body"], False, "oversized", "[]"),
            ("{", False, "unreadable", None),
        ],
    )


def test_recrawl_plan_merges_consecutive_bad_pages(spark, data):
    entries = [entry()] * 100
    pages = [
        page(1, entries, count=550),
        raw_page(3, "{"),
        page(4, entries[:9]),
        page(5, entries),
    ]
    plan_df = recrawl_plan(spark, data(feed_pages=pages), requests_per_hour=2)
    assert_rows(plan_df, [(2, 4, 100, 300, 1.5), (6, 6, 500, 50, 0.5)])


def test_recrawl_plan_does_not_materialize_a_row_per_missing_page(spark, data):
    pages = [page(2, [entry()] * 100, count=10**15)]
    plan_df = recrawl_plan(spark, data(feed_pages=pages), requests_per_hour=1)
    assert_rows(
        plan_df, [(1, 1, 0, 100, 1.0), (3, 10**13, 200, 10**15 - 200, 1e13 - 2)]
    )
