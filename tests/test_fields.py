"""Tests for profiling and flattening fields that are not declared in a schema."""

import json

import pandas as pd
import pyarrow.parquet as pq

from launchyard.feed.fields import feed_field_profile, flatten_all_fields
from tests.support.builders import page, raw_page
from tests.support.by_hand import results
from tests.support.compare import assert_rows, collect_tuples


def test_infers_schema_across_all_pages(spark, data):
    first = {
        "n": 1,
        "x": 1,
        "big": 2**60,
        "on": True,
        "a": {"b": {"c": "deep"}},
        "m": {"id": 1},
    }
    second = {
        "n": "",
        "x": 2.5,
        "big": 0.5,
        "list": [1, {"k": "星"}],
        "m": "none",
        "O": None,
    }
    pages = [
        page(1, [first, 7]),
        page(2, [second]),
        page(2, [second]),
        raw_page(3, "{"),
    ]
    flattened_df = flatten_all_fields(spark, data(feed_pages=pages))
    assert dict(flattened_df.dtypes[2:]) == {
        "O": "string",
        "a.b.c": "string",
        "big": "string",
        "list": "string",
        "m": "string",
        "m.id": "bigint",
        "n": "bigint",
        "on": "boolean",
        "x": "double",
    }
    assert_rows(
        flattened_df,
        [
            (1, 1, None, "deep", str(2**60), None, None, 1, 1, True, 1.0),
            (1, 2, *[None] * 9),
            (
                2,
                1,
                None,
                None,
                "0.5",
                '[1, {"k": "星"}]',
                "none",
                None,
                None,
                None,
                2.5,
            ),
        ],
    )


def test_stores_overflow_paths_in_map_column(spark, data):
    records = [{"common": 1, "position": "top", "rare": {str(n): n}} for n in range(3)]
    pages = [page(1, records), page(2, [{"COMMON": 2}] * 2)]
    flattened_df = flatten_all_fields(spark, data(feed_pages=pages), max_columns=3)
    assert collect_tuples(flattened_df.orderBy("page_no", "position")) == [
        *((1, n + 1, 1, {"position": "top", f"rare.{n}": str(n)}) for n in range(3)),
        *((2, position, None, {"COMMON": "2"}) for position in (1, 2)),
    ]


def test_creates_column_for_every_path_by_default(spark, data):
    record = {f"f{n}": n for n in range(1200)} | {"F0": "other case", "position": "top"}
    (row,) = flatten_all_fields(spark, data(feed_pages=[page(1, [record])])).collect()
    assert len(row) == 2 + len(record)
    assert (row.f1199, row.F0, row["f0~2"], row["position~2"]) == (
        1199,
        "other case",
        0,
        "top",
    )


def test_parses_deep_nesting_and_very_long_integers(spark, data):
    digits = "7" * 5000
    nested = "[" * 30_000 + "]" * 30_000
    body = f'{{"results": [{{"long": {digits}, "nested": {nested}}}]}}'
    flattened_df = flatten_all_fields(spark, data(feed_pages=[raw_page(1, body)]))
    assert collect_tuples(flattened_df) == [(1, 1, digits, nested)]


def test_flattening_preserves_all_non_empty_sample_values(spark, sample_dir):
    expected = {}
    for row in pq.read_table(f"{sample_dir}/feed_pages.parquet").to_pylist():
        if results(row["body"]):
            flattened_pdf = pd.json_normalize(json.loads(row["body"])["results"])
            for position, values in enumerate(flattened_pdf.to_dict("records"), 1):
                for path, value in values.items():
                    if value not in (None, "") and value == value:
                        expected[row["page_no"], position, path] = value
    for row in flatten_all_fields(spark, sample_dir).toArrow().to_pylist():
        record_key = row.pop("page_no"), row.pop("position")
        for path, value in row.items():
            if value not in (None, ""):
                original = expected.pop((*record_key, path))
                assert value == original or json.loads(value) == original
    assert not expected


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert flatten_all_fields(spark, empty_dir).count() == 0


def test_profile_counts_path_once_per_record_at_any_depth(spark, data):
    nested = "bottom"
    for _ in range(60):
        nested = {"d": nested}
    records = [
        {"a.b": 1, "a": {"b": None}, "name": "", "\ud83d": [], "": {"": 0}},
        nested,
    ]
    assert_rows(
        feed_field_profile(spark, data(feed_pages=[page(4, records)])),
        [
            ("a.b", 1, 1, 4, False),
            ("name", 1, 0, 4, True),
            ("?", 1, 1, 4, False),
            (".", 1, 1, 4, False),
            (".".join("d" * 60), 1, 1, 4, False),
        ],
    )
