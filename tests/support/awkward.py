"""Generate synthetic tables with realistic edge cases.

The tables contain nulls, ties, duplicates, orphaned foreign keys and deliberately invalid values.
They are skewed so that one key or launch accounts for a third of the rows. Values are drawn from
small pools to force collisions.
"""

import json
import random
from datetime import datetime, timedelta

from launchyard.model import DIMENSIONS, UNCHECKED_TABLES
from tests.support.builders import entry, page_url, page, raw_page, record

# Disable broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TEXTS = [None, "Alpha", "ALPHA", "Alpha ", " ", "Ünï 星 🚀", 'a "b"\\\r\n\tc', "￮"]
_COUNTRIES = [None, "XAA", "xaa", "XAA ", "XBB"]
_STATUSES = [3, 3, 3, 3, 4, 7, 1, 2]
# Year boundaries, and times that are nonexistent or ambiguous in New York due to DST.
_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2020, 1, 1, 0, 30),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 14, 2, 59, 59, 1),
    datetime(2021, 11, 7, 1, 30, 0, 500_000),
]
_INVALID_OVERRIDES = [
    {"rocket_id": None},
    {"pad_id": "", "location_id": None},
    {"mission_id": "12.5"},
    {"status_id": "9223372036854775808"},
    {"total_launch_count": "2147483648"},
    {"latitude": "1e39", "longitude": "east"},
    {"launch_time": "2021-02-29T00:00:00Z"},
    {"last_updated_api": "   "},
    {"country_code": "SIXSIX"},
    {"launch_name": "🚀" * 256},
]


def _random_skewed_key(rng, max_key):
    return 1 if rng.random() < 0.4 else rng.randint(1, max_key)


def _random_time(rng):
    if rng.random() < 0.3:
        return rng.choice([None, *_TIMES])
    return datetime(2005, 1, 1) + timedelta(days=7 * rng.randrange(900))


def _random_natural_key(rng):
    if rng.random() < 0.35:
        return "Hot", 1
    return rng.choice([*_TEXTS, "Lone"]), rng.randint(1, 30)


def _random_leaf_values(rng):
    def random_iso_timestamp():
        timestamp = _random_time(rng)
        return timestamp and timestamp.isoformat() + rng.choice(
            ["Z", "", "+09:00", "-05:30 "]
        )

    name, rocket_id = _random_natural_key(rng)
    text_fields = [
        "rocket_name",
        "rocket_family",
        "mission_name",
        "type",
        "orbit_name",
        "pad_name",
    ]
    return {
        **{
            field: rng.choice([*_TEXTS, ""])
            for field in [*text_fields, "mission_description"]
        },
        "launch_name": name,
        "rocket_id": rng.choice(["{}", "00{}", " +{} "]).format(rocket_id),
        "mission_id": rng.choice(
            [None, "", _random_skewed_key(rng, 50), _random_skewed_key(rng, 50)]
        ),
        "location_id": _random_skewed_key(rng, 10),
        "country_code": rng.choice([*_COUNTRIES, "XAA     "]),
        "total_launch_count": rng.choice([None, 0, -5, 2147483647]),
        "pad_id": _random_skewed_key(rng, 25),
        "latitude": rng.choice(
            [None, "", "NaN", "0.0", "-0.0", "28.50", "2.85e1", 91.5]
        ),
        "status_id": rng.choice([*_STATUSES, 8]),
        "launch_time": random_iso_timestamp(),
        "last_updated_api": random_iso_timestamp(),
    }


def _random_page_leaf_values(rng, page_no):
    leaves = [_random_leaf_values(rng) for _ in range(rng.choice([10, 30, 100]))]
    if page_no % 4 == 0:
        for values, overrides in zip(
            rng.sample(leaves, len(_INVALID_OVERRIDES)), _INVALID_OVERRIDES
        ):
            values.update(overrides)
    return leaves


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_pages(rng):
    def make_page(page_no, results):
        next_url = rng.choice(
            [page_url(page_no + 1)] * 5 + [page_url(2), None, 7, "offset=150"]
        )
        count = rng.choice([2250, 2210, "9000", 9000.5, None])
        return page(page_no, results, rng.choice(_TIMES), count=count, next=next_url)

    pages = [
        make_page(
            page_no,
            [entry(**leaves) for leaves in _random_page_leaf_values(rng, page_no)],
        )
        for page_no in [1, 2, 3, 4, 6, 7, 8, 10, 11, 30]
    ]
    extra_fields = {
        "extra": {"deep": {"er": [1, {"a": 2}]}, "none": {}, "blank": ""},
        "Name": True,
    }
    pages += [
        make_page(12, []),
        make_page(13, [entry()] * 101),
        make_page(14, [entry() | {"mission": "none"}, entry() | extra_fields]),
        make_page(15, [entry(), None, 5, "text", [entry()], entry() | {"pad": []}]),
        raw_page(16, json.dumps({"results": [entry(launch_name=12)]}, indent=2)),
    ]
    invalid_bodies = [
        None,
        "",
        "[]",
        '{"detail": "busy"}',
        '{"results": {}}',
        '{"results": [{}',
    ]
    pages += [raw_page(17 + index, body) for index, body in enumerate(invalid_bodies)]
    return _add_duplicates(rng, pages)


def _generate_records(rng):
    records = []
    for page_no in range(1, 13):
        fetched_at = rng.choice(_TIMES)
        for seq, leaves in enumerate(
            _random_page_leaf_values(rng, page_no), page_no * 100 - 99
        ):
            records.append(record(seq, fetched_at, **leaves))
    return _add_duplicates(rng, records)


def _generate_launch(rng, launch_id):
    def random_nullable_key(max_key):
        return None if rng.random() < 0.1 else _random_skewed_key(rng, max_key)

    name, rocket_id = _random_natural_key(rng)
    return {
        "launch_id": launch_id,
        "launch_name": None if name == "Lone" else name,
        "rocket_id": None if rng.random() < 0.05 else rocket_id,
        "mission_id": random_nullable_key(40),
        "location_id": random_nullable_key(9),
        "pad_id": random_nullable_key(22),
        "status_id": rng.choice([*_STATUSES, None, 99]),
        "launch_time": _random_time(rng),
        "last_updated_api": _random_time(rng),
    }


def _generate_unchecked_rows(rng, table, rows):
    """Duplicate half of the rows, then inject null keys, a hot key and oversized strings."""
    limited_field = next(field for field in table.fields if field.limit)
    max_text = "🚀" * limited_field.limit
    overrides = [
        {table.key: None},
        {limited_field.name: max_text + "x"},
        {limited_field.name: max_text + "  "},
    ]
    overrides += [{table.key: 1}] * 4 + [{}] * 9
    rows = rng.sample(rows + rows[::2], len(rows) + len(rows[::2]))
    return [row | rng.choice(overrides) | {"row_no": -n} for n, row in enumerate(rows)]


def generate_edge_case_tables(seed=0):
    """Return rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def make_rows(key_column, keys, **pools):
        return [
            {key_column: k, **{c: rng.choice(pool) for c, pool in pools.items()}}
            for k in keys
        ]

    degrees = [
        None,
        float("nan"),
        0.0,
        -0.0,
        -0.1,
        5.0,
        45.5,
        90.0,
        -90.0,
        180.0,
        200.0,
    ]
    foreign_keys = [None, None, None, 1, 2, 28, 38, 100, 777]
    tables = {
        "feed_pages": _generate_pages(rng),
        "launch_records": _generate_records(rng),
        "launches": [
            _generate_launch(rng, launch_id)
            for launch_id in rng.sample(range(5000), 1500)
        ],
        "rockets": make_rows(
            "rocket_id", [*range(25), 100], rocket_name=_TEXTS, rocket_family=_TEXTS
        ),
        "missions": make_rows(
            "mission_id",
            [*range(35), 100],
            mission_name=_TEXTS,
            type=_TEXTS,
            orbit_name=_TEXTS,
        ),
        "locations": make_rows(
            "location_id",
            [*range(8), 100],
            country_code=_COUNTRIES,
            total_launch_count=[None, 9],
        ),
        "pads": make_rows(
            "pad_id",
            [*range(20), 100],
            location_id=foreign_keys,
            latitude=degrees,
            longitude=degrees,
        ),
        "statuses": make_rows("status_id", [1, 2, 3, 4, 100], status_name=_TEXTS),
        "delete_requests": make_rows(
            "request_id",
            range(60),
            **{dimension.key: foreign_keys for dimension in DIMENSIONS},
        ),
    }
    return tables | {
        u.name: _generate_unchecked_rows(rng, t, tables[t.name])
        for t, u in UNCHECKED_TABLES.items()
    }
