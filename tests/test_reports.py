"""Tests for report rows and sort order, using hand-computed results for nine launches."""

from datetime import datetime

import pytest
from launchyard.reports.countries import lead_changes, leading_country
from launchyard.reports.families import rocket_family_stats, top_rocket_families
from launchyard.reports.spaceports import popular_spaceports, top_spaceports_share
from launchyard.reports.yearly import (
    failure_trend,
    launches_per_year,
    success_rate_by_year,
)
from tests.support.compare import collect_tuples

# (rocket_id, location_id, status_id, year)
_LAUNCHES = [
    (1, 1, 3, 2020),
    (2, 2, 4, 2020),
    (3, 1, 3, 2021),
    (4, 3, 7, 2021),
    (4, 3, 7, 2021),
    (5, 2, 2, 2022),
    (1, 2, 3, 2021),
    (6, None, 3, None),
    (None, 1, None, 2021),
]
_FAMILIES = ["Alpha", "Alpha", "Alpha", None, "Beta", "Gamma"]
_FAMILY_STATS = [
    ("Alpha", 4, 3, 1, 75),
    (None, 2, 0, 2, 0),
    ("Gamma", 1, 1, 0, 100),
    ("Beta", 0, 0, 0, None),
]


@pytest.fixture
def nine_launches(data):
    return data(
        launches=[
            {
                "launch_id": launch_id,
                "rocket_id": rocket_id,
                "location_id": location_id,
                "status_id": status_id,
                "launch_time": year and datetime(year, 1, 1, 0, 30),
            }
            for launch_id, (rocket_id, location_id, status_id, year) in enumerate(
                _LAUNCHES
            )
        ],
        rockets=[
            {"rocket_id": n, "rocket_family": name}
            for n, name in enumerate(_FAMILIES, 1)
        ],
        locations=[
            {"location_id": n, "location_name": "Cape", "country_code": code}
            for n, code in enumerate(["XBB", "XAA", "XBB"], 1)
        ],
        statuses=[{"status_id": n} for n in (2, 3, 4, 7)],
    )


@pytest.mark.parametrize(
    "report, expected",
    [
        (launches_per_year, [(2021, 2), (2020, 1), (None, 1)]),
        (leading_country, [(2020, "XAA", 1), (2020, "XBB", 1), (2021, "XBB", 3)]),
        (lead_changes, [("XAA", 2020, 2020, 1, 1), ("XBB", 2020, 2021, 2, 4)]),
        (success_rate_by_year, [(2020, 50), (2021, 50), (2022, 0), (None, 100)]),
        (failure_trend, [(2020, 2, 1, 0.5, 0.5, None), (2021, 4, 2, 0.5, 0.5, "flat")]),
        (rocket_family_stats, _FAMILY_STATS),
        (
            top_rocket_families,
            [(1, "Alpha", 4, 4 / 7), (2, None, 2, 2 / 7), (3, "Gamma", 1, 1 / 7)],
        ),
        (popular_spaceports, [(1, "Cape", 3), (2, "Cape", 3), (3, "Cape", 2)]),
    ],
)
def test_report_returns_expected_rows_in_order(spark, nine_launches, report, expected):
    assert collect_tuples(report(spark, nine_launches)) == expected


def test_share_denominator_includes_spaceports_outside_top_n(spark, nine_launches):
    top_df = top_spaceports_share(spark, nine_launches, places=2)
    assert collect_tuples(top_df, "location_id", "share", "cumulative_share") == [
        (1, 3 / 8, 3 / 8),
        (2, 3 / 8, 6 / 8),
    ]
