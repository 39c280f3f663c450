"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
import random
from datetime import datetime, timedelta

import pytest

from launchyard.reports.estimates import (
    FLEET_SKETCHES,
    approx_fleet_size,
    approx_update_lag,
    estimate_total_fleet_size,
    frequent_rockets,
)
from tests.support.builders import add_rows, write_data
from tests.support.compare import connect_duckdb, collect_tuples


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Build a dataset that exceeds sketch capacity, with rocket frequencies above and below 1%."""
    rng = random.Random(0)
    rocket_ids = (
        [1] * 20_000 + [2] * 600 + [3] * 535 + list(range(10, 38_875)) + [None] * 900
    )
    launches = [
        {
            "launch_id": launch_id,
            "rocket_id": rocket_id,
            "mission_id": launch_id // 2,
            "status_id": 3,
            "launch_time": datetime(2000 + launch_id % 2, 1, 1),
            "last_updated_api": datetime(2000, 1, 1)
            + timedelta(days=rng.expovariate(0.01)),
        }
        for launch_id, rocket_id in enumerate(rng.sample(rocket_ids, len(rocket_ids)))
    ]
    dataset_dir = write_data(tmp_path_factory.mktemp("large"))
    for part in range(4):
        add_rows(dataset_dir, "launches", launches[part::4])
    return dataset_dir


@pytest.fixture(params=["sample_dir", "awkward_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_fleet_size_is_within_error_bound(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT grouping(y) = 1, y, count(*),
                  count(DISTINCT rocket_id), count(DISTINCT mission_id)
           FROM (SELECT *, year(launch_time) AS y FROM launches WHERE status_id IN (3, 4, 7))
           GROUP BY ROLLUP (y)""",
    )
    actual = {
        row[:2]: row[2:] for row in collect_tuples(approx_fleet_size(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for is_grand_total, year, launch_count, *distinct_counts in expected:
        assert actual[is_grand_total, year][0] == launch_count
        assert actual[is_grand_total, year][1:] == pytest.approx(
            distinct_counts, rel=0.03
        )


def test_fleet_sketches_merge_across_years(spark, sample_dir, warehouse):
    approx_fleet_size(spark, sample_dir, warehouse.root)
    merged = estimate_total_fleet_size(
        warehouse.read(FLEET_SKETCHES).where("year >= 2000")
    ).first()
    ((rocket_count,),) = query_duckdb(
        sample_dir,
        """SELECT count(DISTINCT rocket_id) FROM launches
           WHERE status_id IN (3, 4, 7) AND year(launch_time) >= 2000""",
    )
    assert merged.approx_rockets == pytest.approx(rocket_count, rel=0.03)


def test_update_lag_quantiles_are_within_rank_error(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT status_id, list(lag / 1e6 ORDER BY lag)
           FROM (SELECT *, epoch_us(last_updated_api) - epoch_us(launch_time) AS lag FROM launches)
           WHERE lag IS NOT NULL GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:] for row in collect_tuples(approx_update_lag(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for status_id, lags in expected:
        count, *estimates = actual[status_id]
        assert count == len(lags)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = max(math.floor((quantile - 0.002) * count) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.002) * count), count - 1)
            assert lags[min_rank] <= estimate <= lags[max_rank]


def test_frequent_rockets_finds_heavy_hitters(spark, data_dir):
    counts = dict(
        query_duckdb(
            data_dir, "SELECT rocket_id, count(rocket_id) FROM launches GROUP BY 1"
        )
    )
    names = dict(query_duckdb(data_dir, "SELECT rocket_id, rocket_name FROM rockets"))
    total = sum(counts.values())
    actual = collect_tuples(frequent_rockets(spark, data_dir))
    assert {row[0] for row in actual} >= {
        key for key in counts if counts[key] >= 0.01 * total
    }
    for rocket_id, name, estimate in actual:
        assert name == names.get(rocket_id)
        assert counts[rocket_id] >= 0.009 * total
        assert abs(estimate - counts[rocket_id]) <= 0.001 * total
