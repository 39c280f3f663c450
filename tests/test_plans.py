"""Tests for physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest

from launchyard.feed.crawl import flatten_records, scan_pages
from launchyard.feed.pages import flatten, validate_pages
from launchyard.feed.records import clean_records
from launchyard.model import LAUNCH_RECORDS, LOCATIONS
from launchyard.plans.entities import build_dimension_rows
from launchyard.plans.screening import validate_raw_records
from launchyard.quality.incoming import (
    check_domains,
    check_primary_keys,
    dimension_conflicts,
    reconcile_feed,
)
from launchyard.quality.stored import check_foreign_keys
from launchyard.reports.countries import leading_country
from launchyard.reports.dashboards import launch_rollup, mission_mix
from launchyard.reports.families import family_success_streaks, rocket_family_stats
from launchyard.reports.history import launch_status_history
from launchyard.reports.spaceports import pad_turnaround
from launchyard.reports.yearly import launches_per_year
from launchyard.sources.page_files import read_pages
from launchyard.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan):
    plan_text = plan(launches_per_year(spark, sample_dir))
    assert "EqualTo(status_id,3)" in plan_text
    assert "ReadSchema: struct<status_id:bigint,launch_time:timestamp_ntz>" in plan_text


def test_dimension_load_reads_only_required_columns(spark, sample_dir, scratch, plan):
    valid_df, _ = validate_raw_records(
        read_table(spark, sample_dir, LAUNCH_RECORDS), scratch
    )
    schemas = "".join(
        re.findall("ReadSchema: .*", plan(build_dimension_rows(valid_df, LOCATIONS)))
    )
    assert "country_code" in schemas
    assert not any(field in schemas for field in ("latitude", "mission", "rocket"))


def test_filter_on_validation_result_does_not_reparse_pages(spark, sample_dir, plan):
    validated_df = validate_pages(read_pages(spark, sample_dir))
    filtered_df = validated_df.where("reason IS NULL AND records > 0")
    assert plan(filtered_df).count("from_json") == plan(validated_df).count("from_json")
    assert "Exchange" not in plan(filtered_df)
    flattened_df = flatten(read_pages(spark, sample_dir))
    assert plan(flattened_df).count("from_json") == plan(validated_df).count(
        "from_json"
    )


@pytest.mark.parametrize(
    "job",
    [
        scan_pages,
        flatten_records,
        clean_records,
        check_domains,
        check_primary_keys,
        check_foreign_keys,
        dimension_conflicts,
        reconcile_feed,
        leading_country,
        rocket_family_stats,
        family_success_streaks,
        launch_status_history,
        launch_rollup,
        mission_mix,
        pad_turnaround,
    ],
)
def test_plan_has_no_python_udf_cartesian_join_broadcast_or_single_partition(
    spark, sample_dir, as_if_large, plan, job
):
    plan_text = plan(job(spark, sample_dir))
    assert not re.search(
        "Python|InArrow|Cartesian|Broadcast|SinglePartition", plan_text
    )
