"""Tests that final streaming results are independent of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.streaming import StreamingQuery

from launchyard.functions.outcomes import sum_counts
from launchyard.model import ROCKETS, Table
from launchyard.plans.merges import remove_duplicate_launches
from launchyard.sources.tables import read_table
from launchyard.streaming import equivalent_sql
from launchyard.streaming.launches import stream_family_stats, stream_leading_country
from launchyard.streaming.pages import stream_feed_health, stream_ingest
from launchyard.streaming.records import (
    LAUNCH_STATES,
    NEW_MISSIONS,
    stream_latest_launch_state,
    stream_launches_per_year,
    stream_new_missions,
)
from launchyard.streaming.runner import LiveTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import (
    add_rows,
    entry,
    delete_last_commit,
    write_landing_files,
    page,
    raw_page,
    record,
)
from tests.support.compare import assert_matches_sql, collect_tuples

STREAMED_TABLES = {
    stream_family_stats: "launches",
    stream_leading_country: "launches",
    stream_latest_launch_state: "launch_records",
    stream_launches_per_year: "launch_records",
    stream_new_missions: "launch_records",
    stream_feed_health: "feed_pages",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_sql_with_out_of_order_input_and_batch_replays(
    spark, data, warehouse, job
):
    tables = generate_edge_case_tables(seed=1)
    rows = tables.pop(STREAMED_TABLES[job])
    data_dir = data(**tables)
    for run_index in range(3):
        add_rows(data_dir, STREAMED_TABLES[job], rows[run_index::3])
        result_df = job(spark, data_dir, warehouse.root)
        delete_last_commit(warehouse)
    assert_matches_sql(
        result_df, getattr(equivalent_sql, job.__name__.upper()), data_dir
    )


def test_rescheduled_launch_moves_to_new_year_and_stale_update_is_ignored(
    spark, data, warehouse
):
    def ingest_version(seq, day, year, status_id):
        updated_at = f"2020-01-0{day}T00:00:00"
        launch_time = f"{year}-01-01T00:00:00"
        add_rows(
            data_dir,
            "launch_records",
            [
                record(
                    seq,
                    last_updated_api=updated_at,
                    launch_time=launch_time,
                    status_id=status_id,
                )
            ],
        )
        return collect_tuples(stream_launches_per_year(spark, data_dir, warehouse.root))

    data_dir = data()
    assert ingest_version(seq=1, day=2, year=2020, status_id=1) == [(2020, 0, 0, 1)]
    assert ingest_version(seq=2, day=3, year=2021, status_id=3) == [(2021, 1, 0, 0)]
    assert ingest_version(seq=3, day=1, year=2019, status_id=4) == [(2021, 1, 0, 0)]


def test_batch_without_duplicates_skips_deduplication_scan(
    spark, warehouse, tmp_path, monkeypatch
):
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def record_progress_and_stop(query):
        input_row_counts.extend(
            progress["numInputRows"] for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    pages = [page(1, [entry()] * 2), page(2, [entry()]), raw_page(3, None)]
    launches_df = stream_ingest(
        spark, write_landing_files(tmp_path / "landing", pages), warehouse.root
    )
    assert sorted(collect_tuples(launches_df, "launch_id")) == [(1,), (2,), (101,)]
    # The two non-empty files are each scanned twice: once for page numbers and once for records.
    assert sum(input_row_counts) == 4


def test_stream_with_trigger_interval_runs_until_stopped(spark, data, warehouse):
    def wait_for_launch_count(expected_count):
        deadline = time.monotonic() + 120
        while warehouse.read(LAUNCH_STATES).count() != expected_count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    data_dir = data(launch_records=[record(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_launch_state, spark, data_dir, warehouse.root, "1 second"
        )
        try:
            wait_for_launch_count(1)
            add_rows(data_dir, "launch_records", [record(2, launch_name="Another")])
            wait_for_launch_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_live_table_merges_between_compactions_and_ignores_replayed_batches(
    spark, warehouse
):
    table = Table.of("totals", key="bigint", total="bigint")
    table = table.merged_by(lambda df: df.groupBy("key").agg(*sum_counts("total")))
    live_table = LiveTable(warehouse, table, 3)
    for batch_id in [0, 1, 1, 2, 3, 3, 4]:
        live_table.upsert(batch_id, spark.sql("SELECT 7L AS key, 10L AS total"))
        assert collect_tuples(warehouse.read(table)) == [(7, 10 * (batch_id + 1))]
    assert collect_tuples(table.merge(live_table.rows_before(3))) == [(7, 30)]
    with pytest.raises(RuntimeError, match="ahead"):
        live_table.upsert(0, warehouse.read(table))


@pytest.mark.parametrize(
    "job, table",
    [(stream_latest_launch_state, LAUNCH_STATES), (stream_new_missions, NEW_MISSIONS)],
)
def test_batch_readers_see_every_micro_batch(spark, data, warehouse, job, table):
    data_dir = data()
    for seq in (1, 2):
        add_rows(
            data_dir, "launch_records", [record(seq, rocket_id=seq, mission_id=seq)]
        )
        job(spark, data_dir, warehouse.root)
    assert (
        warehouse.read(table).count()
        == read_table(spark, warehouse.root, table).count()
        == 2
    )


def test_running_stream_reconciles_late_page_after_catching_up(
    spark, warehouse, tmp_path
):
    def publish_page_and_wait(page_no, family):
        # Stage and rename so that files appear atomically, as is required of a crawler.
        write_landing_files(
            tmp_path / "draft", [page(page_no, [entry(rocket_family=family)])]
        )
        (tmp_path / "draft").rename(landing_dir / family)
        deadline = time.monotonic() + 120
        while collect_tuples(warehouse.read(ROCKETS), "rocket_family") != [(family,)]:
            assert not future.done(), str(future.exception())
            assert time.monotonic() < deadline
            time.sleep(0.5)

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_ingest, spark, str(landing_dir), warehouse.root, "1 second"
        )
        try:
            publish_page_and_wait(2, "Later")
            publish_page_and_wait(1, "First")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2
