"""Streaming jobs that update tables from raw records, tolerating late and duplicate records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest

from launchyard.feed.records import (
    newest_versions,
    get_valid_records,
    deduplicate_records,
)
from launchyard.functions.outcomes import (
    is_completed,
    launch_year,
    outcome_counts,
    sum_counts,
)
from launchyard.model import LAUNCH_NATURAL_KEY, LAUNCH_RECORDS, MISSIONS, Table
from launchyard.operators.batches import absent_from
from launchyard.operators.picking import first_per_key
from launchyard.operators.sieve import split_by_key_bitmap
from launchyard.session import run_concurrently
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse
from launchyard.streaming.runner import (
    REWRITE_EVERY,
    LiveTable,
    StreamDeduplicator,
    create_table_stream_job,
)

_OUTCOMES = ["successful_launches", "failed_launches", "other_launches"]


def _sum_yearly_counts(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("year")
        .agg(*sum_counts(*_OUTCOMES))
        .where(greatest(*_OUTCOMES) > 0)
    )


def _merge_mission_records(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["mission_id"], ["first_seq"], records=F.sum("records"))


LAUNCH_STATES = Table.of(
    "live_launch_states",
    launch_name="string",
    rocket_id="bigint",
    seq="bigint",
    status_id="bigint",
    pad_id="bigint",
    launch_time="timestamp_ntz",
    last_updated_api="timestamp_ntz",
).merged_by(newest_versions)
COUNTED_STATES = LAUNCH_STATES.extended("live_yearly_counted_states").merged_by(
    newest_versions
)
YEARLY_COUNTS = Table.of(
    "live_yearly_counts", year="int", **dict.fromkeys(_OUTCOMES, "bigint")
).merged_by(_sum_yearly_counts)
NEW_MISSIONS = MISSIONS.extended(
    "live_new_missions", first_seq="bigint", records="bigint"
).merged_by(_merge_mission_records)


def _count_by_year(states_df: DataFrame, sign: int) -> DataFrame:
    counts_df = states_df.groupBy(launch_year()).agg(
        *outcome_counts(), count_if(~is_completed()).alias("other_launches")
    )
    return counts_df.withColumns(
        {outcome: col(outcome) * sign for outcome in _OUTCOMES}
    )


def stream_latest_launch_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each launch's latest status and planned time, ignoring stale late arrivals."""
    warehouse = Warehouse(spark, warehouse_dir)
    states_table = LiveTable(warehouse, LAUNCH_STATES, REWRITE_EVERY)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        states_table.upsert(batch_id, batch_df)

    job, stream_df = create_table_stream_job(
        warehouse, LAUNCH_STATES.name, data_dir, LAUNCH_RECORDS, every
    )
    job.run(get_valid_records(stream_df).select(*LAUNCH_STATES.columns), on_batch)
    return warehouse.read(LAUNCH_STATES)


def stream_launches_per_year(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain yearly launch counts, adjusting them when a launch's outcome or date changes.

    For each launch in a batch, the previously counted state is retracted and the latest is added.
    The states of other launches are neither merged nor shuffled.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    states_table = LiveTable(warehouse, COUNTED_STATES, REWRITE_EVERY)
    counts_table = LiveTable(warehouse, YEARLY_COUNTS)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            updates_df = scratch.keep(newest_versions(batch_df))
            candidates_df, _ = split_by_key_bitmap(
                states_table.rows_before(batch_id), updates_df, LAUNCH_NATURAL_KEY
            )
            previous_df = scratch.keep(
                newest_versions(candidates_df).join(
                    updates_df, LAUNCH_NATURAL_KEY, "semi"
                )
            )
            latest_df = newest_versions(updates_df.unionByName(previous_df))
            deltas_df = _count_by_year(latest_df, 1).unionByName(
                _count_by_year(previous_df, -1)
            )
            run_concurrently(
                spark,
                [
                    partial(states_table.upsert, batch_id, updates_df),
                    partial(counts_table.upsert, batch_id, deltas_df),
                ],
            )

    job, stream_df = create_table_stream_job(
        warehouse, YEARLY_COUNTS.name, data_dir, LAUNCH_RECORDS, every
    )
    job.run(get_valid_records(stream_df).select(*COUNTED_STATES.columns), on_batch)
    return warehouse.read(YEARLY_COUNTS)


def stream_new_missions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of missions that appear in the feed but are not yet in the warehouse.

    Processed sequence numbers are also stored, so duplicates are dropped however late they arrive.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    missions_table = LiveTable(warehouse, NEW_MISSIONS, REWRITE_EVERY)
    deduplicator = StreamDeduplicator(warehouse, f"{NEW_MISSIONS.name}_seen", "seq")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            unseen_df = deduplicator.unseen(
                batch_id, scratch.keep(deduplicate_records(batch_df))
            )
            batch_missions_df = _merge_mission_records(
                unseen_df.selectExpr("*", "seq AS first_seq", "1L AS records")
            )
            existing_df = read_table(spark, data_dir, MISSIONS)
            new_missions_df = absent_from(
                batch_missions_df, existing_df, ["mission_id"], scratch
            )
            run_concurrently(
                spark,
                [
                    partial(deduplicator.upsert, batch_id, unseen_df),
                    partial(missions_table.upsert, batch_id, new_missions_df),
                ],
            )

    job, stream_df = create_table_stream_job(
        warehouse, NEW_MISSIONS.name, data_dir, LAUNCH_RECORDS, every
    )
    mission_records_df = get_valid_records(stream_df).where("mission_id IS NOT NULL")
    job.run(mission_records_df.select("seq", *MISSIONS.columns), on_batch)
    return warehouse.read(NEW_MISSIONS)
