"""Reports that update incrementally as launches are appended to the fact table.

Only new launches are aggregated, using the same code as the batch reports, and the results are
merged into the stored totals. Late-arriving data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchyard.functions.outcomes import sum_counts
from launchyard.model import LAUNCHES, LOCATIONS, ROCKETS, Table
from launchyard.operators.batches import join_batch
from launchyard.reports.countries import (
    count_launches_by_country_year,
    get_yearly_leaders,
)
from launchyard.reports.families import family_stats, count_outcomes_by_rocket
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse
from launchyard.streaming.runner import LiveTable, create_table_stream_job


def _sum_country_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year", "country_code").agg(*sum_counts("country_launches"))


FAMILY_STATS = Table.of(
    "live_family_stats",
    rocket_family="string",
    total_launches="bigint",
    successful_launches="bigint",
    failed_launches="bigint",
    success_rate="bigint",
).merged_by(family_stats)
COUNTRY_YEARS = Table.of(
    "live_country_years", year="int", country_code="string", country_launches="bigint"
).merged_by(_sum_country_counts)
LEADING_COUNTRIES = COUNTRY_YEARS.extended("live_leading_countries")


def stream_family_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the rocket family statistics in `live_family_stats`."""
    warehouse = Warehouse(spark, warehouse_dir)
    stats_table = LiveTable(warehouse, FAMILY_STATS)

    def process_batch(launches: DataFrame, batch_id: int) -> None:
        families = read_table(spark, data_dir, ROCKETS).select(
            "rocket_id", "rocket_family"
        )
        with ScratchDir(spark) as scratch:
            counts_with_family = join_batch(
                count_outcomes_by_rocket(launches),
                families,
                ["rocket_id"],
                "inner",
                scratch,
            )
            stats_table.upsert(batch_id, family_stats(counts_with_family))

    job, stream = create_table_stream_job(
        warehouse, FAMILY_STATS.name, data_dir, LAUNCHES, every
    )
    job.run(stream.select("rocket_id", "status_id"), process_batch)
    return warehouse.read(FAMILY_STATS)


def stream_leading_country(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each year's leading country in `live_leading_countries`.

    Later batches can change the leader, so `live_country_years` stores counts for all countries.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    counts_table = LiveTable(warehouse, COUNTRY_YEARS)

    def process_batch(launches: DataFrame, batch_id: int) -> None:
        counts_table.upsert(
            batch_id,
            count_launches_by_country_year(
                launches, read_table(spark, data_dir, LOCATIONS)
            ),
        )
        warehouse.replace(
            LEADING_COUNTRIES, get_yearly_leaders(warehouse.read(COUNTRY_YEARS))
        )

    job, stream = create_table_stream_job(
        warehouse, LEADING_COUNTRIES.name, data_dir, LAUNCHES, every
    )
    job.run(
        stream.select("launch_id", "location_id", "status_id", "launch_time"),
        process_batch,
    )
    return warehouse.read(LEADING_COUNTRIES)
