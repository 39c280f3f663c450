"""Registry of the jobs available from the command line.

Each job takes a SparkSession, an input directory and job-specific options, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from launchyard.feed import backup, crawl, fields, records
from launchyard.learning import failure_odds, failure_risk, mission_types
from launchyard.plans import (
    append,
    constraints,
    deletes,
    entities,
    layout,
    merges,
    paged,
    programs,
    publishing,
    refresh,
    relational,
    screening,
    views,
)
from launchyard.quality import incoming, stored
from launchyard.reports import (
    countries,
    dashboards,
    estimates,
    families,
    history,
    spaceports,
    yearly,
)
from launchyard.streaming import launches as launch_streams
from launchyard.streaming import pages as page_streams
from launchyard.streaming import records as record_streams

Job = Callable[..., DataFrame]

GROUPS: dict[str, list[Job]] = {
    "Inspect a crawl": [
        crawl.scan_pages,
        crawl.page_manifest,
        crawl.recrawl_plan,
        crawl.follow_next_links,
        crawl.flatten_records,
        fields.flatten_all_fields,
        fields.feed_field_profile,
        records.clean_records,
    ],
    "Back up and restore": [
        backup.archive_pages,
        backup.export_record_pages,
        refresh.restore_from_archive,
    ],
    "Load": [
        refresh.full_refresh,
        refresh.feed_to_leading_country,
        refresh.feed_to_family_stats,
        paged.load_in_batches,
        paged.resume_interrupted_load,
        append.incremental_append,
        append.strict_append,
        entities.load_rockets,
        entities.load_missions,
        entities.load_locations,
        entities.load_pads,
        entities.load_statuses,
        entities.load_launches,
        entities.insert_if_absent,
        programs.load_providers_and_programs,
        relational.feed_to_database,
        relational.database_load,
        relational.database_views,
    ],
    "Check": [
        screening.reject_bad_pages,
        screening.quarantine_bad_records,
        incoming.check_domains,
        incoming.check_primary_keys,
        incoming.dimension_conflicts,
        incoming.reconcile_feed,
        stored.check_stored_tables,
        stored.check_foreign_keys,
        stored.check_pad_locations,
        stored.check_location_counters,
        stored.unused_dimension_rows,
    ],
    "Maintain": [
        merges.upsert_locations,
        merges.upsert_launches,
        merges.remove_duplicate_launches,
        deletes.delete_missions,
        deletes.delete_restricted,
        constraints.enforce_constraints,
        layout.cluster_by_key,
        publishing.publish_warehouse,
        views.leading_country_view,
        views.rocket_family_stats_view,
    ],
    "Report": [
        yearly.launches_per_year,
        yearly.success_rate_by_year,
        yearly.failure_trend,
        countries.leading_country,
        countries.lead_changes,
        families.rocket_family_stats,
        families.top_rocket_families,
        families.family_success_streaks,
        spaceports.popular_spaceports,
        spaceports.top_spaceports_share,
        spaceports.pad_turnaround,
        spaceports.launch_map_grid,
        spaceports.spaceport_clusters,
        dashboards.launch_details,
        dashboards.launch_rollup,
        dashboards.mission_mix,
        history.launch_status_history,
    ],
    "Estimate and predict": [
        estimates.approx_fleet_size,
        estimates.approx_update_lag,
        estimates.frequent_rockets,
        failure_odds.failure_trend_model,
        failure_risk.predict_launch_failure,
        mission_types.classify_mission_type,
    ],
    "Stream": [
        page_streams.stream_ingest,
        page_streams.stream_feed_health,
        record_streams.stream_new_missions,
        record_streams.stream_latest_launch_state,
        record_streams.stream_launches_per_year,
        launch_streams.stream_leading_country,
        launch_streams.stream_family_stats,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
