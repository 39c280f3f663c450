"""DuckDB reference queries that tests compare with each stream's output after all input is processed."""

from launchyard.feed.equivalent_sql import PAGES_CTES, RECORDS_CTES
from launchyard.plans.equivalent_sql import LAUNCHES_OF_PAGED_LOAD
from launchyard.reports.equivalent_sql import LEADING_COUNTRY, ROCKET_FAMILY_STATS

STREAM_INGEST = LAUNCHES_OF_PAGED_LOAD
STREAM_FAMILY_STATS = ROCKET_FAMILY_STATS
STREAM_LEADING_COUNTRY = LEADING_COUNTRY

STREAM_FEED_HEALTH = f"""
WITH {PAGES_CTES}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS pages,
       count(*) - count(v.records) AS unreadable_pages,
       coalesce(sum(v.records), 0)::bigint AS records,
       coalesce(sum(faulty_records), 0)::bigint AS faulty_records
FROM verdicts v JOIN envelopes USING (page_no) GROUP BY ALL
"""

STREAM_LATEST_LAUNCH_STATE = f"""
WITH {RECORDS_CTES}
SELECT launch_name, rocket_id, seq, status_id, pad_id, launch_time, last_updated_api FROM newest
"""

STREAM_LAUNCHES_PER_YEAR = f"""
WITH {RECORDS_CTES}
SELECT year(launch_time)::int AS year, count(*) FILTER (status_id = 3) AS successful_launches,
       count(*) FILTER (status_id IN (4, 7)) AS failed_launches,
       count(*) FILTER (status_id NOT IN (3, 4, 7)) AS other_launches
FROM newest GROUP BY ALL
"""

STREAM_NEW_MISSIONS = f"""
WITH {RECORDS_CTES}
SELECT mission_id, mission_name, type, orbit_name, mission_description, seq AS first_seq,
       count(*) OVER mission AS records
FROM sound ANTI JOIN missions USING (mission_id) WHERE mission_id IS NOT NULL
WINDOW mission AS (PARTITION BY mission_id) QUALIFY seq = min(seq) OVER mission
"""
