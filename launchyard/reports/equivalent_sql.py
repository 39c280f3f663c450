"""Simple DuckDB SQL equivalents of the exact reports, used as reference queries in tests."""

from launchyard.feed.equivalent_sql import RECORDS_CTES

LAUNCHES_PER_YEAR = """
SELECT year(launch_time)::int AS year, count(*) AS total_launches
FROM launches WHERE status_id = 3 GROUP BY ALL
"""

SUCCESS_RATE_BY_YEAR = """
SELECT year(launch_time)::int AS year,
       100 * count(*) FILTER (status_id = 3) // count(*) AS success_percentage
FROM launches SEMI JOIN statuses USING (status_id) GROUP BY ALL
"""

FAILURE_TREND = """
WITH yearly AS (
    SELECT year(launch_time)::int AS year, count(*) AS n, count(*) FILTER (status_id <> 3) AS failed
    FROM launches WHERE status_id IN (3, 4, 7) AND launch_time IS NOT NULL GROUP BY ALL
)
SELECT y.year, y.n AS completed_launches, y.failed AS failed_launches, y.failed / y.n failure_rate,
       sum(y.failed) OVER pool / sum(y.n) OVER pool AS failure_rate_5y,
       ['down', 'flat', 'up'][sign(y.failed * b.n - b.failed * y.n) + 2] AS direction
FROM yearly y LEFT JOIN yearly b ON b.year = y.year - 1
WINDOW pool AS (ORDER BY y.year RANGE 4 PRECEDING)
"""

LEADING_COUNTRY = """
SELECT year(launch_time)::int AS year, country_code, count(*) AS country_launches
FROM launches JOIN locations USING (location_id) WHERE status_id IN (3, 4, 7)
GROUP BY year, country_code
QUALIFY country_launches = max(country_launches) OVER (PARTITION BY year)
"""

LEAD_CHANGES = f"""
WITH marked AS (
    SELECT *, year - 1 IS DISTINCT FROM lag(year) OVER (PARTITION BY country_code ORDER BY year)
              AS takes_lead
    FROM ({LEADING_COUNTRY}) WHERE year IS NOT NULL
), spells AS (
    SELECT *, max(year) FILTER (takes_lead) OVER (PARTITION BY country_code ORDER BY year)
              AS first_year
    FROM marked
)
SELECT country_code, first_year, max(year) AS last_year, count(*)::int AS years,
       sum(country_launches)::bigint AS launches
FROM spells GROUP BY ALL
"""

ROCKET_FAMILY_STATS = """
SELECT rocket_family, good + bad AS total_launches, good AS successful_launches,
       bad AS failed_launches, 100 * good // nullif(good + bad, 0) AS success_rate
FROM (SELECT rocket_family, count(*) FILTER (status_id = 3) AS good,
             count(*) FILTER (status_id IN (4, 7)) AS bad
      FROM launches JOIN rockets USING (rocket_id) GROUP BY ALL)
"""

TOP_ROCKET_FAMILIES = f"""
SELECT row_number() OVER (ORDER BY total_launches DESC, rocket_family NULLS LAST)::int AS place,
       rocket_family, total_launches, total_launches / sum(total_launches) OVER () AS share
FROM ({ROCKET_FAMILY_STATS}) WHERE total_launches > 0 QUALIFY place <= 3
"""

FAMILY_SUCCESS_STREAKS = """
WITH flights AS (
    SELECT *, count(*) FILTER (status_id <> 3)
              OVER (PARTITION BY rocket_family ORDER BY launch_time, launch_id) AS run
    FROM launches JOIN rockets USING (rocket_id)
    WHERE status_id IN (3, 4, 7) AND launch_time IS NOT NULL
), measured AS (
    SELECT *, count(*) FILTER (status_id = 3) OVER (PARTITION BY rocket_family, run) AS streak
    FROM flights
)
SELECT rocket_family, min(launch_time) AS first_launch_time, max(launch_time) AS last_launch_time,
       count(*) AS total_launches, max(streak) AS longest_streak,
       arg_max(streak, run) AS current_streak
FROM measured GROUP BY ALL
"""

POPULAR_SPACEPORTS = """
SELECT location_id, location_name, count(*) AS total_launches
FROM launches JOIN locations USING (location_id) GROUP BY ALL
"""

TOP_SPACEPORTS_SHARE = f"""
SELECT row_number() OVER busiest::int AS place, *,
       total_launches / sum(total_launches) OVER () AS share,
       sum(total_launches) OVER busiest / sum(total_launches) OVER () AS cumulative_share
FROM ({POPULAR_SPACEPORTS})
WINDOW busiest AS (ORDER BY total_launches DESC, location_id) QUALIFY place <= 5
"""

PAD_TURNAROUND = """
WITH instants AS (
    SELECT DISTINCT pad_id, epoch_us(launch_time) AS micros
    FROM launches WHERE status_id IN (3, 4, 7) AND launch_time IS NOT NULL
), gaps AS (
    SELECT pad_id, (micros - lag(micros) OVER (PARTITION BY pad_id ORDER BY micros)) / 1e6 AS gap
    FROM instants
)
SELECT pad_id, pad_name, count(*) AS launch_times, min(gap) AS min_gap_seconds,
       median(gap) AS median_gap_seconds, max(gap) AS max_gap_seconds
FROM gaps JOIN pads USING (pad_id) GROUP BY ALL
"""

_HAS_VALID_COORDINATES = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

LAUNCH_MAP_GRID = f"""
SELECT (floor(latitude::double / 5) * 5)::int AS cell_latitude,
       (floor(longitude::double / 5) * 5)::int AS cell_longitude, count(*) AS launches,
       count(*) FILTER (status_id IN (4, 7)) AS failed_launches, count(DISTINCT pad_id) AS pads
FROM launches LEFT JOIN (FROM pads WHERE {_HAS_VALID_COORDINATES}) USING (pad_id) GROUP BY ALL
"""

LAUNCH_DETAILS = """
SELECT launch_id, launch_name, launch_time, year(launch_time)::int AS year,
       rocket_name, rocket_family, rocket_variant, mission_name, type AS mission_type, orbit_name,
       location_name, country_code, pad_name, status_name
FROM launches LEFT JOIN rockets USING (rocket_id) LEFT JOIN missions USING (mission_id)
LEFT JOIN locations USING (location_id) LEFT JOIN pads USING (pad_id)
LEFT JOIN statuses USING (status_id)
"""

LAUNCH_ROLLUP = """
SELECT grouping(year) = 0 AS by_year, grouping(country_code) = 0 AS by_country,
       grouping(rocket_family) = 0 AS by_family, year, country_code, rocket_family,
       count(*) AS launches, count(*) FILTER (status_id = 3) AS successful_launches,
       count(*) FILTER (status_id IN (4, 7)) AS failed_launches
FROM (SELECT *, year(launch_time)::int AS year FROM launches)
LEFT JOIN locations USING (location_id) LEFT JOIN rockets USING (rocket_id)
GROUP BY CUBE (year, country_code, rocket_family) HAVING count(*) > 0
"""

MISSION_MIX = """
SELECT (year(launch_time) // 10 * 10)::int AS decade, type, orbit_name, count(*) AS total_launches,
       count(DISTINCT m.mission_id) AS missions,
       100 * count(*) FILTER (status_id = 3) // count(*) AS success_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY decade) AS decade_share
FROM launches l LEFT JOIN missions m ON m.mission_id = l.mission_id WHERE status_id IN (3, 4, 7)
GROUP BY decade, type, orbit_name
"""

LAUNCH_STATUS_HISTORY = f"""
WITH {RECORDS_CTES}, versions AS (
    SELECT launch_name, rocket_id, status_id, launch_time, last_updated_api AS valid_from
    FROM sound WHERE launch_name IS NOT NULL AND last_updated_api IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY launch_name, rocket_id, last_updated_api)
), changes AS (
    SELECT * FROM versions WINDOW w AS (PARTITION BY launch_name, rocket_id ORDER BY valid_from)
    QUALIFY status_id IS DISTINCT FROM lag(status_id) OVER w
         OR launch_time IS DISTINCT FROM lag(launch_time) OVER w
)
SELECT launch_name, rocket_id, row_number() OVER later::int AS version, status_id, launch_time,
       valid_from, lead(valid_from) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY launch_name, rocket_id ORDER BY valid_from)
"""
