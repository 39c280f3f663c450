"""The data checks stated in DuckDB SQL. Tests compare the two."""

from launchyard.feed.equivalent_sql import RECORDS_CTES
from launchyard.model import DIMENSIONS, STAR_TABLES, Table

CHECK_DOMAINS = f"""
WITH {RECORDS_CTES}
SELECT seq, p.column_name, p.problem, p.raw_value
FROM (SELECT seq, unnest(problems) AS p FROM typed) WHERE p.problem <> 'missing'
"""

_STORED_AND_INCOMING_KEYS = " UNION ALL ".join(
    f"""SELECT '{table.name}', {table.key}, true FROM {table.name}
        UNION ALL
        SELECT '{table.name}', typed.{table.key}, false FROM typed JOIN raw USING (seq)
        WHERE '{table.name}' <> 'missions' OR raw.mission_id <> ''"""
    for table in DIMENSIONS
)
CHECK_PRIMARY_KEYS = f"""
WITH {RECORDS_CTES}, pool (table_name, key_value, is_stored) AS ({_STORED_AND_INCOMING_KEYS})
SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows
FROM pool GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
"""

DIMENSION_CONFLICTS = f"WITH {RECORDS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS key_value, '{column}' AS column_name,
               count(DISTINCT [{column}]) AS distinct_values, min(seq) AS first_seq,
               count(*) FILTER ({column} IS DISTINCT FROM kept) AS differing_records
        FROM (SELECT *, first_value({column}) OVER (PARTITION BY {table.key} ORDER BY seq) AS kept
              FROM sound WHERE {table.key} IS NOT NULL)
        GROUP BY {table.key} HAVING differing_records > 0"""
    for table in DIMENSIONS
    for column in table.columns[1:]
)

RECONCILE_FEED = f"""
WITH {RECORDS_CTES}, held AS (
    SELECT * FROM launches WHERE launch_name IS NOT NULL AND rocket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY launch_name, rocket_id
                               ORDER BY last_updated_api DESC NULLS LAST, launch_id DESC) = 1
)
SELECT launch_name, rocket_id,
       CASE WHEN launch_id IS NULL THEN 'new' WHEN seq IS NULL THEN 'stored_only'
            WHEN h.status_id IS DISTINCT FROM n.status_id
                 OR h.launch_time IS DISTINCT FROM n.launch_time THEN 'changed'
            ELSE 'unchanged' END AS change,
       h.status_id AS stored_status_id, n.status_id AS feed_status_id,
       h.launch_time AS stored_launch_time, n.launch_time AS feed_launch_time
FROM held h FULL JOIN newest n USING (launch_name, rocket_id)
"""


def _build_too_long_predicate(table: Table) -> str:
    return " OR ".join(
        f"len(rtrim({f.name}, ' ')) > {f.limit}" for f in table.fields if f.limit
    )


CHECK_STORED_TABLES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
               count(*) - count({table.key}) AS null_keys,
               count({table.key}) - count(DISTINCT {table.key}) AS surplus_rows,
               count(*) FILTER ({_build_too_long_predicate(table)}) AS overlong_rows
        FROM {table.name}""" for table in STAR_TABLES
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT launch_id, '{table.key}' AS column_name, {table.key} AS key_value
        FROM launches ANTI JOIN {table.name} USING ({table.key}) WHERE {table.key} IS NOT NULL"""
    for table in DIMENSIONS
)

UNUSED_DIMENSION_ROWS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS key_value,
               {table.key.replace("_id", "_name")} AS name
        FROM {table.name} ANTI JOIN launches USING ({table.key})"""
    for table in DIMENSIONS
)

CHECK_PAD_LOCATIONS = """
SELECT pad_id, l.location_id AS launch_location_id, p.location_id AS pad_location_id,
       s.location_id IS NOT NULL AS pad_location_known,
       count(*) AS launches, min(launch_id) AS first_launch_id
FROM launches l JOIN pads p USING (pad_id) LEFT JOIN locations s ON s.location_id = p.location_id
WHERE l.location_id IS DISTINCT FROM p.location_id
GROUP BY ALL
"""

CHECK_LOCATION_COUNTERS = """
SELECT s.location_id, total_launch_count AS claimed_launches, count(launch_id) AS loaded_launches,
       count(launch_id) - total_launch_count AS difference
FROM locations s LEFT JOIN launches l ON l.location_id = s.location_id AND status_id IN (3, 4, 7)
GROUP BY s.location_id, total_launch_count
"""
