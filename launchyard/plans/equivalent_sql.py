"""What the loads, merges and deletes return, stated in DuckDB SQL. Tests compare the two."""

from launchyard.feed.equivalent_sql import PAGES_CTES, RECORDS_CTES
from launchyard.model import DIMENSIONS, LAUNCHES, STAR_TABLES, Table
from launchyard.reports.equivalent_sql import LEADING_COUNTRY, ROCKET_FAMILY_STATS

_FACT_COLUMNS = ", ".join(LAUNCHES.columns[1:])

# `first_<dimension>` has the first loaded record of each key.
_FIRST_ROW_CTES = ", ".join(
    f"""first_{table.name} AS (
        SELECT * FROM loaded WHERE {table.key} IS NOT NULL
        QUALIFY seq = min(seq) OVER (PARTITION BY {table.key}))"""
    for table in DIMENSIONS
)


def _build_star_ctes(source: str, launch_id: str) -> str:
    """Definitions that put the six tables of a load from scratch in place of the stored ones."""
    dimensions = (
        f"{table.name} AS (SELECT {', '.join(table.columns)} FROM first_{table.name})"
        for table in DIMENSIONS
    )
    launches = (
        f"launches AS (SELECT {launch_id} AS launch_id, {_FACT_COLUMNS} FROM loaded)"
    )
    return f"WITH {source}, {_FIRST_ROW_CTES}, {', '.join(dimensions)}, {launches}"


def _build_enriched_launches_sql(attributes: str, prefix: str = "") -> str:
    joins = (
        f"LEFT JOIN {prefix}{table.name} ON {prefix}{table.name}.{table.key} = l.{table.key}"
        for table in DIMENSIONS
    )
    return f"SELECT l.*, {attributes} FROM {prefix}launches l {' '.join(joins)}"


_STAR_FROM_PAGES = _build_star_ctes(PAGES_CTES, "seq")
_SEQUENTIAL_ID = "row_number() OVER (ORDER BY seq)"
_STAR_FROM_RECORDS = _build_star_ctes(RECORDS_CTES, _SEQUENTIAL_ID)
_NAME_COLUMNS = "rocket_family, mission_name, country_code, pad_name, status_name"
_SAMPLE_COLUMNS = (
    "rocket_family, mission_name, total_launch_count, pad_name, status_description"
)
_NEXT_ID = "(SELECT coalesce(max(launch_id), 0) FROM launches) + row_number() OVER (ORDER BY seq)"

_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
               min({table.key}) AS min_key, max({table.key}) AS max_key,
               {" + ".join(f"count(*) - count({column})" for column in table.columns)} null_values
        FROM {table.name}""" for table in STAR_TABLES
)

_APPENDED_DIMENSION_CTES = ", ".join(
    f"""grown_{table.name} AS (
        SELECT *, false AS inserted FROM {table.name}
        UNION ALL
        SELECT {", ".join(table.columns)}, true
        FROM first_{table.name} ANTI JOIN {table.name} USING ({table.key}))"""
    for table in DIMENSIONS
)

LEADING_COUNTRY_VIEW = f"""
SELECT year, country_launches AS total_launches, country_code AS leading_country
FROM ({LEADING_COUNTRY})
"""
ROCKET_FAMILY_STATS_VIEW = ROCKET_FAMILY_STATS

FULL_REFRESH = f"{_STAR_FROM_PAGES} {_build_enriched_launches_sql(_NAME_COLUMNS)}"
LAUNCHES_OF_PAGED_LOAD = (
    f"{_STAR_FROM_PAGES} {_build_enriched_launches_sql(_SAMPLE_COLUMNS)}"
)
RESTORE_FROM_ARCHIVE = f"{_STAR_FROM_PAGES} {_SUMMARY}"
FEED_TO_LEADING_COUNTRY = f"{_STAR_FROM_PAGES} {LEADING_COUNTRY_VIEW}"
FEED_TO_FAMILY_STATS = f"{_STAR_FROM_PAGES} {ROCKET_FAMILY_STATS}"

LOAD_ROCKETS = f"{_STAR_FROM_RECORDS} SELECT * FROM rockets"
LOAD_MISSIONS = f"{_STAR_FROM_RECORDS} SELECT * FROM missions"
LOAD_LOCATIONS = f"{_STAR_FROM_RECORDS} SELECT * FROM locations"
LOAD_PADS = f"{_STAR_FROM_RECORDS} SELECT * FROM pads"
LOAD_STATUSES = f"{_STAR_FROM_RECORDS} SELECT * FROM statuses"
LOAD_LAUNCHES = f"{_STAR_FROM_RECORDS} SELECT * FROM launches"
DATABASE_LOAD = f"{_STAR_FROM_RECORDS} {_SUMMARY}"

INSERT_IF_ABSENT = f"WITH {RECORDS_CTES}, {_FIRST_ROW_CTES}, {_APPENDED_DIMENSION_CTES} SELECT * FROM grown_rockets"

INCREMENTAL_APPEND = f"""
WITH {RECORDS_CTES}, {_FIRST_ROW_CTES}, {_APPENDED_DIMENSION_CTES}, grown_launches AS (
    SELECT * FROM launches UNION ALL SELECT {_NEXT_ID}, {_FACT_COLUMNS} FROM loaded
)
{_build_enriched_launches_sql(_SAMPLE_COLUMNS, "grown_")}
"""

_NEW_KEYS = " UNION ALL ".join(
    f"""SELECT '{table.name}', (SELECT count(*) FROM {table.name}), count(DISTINCT {table.key})
        FROM sound ANTI JOIN {table.name} USING ({table.key})"""
    for table in DIMENSIONS
)
STRICT_APPEND = f"""
WITH {RECORDS_CTES}, offers (table_name, rows_before, rows_offered) AS (
    SELECT 'launches', (SELECT count(*) FROM launches), count(*) FROM sound UNION ALL {_NEW_KEYS}
)
SELECT table_name, faulty_records = 0 AS committed, faulty_records, rows_before, rows_offered,
       rows_before + CASE WHEN faulty_records = 0 THEN rows_offered ELSE 0 END AS rows_after
FROM (SELECT *, (SELECT count(*) FROM typed WHERE faulty) AS faulty_records FROM offers)
"""

_NEW_ROWS_PER_PAGE = ", ".join(
    f"(SELECT count(*) FROM first_{table.name} WHERE page_no = v.page_no) AS new_{table.name}"
    for table in DIMENSIONS
)
RESUME_INTERRUPTED_LOAD = f"""
WITH {PAGES_CTES}, {_FIRST_ROW_CTES}
SELECT page_no, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome,
       (SELECT count(*) FROM loaded WHERE page_no = v.page_no) AS launches, {_NEW_ROWS_PER_PAGE}
FROM verdicts v
"""

REJECT_BAD_PAGES = f"""
WITH {PAGES_CTES}
SELECT page_no, reason IS NULL AS accepted, reason, records, faulty_records, first_faulty_position
FROM verdicts
"""

QUARANTINE_BAD_RECORDS = f"""
WITH {RECORDS_CTES}
SELECT seq, page_no, NOT faulty AS accepted,
       nullif(array_to_string(list_sort(labels), ','), '') AS reasons
FROM (SELECT *, [p.column_name || ':' || p.problem FOR p IN problems] AS labels FROM typed)
"""

DELETE_MISSIONS = """
WITH marked AS (
    SELECT *, EXISTS (FROM delete_requests d WHERE d.mission_id = m.mission_id) AS deleted
    FROM missions m
)
SELECT launch_id, CASE WHEN deleted THEN NULL ELSE mission_id END AS mission_id,
       CASE WHEN NOT deleted THEN mission_name END AS mission_name, deleted IS TRUE AS cleared
FROM launches LEFT JOIN marked USING (mission_id)
"""

DELETE_RESTRICTED = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, *,
               CASE WHEN key_value NOT IN (SELECT {table.key} FROM {table.name}) THEN 'not_found'
                    WHEN referring_launches > 0 THEN 'refused' ELSE 'deleted' END AS outcome
        FROM (SELECT {table.key} AS key_value, count(*) AS requests,
                     (SELECT count(*) FROM launches l WHERE l.{table.key} = d.{table.key})
                         AS referring_launches
              FROM delete_requests d WHERE {table.key} IS NOT NULL GROUP BY d.{table.key})"""
    for table in DIMENSIONS
    if table.name != "missions"
)

UPSERT_LOCATIONS = f"""
WITH {RECORDS_CTES}, latest AS (
    SELECT location_id, location_name, country_code, total_launch_count, total_landing_count
    FROM sound QUALIFY seq = max(seq) OVER (PARTITION BY location_id)
), changed AS (FROM latest EXCEPT FROM locations)
SELECT *, 'unchanged' AS action FROM locations ANTI JOIN changed USING (location_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN locations USING (location_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN locations USING (location_id)
"""

UPSERT_LAUNCHES = f"""
WITH {RECORDS_CTES}, updated AS (
    SELECT launch_id, n.* FROM launches l JOIN newest n USING (launch_name, rocket_id)
    WHERE n.last_updated_api > coalesce(l.last_updated_api, '-infinity')
)
SELECT *, 'unchanged' AS action FROM launches ANTI JOIN updated USING (launch_id)
UNION ALL SELECT launch_id, {_FACT_COLUMNS}, 'updated' FROM updated
UNION ALL SELECT {_NEXT_ID}, {_FACT_COLUMNS}, 'inserted'
FROM newest ANTI JOIN launches USING (launch_name, rocket_id)
"""

REMOVE_DUPLICATE_LAUNCHES = """
SELECT *, 1::bigint AS copies FROM launches WHERE launch_name IS NULL OR rocket_id IS NULL
UNION ALL
SELECT *, count(*) OVER (PARTITION BY launch_name, rocket_id)
FROM launches WHERE launch_name IS NOT NULL AND rocket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY launch_name, rocket_id
                           ORDER BY last_updated_api DESC NULLS LAST, launch_id DESC) = 1
"""

FEED_TO_DATABASE = f"{_build_star_ctes(PAGES_CTES, _SEQUENTIAL_ID)} {_build_enriched_launches_sql(_NAME_COLUMNS)}"

DATABASE_VIEWS = f"""
{_STAR_FROM_RECORDS}
SELECT 'leading_country_per_year_vw' AS view_name, year, leading_country AS label, total_launches
FROM ({LEADING_COUNTRY_VIEW})
UNION ALL BY NAME
SELECT 'rocket_family_stats_vw' AS view_name, * RENAME (rocket_family AS label)
FROM ({ROCKET_FAMILY_STATS})
"""

_VIEWS = {
    "leading_country_per_year_vw": LEADING_COUNTRY_VIEW,
    "rocket_family_stats_vw": ROCKET_FAMILY_STATS,
}
_PUBLISH_METRICS = " UNION ALL ".join(
    [
        f"SELECT '{table.name}', count(*), NULL FROM {table.name}"
        for table in STAR_TABLES
    ]
    + [
        f"SELECT '{name}', count(*), coalesce(sum(total_launches), 0)::bigint FROM ({query})"
        for name, query in _VIEWS.items()
    ]
)
_APPENDED_STAR_CTES = ", ".join(
    f"{table.name} AS (FROM grown_{table.name})" for table in STAR_TABLES
)
PUBLISH_WAREHOUSE = f"""
WITH {RECORDS_CTES}, {_FIRST_ROW_CTES}, {_APPENDED_DIMENSION_CTES}, grown_launches AS (
    SELECT * FROM launches UNION ALL SELECT {_NEXT_ID}, {_FACT_COLUMNS} FROM loaded
)
SELECT object_name, rows_before, rows_after, launches_before, launches_after
FROM ({_PUBLISH_METRICS}) earlier (object_name, rows_before, launches_before)
JOIN (WITH {_APPENDED_STAR_CTES} {_PUBLISH_METRICS}) later (object_name, rows_after, launches_after)
USING (object_name)
"""


def _build_constraint_check_cte(table: Table) -> str:
    too_long = (
        f"length(rtrim({f.name}, ' ')) > {f.limit}" for f in table.fields if f.limit
    )
    unknown = [
        f"{parent.key} IS NOT NULL AND {parent.key} NOT IN"
        f" (SELECT key_value FROM judged_{parent.name} WHERE outcome = 'kept')"
        for parent in DIMENSIONS
        if table is LAUNCHES
    ]
    return f"""judged_{table.name} AS (
        SELECT '{table.name}' AS table_name, row_no, key_value, coalesce(fault,
               CASE WHEN row_no = min(row_no) OVER (PARTITION BY key_value, fault)
                    THEN 'kept' ELSE 'repeated_key' END) AS outcome
        FROM (SELECT row_no, {table.key} AS key_value,
                     CASE WHEN {table.key} IS NULL THEN 'null_key'
                          WHEN {" OR ".join(too_long)} THEN 'too_long'
                          WHEN {" OR ".join(unknown) or "false"} THEN 'unknown_key' END AS fault
              FROM unchecked_{table.name}))"""


ENFORCE_CONSTRAINTS = f"""
WITH {", ".join(map(_build_constraint_check_cte, STAR_TABLES))}
{" UNION ALL ".join(f"FROM judged_{table.name}" for table in STAR_TABLES)}
"""

_ENTITY_REF_COLUMNS = """
    CASE WHEN regexp_full_match(trim(mention ->> '$.id', ' '), '[+-]?[0-9]+')
         THEN try_cast(mention ->> '$.id' AS bigint) END AS id,
    nullif(mention ->> '$.name', '') AS name"""
LOAD_PROVIDERS_AND_PROGRAMS = f"""
WITH {PAGES_CTES}, accepted AS (
    SELECT (page_no - 1) * 100 + position AS launch_id, entry
    FROM entries JOIN verdicts USING (page_no) WHERE reason IS NULL
), mentions AS (
    SELECT launch_id, place, kind, {_ENTITY_REF_COLUMNS} FROM (
        SELECT launch_id, 0 AS place, 'provider' AS kind, entry -> '$.provider' AS mention
        FROM accepted
        UNION ALL
        SELECT launch_id, generate_subscripts(listed, 1), 'program', unnest(listed)
        FROM (SELECT launch_id, json_extract(entry, '$.program[*]') AS listed FROM accepted))
), named AS (
    SELECT DISTINCT launch_id, kind, id,
           first_value(name) OVER (PARTITION BY kind, id ORDER BY launch_id, place) AS name
    FROM mentions WHERE id IS NOT NULL
)
SELECT launch_id, g.id AS program_id, g.name AS program_name, p.id provider_id, p.name provider_name
FROM accepted
LEFT JOIN (FROM named WHERE kind = 'program') g USING (launch_id)
LEFT JOIN (FROM named WHERE kind = 'provider') p USING (launch_id)
"""
