"""DuckDB SQL reference implementations of the feed jobs, used only in parity tests.

The page parsing and leaf field casting fragments come first, and are reused by other queries.
"""

from launchyard.model import LEAF_FIELDS, REQUIRED_FIELDS, Field

_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "int": "[+-]?[0-9]+",
    "float": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)?"


def _cast_sql(leaf: Field) -> str:
    if leaf.type == "string":
        return f"nullif({leaf.name}, '')"
    trimmed = f"trim({leaf.name}, ' ')"
    pattern = _TYPE_PATTERNS[leaf.type]
    if leaf.type == "timestamp_ntz":
        cast_expr = f"try_cast(regexp_extract({trimmed}, '{pattern}') AS timestamp)"
        is_valid = f"regexp_full_match({trimmed}, '{pattern}{_TIMEZONE_PATTERN}') AND year({cast_expr}) > 0"
    else:
        cast_expr = f"try_cast({trimmed} AS {leaf.type})"
        is_valid = (
            f"regexp_full_match({trimmed}, '{pattern}') AND isfinite({cast_expr})"
        )
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


def _validation_sql(leaf: Field) -> str:
    missing_values = "('', 'NaN')" if leaf.type == "float" else "('')"
    missing_error = "'missing'" if leaf in REQUIRED_FIELDS else "NULL"
    is_too_long = (
        f"length(rtrim({leaf.name}, ' ')) > {leaf.limit}" if leaf.limit else "false"
    )
    return f"""{{'column_name': '{leaf.name}', 'raw_value': {leaf.name}, 'problem':
        CASE WHEN coalesce({leaf.name}, '') IN {missing_values} THEN {missing_error}
             WHEN {_cast_sql(leaf)} IS NULL THEN 'malformed'
             WHEN {is_too_long} THEN 'too_long' END}}"""


_TYPED_CTES = f"""
checked AS (
    SELECT *, list_filter([{", ".join(map(_validation_sql, LEAF_FIELDS))}], lambda p: p.problem IS NOT NULL)
              AS problems
    FROM raw
), typed AS MATERIALIZED (
    SELECT seq, page_no, problems, len(problems) > 0 AS faulty,
           {", ".join(f"{_cast_sql(leaf)} AS {leaf.name}" for leaf in LEAF_FIELDS)},
           date_trunc('second', fetched_at + INTERVAL 999999 MICROSECOND) AS last_updated_db
    FROM checked
)"""

# CTEs over `launch_records`: `typed` has all records, `sound` the valid records, and `loaded` the
# records from pages with no validation errors.
RECORDS_CTES = f"""
raw AS (
    SELECT DISTINCT seq, page_no, fetched_at,
           {", ".join(f"r.{leaf.path} AS {leaf.name}" for leaf in LEAF_FIELDS)}
    FROM launch_records r
), {_TYPED_CTES}, sound AS (
    SELECT * FROM typed WHERE NOT faulty
), loaded AS (
    SELECT * FROM typed WHERE page_no NOT IN (SELECT page_no FROM typed WHERE faulty)
), newest AS (
    SELECT * FROM sound WHERE launch_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY launch_name, rocket_id ORDER BY last_updated_api DESC NULLS LAST, seq DESC) = 1
)"""

_ENVELOPES_CTES = """
parsed AS (
    SELECT DISTINCT page_no, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc
    FROM feed_pages
), envelopes AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(doc, '$.results') = 'ARRAY'
                   THEN json_array_length(doc, '$.results')::int END AS records,
           CASE WHEN records >= 0 AND json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.count' AS bigint) END AS feed_count,
           CASE WHEN records >= 0 AND json_type(doc, '$.next') = 'VARCHAR'
                THEN doc ->> '$.next' END AS next_url
    FROM parsed
), entries AS (
    SELECT page_no, fetched_at, unnest(range(1, records + 1))::int AS position,
           unnest(json_extract(doc, '$.results[*]')) AS entry
    FROM envelopes WHERE records > 0
)"""

_RAW_LEAVES_CTES = f"""
leaves AS (
    SELECT *, json_extract_string(entry, {[f"$.{leaf.path}" for leaf in LEAF_FIELDS]}) AS leaf
    FROM entries
), raw AS (
    SELECT page_no, position, fetched_at, (page_no - 1) * 100 + position AS seq,
           {", ".join(f"leaf[{index}] AS {leaf.name}" for index, leaf in enumerate(LEAF_FIELDS, 1))}
    FROM leaves
)"""

# CTEs over `feed_pages`: `verdicts` has all pages, and `loaded` the records from accepted pages.
PAGES_CTES = f"""{_ENVELOPES_CTES}, {_RAW_LEAVES_CTES}, {_TYPED_CTES}, verdicts AS (
    SELECT page_no, records,
           CASE WHEN records >= 0 THEN count(*) FILTER (faulty)::int END AS faulty_records,
           (min(seq) FILTER (faulty) - (page_no - 1) * 100)::int AS first_faulty_position,
           CASE WHEN records IS NULL THEN 'unreadable' WHEN records > 100 THEN 'oversized'
                WHEN faulty_records > 0 THEN 'faulty_record' END AS reason
    FROM envelopes LEFT JOIN typed USING (page_no)
    GROUP BY page_no, records
), loaded AS (
    SELECT typed.* FROM typed JOIN verdicts USING (page_no) WHERE reason IS NULL
)"""

_FILE_NAME_EXPR = (
    "'ids_' || ((page_no - 1) * 100 + 1) || '-' || page_no * 100 || '.json'"
)

CLEAN_RECORDS = (
    f"WITH {RECORDS_CTES} SELECT * EXCLUDE (page_no, problems, faulty) FROM typed"
)

SCAN_PAGES = f"""
WITH {_ENVELOPES_CTES}
SELECT page_no,
       CASE WHEN records >= 0 THEN 'ok' WHEN json_type(doc) = 'OBJECT' THEN 'no_results'
            ELSE 'malformed' END AS state,
       feed_count, next_url, records
FROM envelopes
"""

FLATTEN_RECORDS = f"WITH {_ENVELOPES_CTES}, {_RAW_LEAVES_CTES} SELECT * EXCLUDE (fetched_at, seq) FROM raw"

PAGE_MANIFEST = f"""
WITH {_ENVELOPES_CTES}, feed AS (
    SELECT greatest(max(feed_count), 0) AS size FROM envelopes
), numbers AS (
    SELECT unnest(range(1, (size + 99) // 100 + 1)) AS page_no FROM feed
    UNION SELECT page_no FROM envelopes
)
SELECT page_no, (page_no - 1) * 100 + 1 AS first_id, page_no * 100 AS last_id,
       greatest(least(last_id, size) - greatest(first_id, 1) + 1, 0)::int AS expected_records,
       records AS found_records,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN records IS NULL THEN 'unreadable'
            WHEN expected_records = 0 THEN 'unexpected' WHEN records < expected_records THEN 'short'
            WHEN records > expected_records THEN 'oversized' ELSE 'complete' END AS state
FROM (SELECT *, (SELECT size FROM feed) AS size FROM numbers) LEFT JOIN envelopes USING (page_no)
"""

FOLLOW_NEXT_LINKS = f"""
WITH RECURSIVE {_ENVELOPES_CTES}, readable AS MATERIALIZED (
    SELECT page_no, coalesce(json_type(doc, '$.next'), 'NULL') = 'NULL' AS is_end,
           try_cast(regexp_extract(next_url, 'offset=([0-9]{{1,18}})$', 1) AS bigint) AS skipped
    FROM envelopes WHERE records >= 0
), links AS MATERIALIZED (
    SELECT a.page_no, a.is_end, b.page_no AS target
    FROM readable a LEFT JOIN readable b ON (b.page_no - 1) * 100 = a.skipped
), walk AS (
    SELECT page_no AS start, page_no, 0::bigint AS hops FROM links
    UNION ALL
    SELECT start, target, hops + 1 FROM walk JOIN links USING (page_no)
    WHERE target IS NOT NULL AND hops < (SELECT count(*) FROM links)
), stops AS (
    SELECT start, page_no AS last_page_no, hops, is_end
    FROM walk JOIN links USING (page_no) WHERE target IS NULL
)
SELECT page_no,
       CASE WHEN stops.is_end THEN 'end' WHEN NOT stops.is_end THEN 'broken' ELSE 'loop' END ending,
       last_page_no, hops
FROM links LEFT JOIN stops ON start = page_no
"""

ARCHIVE_PAGES = f"""
SELECT DISTINCT page_no, {_FILE_NAME_EXPR} AS file_name,
       (page_no - 1) * 100 + 1 AS first_id, page_no * 100 AS last_id,
       strlen(coalesce(body, '')) AS body_bytes, sha256(coalesce(body, '')) AS body_sha256
FROM feed_pages
"""

EXPORT_RECORD_PAGES = f"""
SELECT {_FILE_NAME_EXPR} AS file_name,
       row_number() OVER (PARTITION BY page_no ORDER BY seq)::int AS position,
       count(*) OVER () AS feed_count, name, net, rocket.id AS rocket_id,
       mission.description AS mission_description, pad.latitude AS latitude,
       mission IS NOT NULL AS has_mission
FROM (SELECT DISTINCT * FROM launch_records)
"""

FEED_FIELD_PROFILE = f"""
WITH RECURSIVE {_ENVELOPES_CTES}, nodes AS (
    SELECT page_no, position, NULL::varchar AS path, entry AS node
    FROM entries WHERE json_type(entry) = 'OBJECT'
    UNION ALL
    SELECT page_no, position, concat_ws('.', path, unnest(json_keys(node))),
           unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT path, count(DISTINCT (page_no, position)) AS records_present,
       count(DISTINCT (page_no, position)) FILTER (node::varchar NOT IN ('null', '""'))
           AS records_filled,
       min(page_no) AS first_page_no, path IN {tuple(leaf.path for leaf in LEAF_FIELDS)} AS used
FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY path
"""

RECRAWL_PLAN = f"""
WITH wanted AS (
    SELECT *, page_no - 1 IS DISTINCT FROM lag(page_no) OVER (ORDER BY page_no) AS starts_run
    FROM ({PAGE_MANIFEST}) WHERE expected_records > 0 AND state <> 'complete'
)
SELECT min(page_no) AS first_page_no, max(page_no) AS last_page_no,
       (min(page_no) - 1) * 100 AS first_offset, sum(expected_records)::bigint AS expected_records,
       count(*) / 15 AS hours
FROM (SELECT *, count(*) FILTER (starts_run) OVER (ORDER BY page_no) AS run FROM wanted)
GROUP BY run
"""
