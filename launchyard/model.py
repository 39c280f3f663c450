"""Declarative schema definitions for the launch feed and the star schema.

Projection, type conversion, validation and DDL are all driven by these definitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# The feed's page size (in records) and rate limit.
PAGE_SIZE = 100
REQUESTS_PER_HOUR = 15

# Status ids with a known outcome. Every other status means that the launch has not finished.
SUCCESSFUL_STATUSES = (3,)
FAILED_STATUSES = (4, 7)
COMPLETED_STATUSES = SUCCESSFUL_STATUSES + FAILED_STATUSES

# The feed provides no launch id, so these two columns form the natural key.
LAUNCH_NATURAL_KEY = ["launch_name", "rocket_id"]

# Lineage column on each loaded row: the sequence number of its source record.
SOURCE_SEQ = "source_seq"
# Lineage column holding a launch's original load timestamp, set once an update has changed it.
SOURCE_STAMP = "source_stamp"


@dataclass(frozen=True)
class Field:
    """A column definition, with an optional source path and maximum length in code points."""

    name: str
    type: str
    path: str | None = None
    limit: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. In the star schema the first column is the primary key.

    A table stored as a base plus deltas has a `merge` function, which reduces any subset of its
    rows to one per key.
    """

    name: str
    fields: tuple[Field, ...]
    merge: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of(cls, name: str, /, **types: str) -> Table:
        """Create a table definition from column names and types."""
        return cls(name, tuple(Field(column, dtype) for column, dtype in types.items()))

    def extended(self, name: str, /, **types: str) -> Table:
        """Return a new table definition with the given columns appended."""
        return Table(name, self.fields + Table.of(name, **types).fields)

    def merged_by(self, merge: Callable[[DataFrame], DataFrame]) -> Table:
        return replace(self, merge=merge)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


ROCKET_ID = Field("rocket_id", "bigint", "rocket.id")
MISSION_ID = Field("mission_id", "bigint", "mission.id")
LOCATION_ID = Field("location_id", "bigint", "pad.location.id")
PAD_ID = Field("pad_id", "bigint", "pad.id")
STATUS_ID = Field("status_id", "bigint", "status.id")
LAUNCH_NAME = Field("launch_name", "string", "name", 255)
LAUNCH_TIME = Field("launch_time", "timestamp_ntz", "net")
LAST_UPDATED = Field("last_updated_api", "timestamp_ntz", "last_updated")

ROCKETS = Table(
    "rockets",
    (
        ROCKET_ID,
        Field("rocket_config_id", "bigint", "rocket.configuration.id"),
        Field("rocket_name", "string", "rocket.configuration.full_name", 255),
        Field("rocket_family", "string", "rocket.configuration.family", 255),
        Field("rocket_variant", "string", "rocket.configuration.variant", 255),
    ),
)
MISSIONS = Table(
    "missions",
    (
        MISSION_ID,
        Field("mission_name", "string", "mission.name", 255),
        Field("type", "string", "mission.type", 255),
        Field("orbit_name", "string", "mission.orbit.name", 255),
        Field("mission_description", "string", "mission.description"),
    ),
)
LOCATIONS = Table(
    "locations",
    (
        LOCATION_ID,
        Field("location_name", "string", "pad.location.name", 255),
        Field("country_code", "string", "pad.location.country_code", 5),
        Field("total_launch_count", "int", "pad.location.total_launch_count"),
        Field("total_landing_count", "int", "pad.location.total_landing_count"),
    ),
)
PADS = Table(
    "pads",
    (
        PAD_ID,
        LOCATION_ID,
        Field("pad_name", "string", "pad.name", 255),
        Field("latitude", "float", "pad.latitude"),
        Field("longitude", "float", "pad.longitude"),
    ),
)
STATUSES = Table(
    "statuses",
    (
        STATUS_ID,
        Field("status_name", "string", "status.name", 255),
        Field("status_description", "string", "status.description"),
    ),
)
LAUNCHES = Table(
    "launches",
    (
        Field("launch_id", "bigint"),
        LAUNCH_NAME,
        ROCKET_ID,
        MISSION_ID,
        LOCATION_ID,
        PAD_ID,
        STATUS_ID,
        LAUNCH_TIME,
        LAST_UPDATED,
        Field("last_updated_db", "timestamp_ntz"),
    ),
)

DIMENSIONS = (ROCKETS, MISSIONS, LOCATIONS, PADS, STATUSES)
STAR_TABLES = (*DIMENSIONS, LAUNCHES)

# Source records whose launches were removed by deduplication. They still count as loaded.
REMOVED_RECORDS = Table(
    "removed_records",
    (Field(SOURCE_SEQ, "bigint"), Field(SOURCE_STAMP, "timestamp_ntz")),
)

# Star schema tables written without key or length constraints. `row_no` is the insertion order.
UNCHECKED_TABLES = {
    t: t.extended(f"unchecked_{t.name}", row_no="bigint") for t in STAR_TABLES
}

# Ids that every record must have. The mission is optional.
REQUIRED_FIELDS = (ROCKET_ID, LOCATION_ID, PAD_ID, STATUS_ID)

# The 25 leaf fields of a record that the star schema stores.
_DIMENSION_FIELDS = dict.fromkeys(
    field for table in DIMENSIONS for field in table.fields
)
LEAF_FIELDS = (
    *(
        field
        for field in LAUNCHES.fields
        if field.path and field not in _DIMENSION_FIELDS
    ),
    *_DIMENSION_FIELDS,
)

# Leaf fields are read as strings so that a value of the wrong type can be reported verbatim.
RECORD_TYPES = {
    "name": "string",
    "net": "string",
    "last_updated": "string",
    "status": "struct<id string, name string, description string>",
    "rocket": (
        "struct<id string,"
        " configuration struct<id string, full_name string, family string, variant string>>"
    ),
    "mission": (
        "struct<id string, name string, type string, description string,"
        " orbit struct<name string>>"
    ),
    "pad": (
        "struct<id string, name string, latitude string, longitude string,"
        " location struct<id string, name string, country_code string,"
        " total_launch_count string, total_landing_count string>>"
    ),
}
RECORD = Table.of("record", **RECORD_TYPES)

FEED_PAGES = Table.of(
    "feed_pages", page_no="bigint", fetched_at="timestamp_ntz", body="string"
)
LAUNCH_RECORDS = Table.of(
    "launch_records",
    seq="bigint",
    page_no="bigint",
    fetched_at="timestamp_ntz",
    **RECORD_TYPES,
)
DELETE_REQUESTS = Table.of(
    "delete_requests",
    request_id="bigint",
    requested_at="timestamp_ntz",
    **{table.key: "bigint" for table in DIMENSIONS},
)
