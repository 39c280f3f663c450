"""Builders for small test inputs. All launches, names and URLs are fictional."""

import json
import os
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from launchyard.model import (
    DELETE_REQUESTS,
    FEED_PAGES,
    LAUNCH_RECORDS,
    LEAF_FIELDS,
    STAR_TABLES,
    UNCHECKED_TABLES,
)

INPUT_TABLES = {
    t.name: t
    for t in (
        FEED_PAGES,
        LAUNCH_RECORDS,
        DELETE_REQUESTS,
        *STAR_TABLES,
        *UNCHECKED_TABLES.values(),
    )
}
FETCHED_AT = datetime(2026, 3, 1, 12, 0, 0, 250_000)

_VALID_LEAF_VALUES = {
    "launch_name": "Flight",
    "launch_time": "2020-06-01T12:00:00Z",
    "last_updated_api": "2020-06-02T12:00:00Z",
    "rocket_id": "1",
    "rocket_family": "Alpha",
    "location_id": "1",
    "country_code": "XAA",
    "pad_id": "1",
    "status_id": "3",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def entry(**leaves):
    """Build a nested page record from valid defaults, overriding leaf fields by column name."""
    values, nested = _VALID_LEAF_VALUES | leaves, {}
    for field in LEAF_FIELDS:
        if (value := values.pop(field.name, None)) is not None:
            *parents, key = field.path.split(".")
            node = nested
            for parent in parents:
                node = node.setdefault(parent, {})
            node[key] = value
    assert not values, f"unknown leaves: {values}"
    return nested


def record(seq, fetched_at=FETCHED_AT, **leaves):
    """Build a `launch_records` row."""
    raw_values = {
        name: None if value is None else str(value) for name, value in leaves.items()
    }
    return {
        "seq": seq,
        "page_no": (seq + 99) // 100,
        "fetched_at": fetched_at,
        **entry(**raw_values),
    }


def raw_page(page_no, body, fetched_at=FETCHED_AT):
    """Build a `feed_pages` row."""
    return {"page_no": page_no, "fetched_at": fetched_at, "body": body}


def page(page_no, results, fetched_at=FETCHED_AT, **envelope):
    return raw_page(page_no, json.dumps({**envelope, "results": results}), fetched_at)


def page_url(page_no):
    return f"https://feed.invalid/?limit=100&offset={(page_no - 1) * 100}"


def add_rows(data_dir, name, rows):
    """Append dict rows to a table as one Parquet file, filling missing columns with nulls."""
    entry_type = pa.array([entry(**{field.name: "" for field in LEAF_FIELDS})]).type
    schema = pa.schema(
        (field.name, _ARROW_TYPES.get(field.type) or entry_type.field(field.name).type)
        for field in INPUT_TABLES[name].fields
    )
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    temp_path = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(table_dir / f"{uuid4().hex}.parquet")


def write_data(data_dir, **tables):
    """Write all input tables to a data directory, leaving unspecified tables empty."""
    assert tables.keys() <= INPUT_TABLES.keys()
    for name in INPUT_TABLES:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_landing_files(landing_dir, pages):
    """Write pages as JSON files to simulate crawler output."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    for row in pages:
        last_id = row["page_no"] * 100
        path = Path(landing_dir) / f"ids_{last_id - 99}-{last_id}.json"
        path.write_bytes((row["body"] or "").encode())
        epoch_seconds = (row["fetched_at"] - datetime(1970, 1, 1)).total_seconds()
        os.utime(path, (epoch_seconds, epoch_seconds))
    return str(landing_dir)


def local(path):
    """Convert a local Hadoop path to a `Path`."""
    return Path(path.removeprefix("file:"))


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash and force a micro-batch replay."""
    (commits_dir,) = local(warehouse.root).glob("_progress/*/*/commits")
    batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{batch_id}", f".{batch_id}.crc", f"{batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
