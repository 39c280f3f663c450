"""Tests for the output and idempotency of merge, delete and table layout jobs."""

import pyarrow.parquet as pq
import pytest

from launchyard.model import LAUNCHES, LOCATIONS, MISSIONS
from launchyard.plans.deletes import (
    DELETE_RESTRICTED_TABLES,
    delete_missions,
    delete_restricted,
)
from launchyard.plans.merges import (
    remove_duplicate_launches,
    upsert_launches,
    upsert_locations,
)
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse
from tests.support.compare import to_multiset, collect_tuples


@pytest.mark.parametrize(
    "job, tables",
    [
        (upsert_locations, [LOCATIONS]),
        (upsert_launches, [LAUNCHES]),
        (remove_duplicate_launches, [LAUNCHES]),
        (delete_missions, [MISSIONS, LAUNCHES]),
        (delete_restricted, DELETE_RESTRICTED_TABLES),
    ],
)
def test_job_modifies_tables_and_is_idempotent(
    spark, awkward_dir, warehouse, job, tables
):
    def snapshot_tables(data_dir):
        return [
            to_multiset(read_table(spark, data_dir, table).collect())
            for table in tables
        ]

    job(spark, awkward_dir, warehouse.root)
    after_first_run = snapshot_tables(warehouse.root)
    assert all(
        before != after
        for before, after in zip(snapshot_tables(awkward_dir), after_first_run)
    )
    job(spark, awkward_dir, warehouse.root)
    assert snapshot_tables(warehouse.root) == after_first_run


def test_delete_interrupted_between_rewrites_leaves_no_orphans(
    data, warehouse, monkeypatch
):
    data_dir = data(
        launches=[{"launch_id": 1, "mission_id": 7, "launch_name": "Stays"}],
        missions=[{"mission_id": 7}],
        delete_requests=[{"request_id": 1, "mission_id": 7}],
    )
    original_replace = Warehouse.replace

    def fail_after_first_write(*args):
        original_replace(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace", fail_after_first_write)
        delete_missions(warehouse.spark, data_dir, warehouse.root)
    assert collect_tuples(warehouse.read(LAUNCHES), "launch_name", "mission_id") == [
        ("Stays", None)
    ]
    delete_missions(warehouse.spark, data_dir, warehouse.root)
    assert read_table(warehouse.spark, warehouse.root, MISSIONS).isEmpty()
