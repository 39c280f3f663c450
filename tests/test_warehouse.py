"""Tests for versioned tables, catalog entries, views and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from launchyard.model import LAUNCHES, STATUSES
from launchyard.plans.merges import remove_duplicate_launches
from launchyard.plans.publishing import publish_warehouse
from launchyard.sources.folders import SHARED_FOLDER_SETTING, ScratchDir, shared_folder
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse
from tests.support.builders import record
from tests.support.compare import assert_rows, collect_tuples


def statuses(spark, *ids):
    return spark.createDataFrame(
        [(n, f"Status {n}", None) for n in ids], STATUSES.schema
    )


def test_sql_and_new_readers_see_writes_while_existing_readers_keep_snapshot(
    spark, warehouse
):
    warehouse.append(STATUSES, statuses(spark, 1))
    snapshot_df = warehouse.read(STATUSES)
    for write, expected in [
        (warehouse.append, [(1,), (2,)]),
        (warehouse.replace, [(2,)]),
    ]:
        write(STATUSES, statuses(spark, 2))
        assert_rows(
            spark.table(warehouse.name_of("statuses")).select("status_id"), expected
        )
        assert_rows(
            read_table(spark, warehouse.root, STATUSES).select("status_id"), expected
        )
    assert collect_tuples(snapshot_df, "status_id") == [(1,)]


def test_uncommitted_files_from_interrupted_append_are_not_published(spark, warehouse):
    warehouse.replace(STATUSES, statuses(spark, 1))
    orphaned_task_dir = (
        f"{warehouse.folder(STATUSES)}/_temporary/0/task_0_0000_m_000000"
    )
    statuses(spark, 2).write.parquet(orphaned_task_dir)
    warehouse.append(STATUSES, statuses(spark, 2))
    assert_rows(warehouse.read(STATUSES).select("status_id"), [(1,), (2,)])


def test_replace_leaves_table_unchanged_when_verification_fails(spark, warehouse):
    def fail_verification(_):
        raise RuntimeError("refused")

    warehouse.replace(STATUSES, statuses(spark, 1))
    with pytest.raises(RuntimeError, match="refused"):
        warehouse.replace(STATUSES, statuses(spark, 2), verify=fail_verification)
    assert collect_tuples(warehouse.read(STATUSES), "status_id") == [(1,)]


def test_multi_table_replace_commits_nothing_if_any_write_fails(spark, warehouse):
    warehouse.replace(STATUSES, statuses(spark, 1))
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made-up failure')) AS launch_id"
    )
    with pytest.raises(
        Exception, match="made-up failure"
    ), warehouse.replacing() as write:
        write({STATUSES: statuses(spark, 2)})
        write({LAUNCHES: failing_df})
    assert collect_tuples(warehouse.read(STATUSES), "status_id") == [(1,)]
    assert warehouse.folder(LAUNCHES) is None


def test_read_table_excludes_inferred_partition_columns(spark, tmp_path):
    for day in (1, 2):
        statuses(spark, day).write.parquet(f"{tmp_path}/statuses.parquet/day={day}")
    assert_rows(
        read_table(spark, str(tmp_path), STATUSES), statuses(spark, 1, 2).collect()
    )


def test_append_does_not_modify_seed_directory(spark, data):
    seed_dir = data(statuses=[{"status_id": 1}])
    paths_before = sorted(Path(seed_dir).rglob("*"))
    warehouse = Warehouse(spark, seed=seed_dir)
    warehouse.register(STATUSES)
    warehouse.append(STATUSES, statuses(spark, 2))
    assert_rows(
        spark.table(warehouse.name_of("statuses")).select("status_id"), [(1,), (2,)]
    )
    assert sorted(Path(seed_dir).rglob("*")) == paths_before


def test_catalog_name_resolves_to_last_published_warehouse(spark, data, warehouse):
    publish_warehouse(spark, data(), warehouse.root, "contested")
    spark.sql("CREATE VIEW contested.mine AS SELECT 1")
    publish_warehouse(spark, data(launch_records=[record(1)]), database="contested")
    warehouse.append(STATUSES, statuses(spark, 8))
    assert collect_tuples(spark.table("contested.statuses"), "status_id") == [(3,)]
    assert spark.table("contested.mine").count() == 1


def test_table_not_owned_by_warehouse_is_never_dropped(spark, warehouse):
    spark.sql("CREATE DATABASE theirs")
    spark.sql("CREATE TABLE theirs.statuses USING parquet AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, warehouse.root, database="theirs").register(STATUSES)
    warehouse.append(STATUSES, statuses(spark, 8))
    assert collect_tuples(spark.table("theirs.statuses")) == [(1,)]


def test_scratch_dir_is_created_in_shared_folder_and_removes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.iterdir())
    with ScratchDir(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
