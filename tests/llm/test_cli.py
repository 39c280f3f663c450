"""Tests for running corpus jobs from the command line."""

from launchyard import cli
from launchyard.llm.__main__ import GROUPS
from tests.support.compare import assert_rows


def test_job_accepts_options_and_writes_output(spark, write_table, tmp_path):
    data_dir = write_table([(n, "text") for n in range(4)])
    output_dir = str(tmp_path / "shards")
    cli.main(
        ["stratified_shards", data_dir, "--shards", "2", "--output", output_dir], GROUPS
    )
    assert_rows(
        spark.read.parquet(output_dir).groupBy("shard").count(), [(0, 2), (1, 2)]
    )
