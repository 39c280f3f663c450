"""Tests that each job with a SQL equivalent matches it on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from launchyard.jobs import JOBS
from launchyard.model import FEED_PAGES
from launchyard.session import overriding
from launchyard.sources.folders import ScratchDir
from launchyard.sources.page_files import write_page_files
from launchyard.sources.tables import read_table
from tests.support.awkward import LARGE_DATA_CONF
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    name: statement
    for package in ("feed", "plans", "quality", "reports", "streaming")
    for constant, statement in vars(
        import_module(f"launchyard.{package}.equivalent_sql")
    ).items()
    if (name := constant.lower()) in JOBS
}


def compare(spark, name, data_dir):
    source_dir = data_dir
    if name == "stream_ingest":
        source_dir = ScratchDir(spark).path("landing")
        write_page_files(read_table(spark, data_dir, FEED_PAGES), source_dir)
    assert_matches_sql(JOBS[name](spark, source_dir), STATEMENTS[name], data_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Return a comparison future per selected job. These small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    conf = LARGE_DATA_CONF if request.param == "awkward_dir" else {}
    tests = [test for test in request.session.items if test.module is request.module]
    job_names = sorted({test.callspec.params["name"] for test in tests})
    with overriding(spark, conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, spark, name, data_dir) for name in job_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
