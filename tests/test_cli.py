"""Test the command-line interface."""

import pytest

from launchyard import cli
from launchyard.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark):
    yield
    spark.sql("USE default")


def test_help_shows_docstring_summary_for_every_job(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    ["no_such_job in", "load_pads in --mode merge", "load_pads in --conf nameless"],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
