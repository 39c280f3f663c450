"""Run a job, or query a warehouse with SQL."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from launchyard.jobs import GROUPS, Job
from launchyard.plans.views import publish_all
from launchyard.session import build_session
from launchyard.sources.folders import exists
from launchyard.sources.warehouse import Warehouse

# Job parameters of other types, such as connection settings, are passed with --conf.
_OPTION_TYPES = {int: int, int | None: int, float: float, str: str, str | None: str}
_OPTION_HINTS = {
    "warehouse_dir": "where to keep what the job writes; without it, the run is a trial",
    "database": "the name under which SQL finds the tables and views",
    "every": "keep running, and look for new input at this interval, such as '5 minutes'",
}


def main(
    argv: Sequence[str] | None = None, groups: Mapping[str, list[Job]] = GROUPS
) -> None:
    args = _build_parser(groups).parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    if args.command == "sql":
        result_df = _run_query(spark, args.input, args.statement)
    else:
        job = args.job
        result_df = job(
            spark,
            args.input,
            **{name: getattr(args, name) for name in _get_job_options(job)},
        )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _run_query(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    if not exists(spark, data_dir):
        raise FileNotFoundError(f"There is no folder {data_dir}.")
    warehouse = Warehouse(spark, seed=data_dir)
    publish_all(warehouse)
    spark.sql(f"USE `{warehouse.database}`")
    return spark.sql(statement)


def _get_job_options(job: Job) -> dict[str, dict]:
    """Return the `add_argument` keyword arguments for each of a job's optional parameters."""
    options = {}
    for parameter in list(inspect.signature(job, eval_str=True).parameters.values())[
        2:
    ]:
        annotation = parameter.annotation
        default = parameter.default
        if get_origin(annotation) is Literal:
            options[parameter.name] = {
                "choices": get_args(annotation),
                "default": default,
            }
        elif annotation in _OPTION_TYPES:
            options[parameter.name] = {
                "type": _OPTION_TYPES[annotation],
                "default": default,
            }
    return options


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _format_job_list(groups: Mapping[str, list[Job]]) -> str:
    lines = []
    for title, jobs in groups.items():
        lines.append(f"\n{title}:")
        lines += [
            f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def _build_parser(groups: Mapping[str, list[Job]]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="or else show this many rows"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    common_parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        "launchyard", None, __doc__, _format_job_list(groups), **parser_kwargs
    )
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="{JOB,sql}"
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], description="Query tables and views."
    )
    sql_parser.add_argument(
        "input", help="a warehouse, or a folder with the six tables"
    )
    sql_parser.add_argument("statement")
    for job in (job for jobs in groups.values() for job in jobs):
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__,
            parents=[common_parser],
            description=description,
            **parser_kwargs,
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("input", help="the folder to read")
        for option, kwargs in _get_job_options(job).items():
            help_text = _OPTION_HINTS.get(option, "default: %(default)s")
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", help=help_text, **kwargs
            )
    return parser
