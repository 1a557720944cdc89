"""Command-line interface to list jobs, run a job, or inspect a stored table."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from shopmill.jobs import JOBS, Job
from shopmill.session import create_cluster_session, create_local_session
from shopmill.sources.outputs import publish, list_unused_folders
from shopmill.sources.scratch import discarding_scratch
from shopmill.sources.tables import Table

# argparse settings for job options, keyed by the default's type. Only dates default to None.
DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTION_KINDS = {
    date: DATE_OPTION,
    type(None): DATE_OPTION,
    int: {"type": int, "metavar": "N"},
    str: {"metavar": "TEXT"},
    tuple: {"type": int, "nargs": "+", "metavar": "N"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {
        "type": lambda value: timedelta(minutes=float(value)),
        "metavar": "MINUTES",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopmill").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopmill", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job; 'run JOB --help' says what it does"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        _add_job_arguments(
            job_subparsers.add_parser(
                name, formatter_class=argparse.RawDescriptionHelpFormatter
            ),
            job,
        )

    show_parser = subparsers.add_parser(
        "show", help="print the first rows of a stored table"
    )
    show_parser.add_argument("table")
    show_parser.set_defaults(command=_show_table)

    stale_parser = subparsers.add_parser(
        "stale", help="list the folders that a table no longer uses"
    )
    stale_parser.add_argument("table")
    stale_parser.set_defaults(command=_list_stale_folders)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.description = inspect.getdoc(job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "output_dir", help="the job's own folder; use the same one to resume"
    )
    for name, default in _get_job_options(job).items():
        flag = f"--{name.replace('_', '-')}"
        option_kwargs = OPTION_KINDS[type(default)]
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **option_kwargs
        )
    parser.set_defaults(command=_run_job, job=job)


def _get_job_options(job: Job) -> dict[str, Any]:
    """Return the job's parameters and their defaults, excluding the session and directories."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in ("spark", "data_dir", "output_dir")
    }


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return (
        create_local_session(arguments.local)
        if arguments.local
        else create_cluster_session()
    )


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a job and publish its output as ``result``, unless the job writes its own tables."""
    job = arguments.job
    spark = _create_session(arguments)
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    with discarding_scratch():
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, arguments.data_dir, arguments.output_dir, **options)
        else:
            result = job(spark, arguments.data_dir, **options)
            result = publish(result, f"{arguments.output_dir}/result")
        result.show()


def _show_table(arguments: argparse.Namespace) -> None:
    table = Table(_create_session(arguments), arguments.table)
    (table.read() if table.exists else table.spark.read.parquet(table.path)).show()


def _list_stale_folders(arguments: argparse.Namespace) -> None:
    table = Table(_create_session(arguments), arguments.table)
    for folder in table.stale_folders() + list_unused_folders(table.spark, table.path):
        print(folder)
