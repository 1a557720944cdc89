"""Run a corpus job on a directory of input tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shopmill.llm.queries import JOBS
from shopmill.session import create_cluster_session, create_local_session
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import discarding_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopmill.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument("result_dir", help="where the result goes")
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    spark = (
        create_local_session(arguments.local)
        if arguments.local
        else create_cluster_session()
    )
    with discarding_scratch():
        publish(arguments.job(spark, arguments.data_dir), arguments.result_dir).show()


if __name__ == "__main__":
    main()
