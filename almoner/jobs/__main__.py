"""Run a standalone job on a directory of Parquet tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from almoner.cli.context import show
from almoner.jobs.registry import JOBS
from almoner.session import get_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and print the first rows of its result, or write all rows to a new directory."""
    parser = ArgumentParser(prog="python -m almoner.jobs", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "folder", help="folder that holds the input tables as <table>.parquet"
        )
        job_parser.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
    options = parser.parse_args(argv)
    show(JOBS[options.job](spark or get_session(), options.folder), options.output)


if __name__ == "__main__":
    main()
