"""Run one corpus job on a directory of Parquet tables and write its result to <output>/result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reqsift.llm.jobs import JOBS
from reqsift.session import build_session
from reqsift.sources.outputs import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reqsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("input", help="the folder of tables")
        command.add_argument("output", help="the folder to write into")
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    options = parser.parse_args(argv)
    spark = build_session(dict(entry.split("=", 1) for entry in options.conf))
    write_table(options.job(spark, options.input), f"{options.output}/result")


if __name__ == "__main__":
    main()
