"""Command-line interface for the text preprocessing jobs. See `python -m txnrisk.llm --help`."""

import argparse
from collections.abc import Sequence

from txnrisk.llm import jobs
from txnrisk.session import build_session

JOBS = (
    jobs.language_id,
    jobs.html_extraction,
    jobs.license_scan,
    jobs.exact_dedup,
    jobs.near_dedup,
    jobs.line_dedup,
    jobs.suffix_dedup,
    jobs.bpe_round_trip,
    jobs.sequence_packing,
    jobs.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show the first rows or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        "txnrisk.llm", description="Prepare text for training."
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.set_defaults(job=job)
        command.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    args = parser.parse_args(argv)

    result = args.job(build_session(args.master), args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
