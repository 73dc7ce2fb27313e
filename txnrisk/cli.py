"""Command-line interface. See `python -m txnrisk --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans import (
    activity,
    comparison,
    encoding,
    explanation,
    ingest,
    investigation,
    preparation,
    profiling,
    scoring,
    screening,
    study,
    tuning,
)
from txnrisk.session import build_session
from txnrisk.sources.incremental import ExportStore
from txnrisk.streaming import file_ingest, labels, live_scoring, monitoring, refresh

_JOB_MODULES = (
    ingest,
    preparation,
    profiling,
    encoding,
    activity,
    scoring,
    tuning,
    explanation,
    comparison,
    study,
    screening,
    investigation,
    file_ingest,
    live_scoring,
    monitoring,
    labels,
    refresh,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions whose only required parameters are `spark` and `tables`."""

    def is_job(member: object) -> bool:
        if not inspect.isfunction(member) or member.__name__.startswith("_"):
            return False
        parameters = inspect.signature(member).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "tables",
        ]

    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, is_job)
        if job.__module__ == module.__name__
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and args.output:
        if "output" not in inspect.signature(jobs()[args.job]).parameters:
            parser.error(
                f"{args.job} keeps no tables or models; use --save for its result"
            )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    result = args.action(build_session(args.master), args)
    if isinstance(result, DataFrame):
        _write_or_show(result, args.save, args.rows)
        return
    for name, df in result.items():
        print(name)
        _write_or_show(df, args.save and f"{args.save}/{name}", args.rows)


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=60)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return jobs()[args.job](
        spark, args.tables, **({"output": args.output} if args.output else {})
    )


def _study(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    return study.run_study(spark, args.paths, args.sep).tables()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return study.save_side_reports(
        spark, args.paths, args.output, args.sep, args.min_info_gain
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = ExportStore(spark, args.output, args.sep)
    store.load_new(args.inbox, args.wrapped)
    return store.files()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = file_ingest.FileIngest(spark, args.output, args.sep)
    job.start(args.inbox, args.wrapped, args.every).awaitTermination()
    return job.daily_totals.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "txnrisk", description="Laundering-risk scoring of payments."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=help_text)
        command.set_defaults(action=action)
        command.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
        return command

    run = add_command("run", _run, "run a job on the input tables")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("--tables", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder for the tables and models that the job keeps"
    )

    compare = add_command("study", _study, "compare all models on export files")
    report = add_command("report", _report, "save only the study's three side reports")
    report.add_argument("--output", required=True, help="folder of the report tables")
    report.add_argument(
        "--min-info-gain", type=float, default=0.0, help="least gain of a split"
    )
    for command in (compare, report):
        command.add_argument("paths", nargs="+", help="export files or folders")

    load = add_command(
        "load", _load, "load the exports of a folder that are not loaded yet"
    )
    watch = add_command(
        "watch", _watch, "stream the exports of a folder into daily totals"
    )
    watch.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    for command in (load, watch):
        command.add_argument("inbox", help="folder in which exports arrive")
        command.add_argument(
            "--output", required=True, help="folder of the loaded tables"
        )
        command.add_argument(
            "--wrapped", action="store_true", help="each whole line is quoted"
        )
    for command in (compare, report, load, watch):
        command.add_argument("--sep", default=",", help="the character between fields")
    return parser
