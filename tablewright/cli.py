"""Run a job by name, passing its parameters as options. Use `--help` to list jobs and `JOB --help` for options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.errors import TablewrightError
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import discover_jobs
from tablewright.session import build_session
from tablewright.sources.formats import FILE_OPTIONS
from tablewright.sources.store import Store
from tablewright.streaming.streams import run_available_now

_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_MAX_CELL_WIDTH = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the named job. Return exit code 1 on a `TablewrightError`, such as invalid input or a failed audit."""
    jobs = discover_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    job, spark = jobs[args.job], spark or build_session()
    try:
        job_args = [
            _resolve_argument(spark, parameter, args)
            for parameter in inspect.signature(job).parameters.values()
        ]
        _output_result(job(*job_args), args)
    except TablewrightError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser("tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        signature = inspect.signature(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in signature.parameters.values():
            _add_job_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="a new folder for the result; without it a few rows are shown",
            )
            subparser.add_argument(
                "--format", choices=sorted(FILE_OPTIONS), default="parquet"
            )
        elif signature.return_annotation is DataStreamWriter:
            subparser.add_argument(
                "--every",
                help="run without end, such as every '5 minutes'; else catch up and stop",
            )
    return parser


def _add_job_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is RawTables:
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the raw tables"
        )
        subparser.add_argument(
            "--since",
            type=datetime.fromisoformat,
            help="see only rows that arrived from then on",
        )
        subparser.add_argument(
            "--before",
            type=datetime.fromisoformat,
            help="see only rows that arrived before then",
        )
    elif annotation is Store:
        subparser.add_argument(
            "--store",
            required=True,
            help="the folder in which the job keeps its tables",
        )
    elif annotation is not SparkSession:
        flag = f"--{parameter.name.replace('_', '-')}"
        parse = _PARSERS[next(iter(get_args(annotation)), annotation)]
        if parameter.default is parameter.empty:
            subparser.add_argument(flag, type=parse, required=True)
        else:
            subparser.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is RawTables:
        return RawTables(spark, args.data_dir, args.since, args.before)
    if parameter.annotation is Store:
        return Store(spark, args.store)
    return getattr(args, parameter.name)


def _output_result(result: object, args: argparse.Namespace) -> None:
    match result:
        case DataFrame() if args.output:
            result.write.format(args.format).options(**FILE_OPTIONS[args.format]).save(
                args.output
            )
        case DataFrame():
            result.show(truncate=_MAX_CELL_WIDTH)
        case DataStreamWriter() if args.every:
            result.trigger(processingTime=args.every).start().awaitTermination()
        case DataStreamWriter():
            run_available_now(result)
