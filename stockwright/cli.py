"""Run any job from the command line: `python -m stockwright JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import SparkSession

from stockwright.errors import RequestRejectedError
from stockwright.jobs import JOBS, Job
from stockwright.session import build_session

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser(jobs: dict[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stockwright", description="Run a job on a shop's tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "data_dir", help="a folder of Parquet tables, or another job's output"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS.get(arg_type, arg_type),
            default=parameter.default,
            help=None if parameter.default in (None, ...) else "default: %(default)s",
        )
    parser.add_argument(
        "--master", help="such as local[8]; by default spark-submit decides"
    )
    parser.add_argument(
        "--result-dir", help="write the whole result to this new folder"
    )
    parser.add_argument(
        "--result-format", choices=["parquet", "json", "csv"], default="parquet"
    )


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] = JOBS) -> None:
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    job = jobs[arguments.pop("job")]
    master = arguments.pop("master")
    result_dir = arguments.pop("result_dir")
    result_format = arguments.pop("result_format")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    try:
        result_df = job(
            SparkSession.getActiveSession() or build_session(master), **arguments
        )
    except RequestRejectedError as error:
        parser.exit(1, f"refused with {error}\n")
    if result_dir:
        result_df.write.save(result_dir, result_format, header=True)
    else:
        result_df.show(truncate=False)
