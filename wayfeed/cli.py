"""Run any job from the command line. A job's keyword arguments become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, Union, get_args, get_origin, get_type_hints

from wayfeed.catalog import JOBS, Job
from wayfeed.session import build_session
from wayfeed.sources.database import Database
from wayfeed.sources.formats import WRITE_OPTIONS, create_writer
from wayfeed.sources.service import HttpService, Service

_PARSERS: dict[Any, Callable[[str], Any]] = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Database: Database,
    Service: HttpService,
}
_PLACEHOLDERS = {
    datetime: "ISO_TIME",
    date: "ISO_DATE",
    Database: "JDBC_URL",
    Service: "BASE_URL",
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wayfeed", description="Run a job on the tables in a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--master",
            help="a Spark master such as 'local[*]'; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--result-format", choices=WRITE_OPTIONS, default="parquet"
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        hint = (
            get_args(hints[name])[0]
            if get_origin(hints[name]) in (Union, UnionType)
            else hints[name]
        )
        if hint is bool:
            argument_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(hint) is Literal:
            argument_kwargs = {"choices": get_args(hint)}
        elif get_origin(hint) is Sequence:
            argument_kwargs = {"type": get_args(hint)[0], "nargs": "+"}
        else:
            argument_kwargs = {
                "type": _PARSERS.get(hint, hint),
                "metavar": _PLACEHOLDERS.get(hint),
            }
        help_text = None if parameter.default is None else "default: %(default)s"
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=parameter.default,
            help=help_text,
            **argument_kwargs,
        )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named on the command line, then write or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, result_path, result_format = map(
        options.pop, ("job", "master", "result", "result_format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wayfeed").setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(f"wayfeed {job_name}", master), **options)
    if result_path:
        create_writer(result_df, result_format).save(result_path)
    else:
        result_df.show()
