"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from gleanery import streaming
from gleanery.plans import (
    adverts,
    chat,
    crm,
    flowers,
    forms,
    inbox,
    listings,
    maps,
    products,
    restaurants,
    social,
    vectors,
    web,
)
from gleanery.session import build_session
from gleanery.sources.credentials import ApiKeyService, Services
from gleanery.sources.csv_dialects import Dialect
from gleanery.sources.services import Endpoint, Service
from gleanery.sources.sinks import write_table
from gleanery.sources.transfers import RetryPolicy
from gleanery.streaming.runner import TriggerConfig

PACKAGES = (
    *(web, products, restaurants, crm, forms, listings, inbox, chat, maps, social),
    *(adverts, flowers, vectors, streaming),
)
JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the parser for all jobs. Strings are used as is; other values are parsed as JSON."""
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--result", help="also save the job's result as a Parquet table here"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job selected on the command line and show the first rows of its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job_name = arguments.pop("job")
    result_path = arguments.pop("result")
    result_df = jobs[job_name](build_session(job_name), **arguments)
    if result_path:
        result_df = write_table(result_df, result_path)
    result_df.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "transport":
        return
    if parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    # The CLI requires an output path because a temporary directory is deleted with the session.
    elif default is parameter.empty or parameter.name == "output":
        parser.add_argument(
            flag, type=_get_argument_converter(parameter.annotation), required=True
        )
    else:
        converter = _get_argument_converter(parameter.annotation)
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _get_argument_converter(annotation: Any) -> Callable[[str], Any]:
    if annotation in (str, str | None):
        return str
    if annotation in (Service, Service | None):
        return lambda text: Endpoint(**json.loads(text))
    if annotation in (Services, Services | None):
        return lambda text: {
            name: ApiKeyService(**config) for name, config in json.loads(text).items()
        }
    if annotation in (Dialect, TriggerConfig, RetryPolicy):
        return lambda text: annotation(**json.loads(text))
    return json.loads
