"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from trastienda import (
    catalog,
    customers,
    inventory,
    manufacturing,
    models,
    orders,
    plans,
    quality,
    sales,
    streaming,
)
from trastienda.session import get_session

DOMAINS = (
    sales,
    orders,
    customers,
    inventory,
    manufacturing,
    catalog,
    quality,
    models,
    streaming,
    plans,
)
JOBS = {name: getattr(domain, name) for domain in DOMAINS for name in domain.__all__}

# Parameters of other types, such as encoders and rules, can only be passed from Python.
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    origin = get_origin(parameter.annotation)
    value_type = (
        get_args(parameter.annotation)[0]
        if origin in (UnionType, Sequence)
        else parameter.annotation
    )
    required = parameter.default is parameter.empty
    if value_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif value_type in _CONVERTERS:
        subparser.add_argument(
            flag,
            type=_CONVERTERS[value_type],
            nargs="+" if origin is Sequence else None,
            required=required,
            help=None if required else f"default: {parameter.default}",
        )


def _add_job(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        name, help=summary, description=description, argument_default=argparse.SUPPRESS
    )
    for parameter in inspect.signature(job).parameters.values():
        _add_option(subparser, parameter)
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "trastienda",
) -> None:
    parser = argparse.ArgumentParser(prog=program, description="Run one data job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        _add_job(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output = options.pop("output", None)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trastienda").setLevel(logging.INFO)
    result = jobs[name](get_session(name), **options)
    if not isinstance(result, DataFrame):
        print(result)
    elif output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
