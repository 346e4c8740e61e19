"""Command-line interface. Each entry point and operation is a subcommand generated from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from claimbook.catalog import ENTRY_POINTS, OPERATIONS
from claimbook.functions.filters import Selection, between, one_of
from claimbook.plans.workflow import WorkflowFailedError
from claimbook.quality.checks import QualityGateError
from claimbook.session import build_session
from claimbook.sources.export import write_export
from claimbook.sources.tables import TableNotFoundError, VersionNotFoundError

_USER_ERRORS = (
    AnalysisException,
    TableNotFoundError,
    VersionNotFoundError,
    OSError,
    ValueError,
    QualityGateError,
    WorkflowFailedError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, print or export its result, and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("run")
    num_rows = options.pop("rows")
    export_dir = options.pop("export")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = command(build_session(), **options)
        if export_dir:
            print(write_export(result, export_dir))
        else:
            result.show(num_rows, truncate=False)
    except _USER_ERRORS as error:
        print(f"claimbook: {error}", file=sys.stderr)
        return 1
    return 0


def day(text: str) -> date:
    """Parse a YYYY-MM-DD date, or YYYY-MM as the first day of that month."""
    return date.fromisoformat(text if text.count("-") == 2 else f"{text}-01")


def names(text: str) -> list[str]:
    """Parse a comma-separated list of names."""
    return text.split(",")


def filters(text: str) -> Selection:
    """Semicolon-separated filters, e.g. `lob=MA,MCD;service_month=2024-01-01..2024-06-01`."""
    selection = {}
    for clause in text.split(";"):
        column, value_spec = clause.split("=", 1)
        selection[column] = (
            between(*value_spec.split(".."))
            if ".." in value_spec
            else one_of(*names(value_spec))
        )
    return selection


_ARG_CONVERTERS = {
    str: str,
    int: int,
    date: day,
    datetime: datetime.fromisoformat,
    list[str]: names,
    Selection: filters,
}

_ARG_HELP = {
    "target": "the schema folder to write to; without it the run is a trial, and nothing is kept",
    "mode": "incremental or full; default: %(default)s",
    "month": "YYYY-MM; default: %(default)s, where None means the month before the run time",
    "run_time": "YYYY-MM-DD HH:MM:SS; default: now",
    "as_of": "YYYY-MM-DD; default: today",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimbook", description="Healthcare revenue-cycle analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in {**OPERATIONS, **ENTRY_POINTS}.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, function)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    # Scheduled runs use the current date and time unless overridden.
    time_defaults = {
        "run_time": datetime.now().replace(microsecond=0),
        "as_of": date.today(),
    }
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        arg_type = parameter.annotation
        if isinstance(arg_type, UnionType):
            (arg_type,) = set(get_args(arg_type)) - {NoneType}
        default = time_defaults.get(name, parameter.default)
        if default is parameter.empty:
            parser.add_argument(name, type=_ARG_CONVERTERS[arg_type])
        elif arg_type is bool:
            parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
        else:
            help_text = (
                filters.__doc__
                if arg_type == Selection
                else _ARG_HELP.get(name, "default: %(default)s")
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_ARG_CONVERTERS[arg_type],
                default=default,
                help=help_text,
            )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print; default: %(default)s"
    )
    parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result as CSV instead of printing it",
    )
    parser.set_defaults(run=function)
