"""Command-line interface. Subcommands and options are generated from the functions in `commands`."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import TextIO, get_args, get_origin

from pyspark.sql import DataFrame

from rollbook.commands import (
    archive,
    corrections,
    database,
    intake,
    loads,
    repairs,
    reports,
    streams,
)
from rollbook.plans.catalog import get_public_functions
from rollbook.session import build_session
from rollbook.sources.folders import InvalidInputError

_COMMAND_MODULES = (
    intake,
    archive,
    loads,
    corrections,
    repairs,
    reports,
    database,
    streams,
)


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type, _ = get_args(param_type)
    param_type = get_origin(param_type) or param_type
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if param_type is list:
        return {**kwargs, "nargs": "+"}
    if param_type is date:
        return {**kwargs, "type": _month, "metavar": "YYYY-MM"}
    if issubclass(param_type, Mapping):
        return {
            **kwargs,
            "nargs": "+",
            "action": _KeyValueAction,
            "metavar": "KEY=VALUE",
        }
    return {**kwargs, "type": param_type}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter."""
    parser = argparse.ArgumentParser(prog="rollbook")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = get_public_functions(*_COMMAND_MODULES)
    for name, command in commands.items():
        subparser = subcommands.add_parser(
            name.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=inspect.getmodule(command).__doc__.partition("\n\n")[2],
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def _print_rows(title: str, df: DataFrame, stream: TextIO) -> None:
    """Print all rows as TSV, fetching one partition at a time to limit driver memory."""
    print(title, file=stream)
    writer = csv.writer(stream, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its results. Return exit status 1 if an input is invalid."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        results = command(build_session(), **options)
    except (InvalidInputError, FileNotFoundError, FileExistsError) as error:
        print(error, file=sys.stderr)
        if (errors_df := getattr(error, "faults", None)) is not None:
            _print_rows("all faults", errors_df, sys.stderr)
        return 1
    for title, df in (results or {}).items():
        _print_rows(title, df, sys.stdout)
    return 0
