"""CLI with one subcommand per job. Exits with status 1 if a check fails or another run holds the lease."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwake.cli import arguments
from starwake.cli.commands import COMMANDS
from starwake.plans.checks import ChecksFailed
from starwake.session import build_session
from starwake.sources.lease import AlreadyRunning


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each handler's docstring as the help text for its subcommand."""
    parser = ArgumentParser(
        prog="starwake", description="Keep a star schema current from a change feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, argument_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in (*argument_groups, arguments.common):
            add_arguments(subparser)
    return parser


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.format(args.output_format).option("header", "true").save(
            args.output
        )
    else:
        result_df.show(args.show, truncate=False)
