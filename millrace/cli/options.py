"""Shared command-line options and the helpers that resolve them."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.session import build_session
from millrace.sources.warehouse import Warehouse

SESSION_OPTIONS = ArgumentParser(add_help=False)
SESSION_OPTIONS.add_argument(
    "--master", help="Spark master, unless spark-submit sets it"
)

WAREHOUSE_OPTIONS = ArgumentParser(add_help=False, parents=[SESSION_OPTIONS])
WAREHOUSE_OPTIONS.add_argument(
    "--warehouse", required=True, help="folder that holds the tables"
)
WAREHOUSE_OPTIONS.add_argument(
    "--prefix", default="", help="put before all names in the catalog"
)

OUTPUT_OPTIONS = ArgumentParser(add_help=False)
OUTPUT_OPTIONS.add_argument(
    "--show", type=int, default=20, metavar="ROWS", help="rows to print"
)
OUTPUT_OPTIONS.add_argument(
    "--output", help="new folder to write the whole result to, as Parquet"
)


class UsageError(Exception):
    """Raised when arguments parse successfully but are not valid for the command."""


class CommandRegistry:
    """An argument parser that maps each subcommand to a handler taking the parsed options."""

    def __init__(self, description: str):
        self.parser = ArgumentParser(prog="millrace", description=description)
        self._commands = self.parser.add_subparsers(required=True)

    def add(self, name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        """Register a subcommand and return its `add_argument` method."""
        help_text = handler.__doc__
        subparser = self._commands.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument


def get_session(options: Namespace) -> SparkSession:
    """Return the caller's SparkSession, or build one if none was provided."""
    return options.spark or build_session(options.master)


def get_warehouse(options: Namespace) -> Warehouse:
    """Return the warehouse specified by the `WAREHOUSE_OPTIONS` arguments."""
    return Warehouse.at(get_session(options), options.warehouse, options.prefix)


def output_result(result_df: DataFrame, options: Namespace) -> None:
    """Write the result to Parquet or print it, according to the `OUTPUT_OPTIONS` arguments."""
    if options.output is not None:
        result_df.write.parquet(options.output)
    elif options.show:
        result_df.show(options.show, truncate=False)
