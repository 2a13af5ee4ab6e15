"""CLI entry point. Each command runs a library function and exposes its parameters as options."""

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from trendloom.cli.commands import COMMANDS
from trendloom.cli.options import add_options, resolve_arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Streaming jobs block until they stop or fail."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendloom").setLevel(args.log_level)

    command = COMMANDS[args.command]
    result = command(*resolve_arguments(command, args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each command function's docstring as its help text."""
    parser = ArgumentParser(
        "trendloom", description="Jobs and queries for trending-topic feeds."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, without spark-submit",
    )
    parser.add_argument(
        "--log-level", choices=["INFO", "WARNING", "ERROR"], default="INFO"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        add_options(subparser, function)
    return parser
