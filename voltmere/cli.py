"""CLI entry point: parses arguments, starts a Spark session and runs one command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from voltmere.commands import COMMANDS, FILE_REPORTS, STREAMS
from voltmere.named_queries import named_queries
from voltmere.session import build_session
from voltmere.sources import storage
from voltmere.sources.csv_files import export_csv
from voltmere.sources.parquet import write_parquet

_WRITERS = {"parquet": write_parquet, "csv": export_csv}
_CHOICES = {"report": FILE_REPORTS, "job": STREAMS}
_MAX_DISPLAY_ROWS = 50
_MAX_DISPLAY_CHARS = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, then write its result to ``--output`` or preview it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, query in named_queries().items():
            print(f"{name:34}{_get_doc_summary(query)}")
        return
    if "name" in args and args.name not in named_queries():
        parser.error(f"there is no query {args.name}; 'voltmere queries' lists them")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltmere").setLevel(logging.INFO)
    spark = build_session(master=args.master, settings=dict(args.conf))
    output = getattr(args, "output", None)
    if output and not args.overwrite and storage.exists(spark, output):
        parser.error(f"{output} exists; add --overwrite to replace it")
    kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_command_parameters(args.command)
    }
    result = args.command(spark, **kwargs)
    if output:
        _WRITERS[args.format](result, output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "voltmere", description="Spark jobs for battery telemetry."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for param in _get_command_parameters(command):
        if param.default is param.empty:
            parser.add_argument(param.name, choices=_CHOICES.get(param.name))
        else:
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=param.annotation,
                default=param.default,
                help="default: %(default)r",
            )
    if inspect.signature(command).return_annotation is DataFrame:
        parser.add_argument("--output", help="write the whole result to this folder")
        parser.add_argument(
            "--overwrite", action="store_true", help="replace it if it exists"
        )
        parser.add_argument("--format", choices=_WRITERS, default="parquet")


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value
