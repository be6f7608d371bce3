"""Command-line entry point: ``python -m aspectflow <command>``. Each command is a job that a scheduler can run."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from aspectflow.cli import models, reports, scoring
from aspectflow.cli.inputs import CommandContext, UsageError
from aspectflow.cli.options import Command
from aspectflow.jobs.deployment import DataNotReadyError
from aspectflow.models.classifiers import ModelLoadError, ModelTooLargeError
from aspectflow.schema import MissingColumnsError
from aspectflow.session import build_session
from aspectflow.sources.registry import RegistryError

logger = logging.getLogger("aspectflow")

_MAX_DISPLAY_ROWS = 50
_USER_FACING_ERRORS = (
    UsageError,
    MissingColumnsError,
    DataNotReadyError,
    ModelLoadError,
    ModelTooLargeError,
    RegistryError,
    FileNotFoundError,
)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each ``Command`` in the command modules."""
    parser = argparse.ArgumentParser(
        "aspectflow", description="Aspect-based sentiment analysis of product reviews."
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (scoring, reports, models):
        for name, command in vars(module).items():
            if isinstance(command, Command):
                help_text = command.run.__doc__
                subparser = subparsers.add_parser(
                    name.replace("_", "-"), help=help_text, description=help_text
                )
                subparser.set_defaults(run=command.run)
                for flag, kwargs in command.options:
                    subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job rejected its input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        report_df = args.run(
            CommandContext(spark or build_session(dict(args.conf or [])), args)
        )
    except _USER_FACING_ERRORS as error:
        logger.error("%s", error)
        return 1
    if report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
