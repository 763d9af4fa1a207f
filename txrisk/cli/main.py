"""Parse the command line and run the selected command."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from txrisk.cli import batch, models, queries, streams
from txrisk.cli.options import OPTIONS
from txrisk.session import build_session
from txrisk.sources.tables import TableError

COMMANDS = (
    *streams.COMMANDS,
    *batch.COMMANDS,
    *models.COMMANDS,
    queries.query,
    queries.sql,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS`` and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        "txrisk", description="Validate, score and monitor card transactions on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                signature_kwargs = {
                    "required": parameter.default is parameter.empty,
                    "default": parameter.default,
                }
                subparser.add_argument(
                    "--" + name.replace("_", "-"), **OPTIONS[name], **signature_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    try:
        command(build_session(f"txrisk {command.__name__}"), **options)
    except FileNotFoundError as exc:
        print(f"txrisk: no such file: {exc}", file=sys.stderr)
        return 1
    except (TableError, ValueError) as exc:
        print(f"txrisk: {exc}", file=sys.stderr)
        return 1
    return 0
