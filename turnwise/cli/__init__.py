"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from turnwise.cli.commands import COMMANDS
from turnwise.cli.options import OPTIONS, Arguments
from turnwise.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnwise", description="Speaker identification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **OPTIONS[option]
            )
        subparser.set_defaults(**command.defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("turnwise").setLevel(logging.INFO)
    args.run(Arguments(spark=build_session(), **vars(args)))
