"""CLI entry point. Run with ``python -m tallyweir <command>`` or through ``spark-submit``."""

import argparse
import os
from collections.abc import Sequence

from tallyweir.cli import batch, streams, upkeep
from tallyweir.plans import catalog
from tallyweir.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyweir")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command_module in (streams, batch, upkeep):
        command_module.add_commands(subparsers)
    subparsers.add_parser("list", help="list the named queries")

    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in catalog().items():
            print(f"{name:28} {query_fn.__doc__.splitlines()[0]}")
    elif args.command == "totals" and (
        missing_vars := streams.find_missing_env_vars(os.environ)
    ):
        parser.error(f"set the environment variables {', '.join(missing_vars)}")
    else:
        args.run(build_session(f"tallyweir {args.command}"), args)
