"""Command-line interface: ``python -m vecferry COMMAND --source ... --target ...``."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vecferry.cli.commands import COMMANDS
from vecferry.errors import MigrationError
from vecferry.runtime.scratch import scratch_scope

log = logging.getLogger("vecferry")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on a migration error or verification mismatch."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"vecferry {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    if args.verbose:
        spark.sparkContext.setLogLevel("INFO")
    try:
        with scratch_scope():
            return args.run(spark, args) or 0
    except MigrationError as error:
        log.error("%s", error)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vecferry", description="Migrate vector collections on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--verbose", action="store_true", help="show Spark's own log too"
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser
