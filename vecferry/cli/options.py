"""Shared CLI options, and helpers that build stores and job arguments from them."""

import os
import pkgutil
from argparse import ArgumentTypeError, Namespace
from typing import Any, get_args

from pyspark.sql import SparkSession

from vecferry.errors import MigrationError
from vecferry.plans.preflight import IfExists
from vecferry.runtime.threads import DEFAULT_PARALLEL_JOBS
from vecferry.sources import (
    ConnectorStore,
    FolderStore,
    JsonExport,
    Snapshot,
    Source,
    SparkTables,
    TableFolder,
)

# Maps each flag to its ``add_argument`` keyword arguments. Combine option sets with ``|``.
Options = dict[str, dict[str, Any]]

_STORE_CLASSES = {
    "folder": FolderStore,
    "catalog": SparkTables,
    "snapshot": Snapshot,
    "tables": TableFolder,
    "json": JsonExport,
}


def option(flag: str, help_text: str, **kwargs: Any) -> Options:
    return {flag: {"help": help_text, **kwargs}}


def flag_option(flag: str, help_text: str) -> Options:
    return option(flag, help_text, action="store_true")


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is not positive")
    return int(text)


def key_value_option(flag: str, help_text: str) -> Options:
    """Define an option that accepts one or more ``name=value`` pairs."""

    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return option(flag, help_text, nargs="+", type=pair, default=[])


def _token_env_var(role: str) -> str:
    """Return the token's environment variable name. A CLI argument would be visible to other users."""
    return f"VECFERRY_{role.upper()}_TOKEN"


def _store_options(role: str, kinds: list[str]) -> Options:
    address_help = f"a server's address with its token in ${_token_env_var(role)}"
    return (
        option(
            f"--{role}",
            f"a path, a prefix of catalog databases, or {address_help}",
            required=True,
        )
        | option(f"--{role}-kind", "the kind of store", choices=kinds, default="folder")
        | option("--connector", "the Spark data source that reaches a server")
        | key_value_option(
            "--connector-options", "further options of the connector, as name=value"
        )
        | option(
            "--max-writers", "the most tasks of one write to a server", type=positive
        )
        | option("--admin", "module:callable that makes a ServerAdmin of (uri, token)")
    )


SOURCE_OPTIONS = _store_options("source", [*_STORE_CLASSES, "server"])
TARGET_OPTIONS = _store_options("target", ["folder", "catalog", "server"])
FOLDER_TARGET_OPTION = option("--target", "the path of a folder store", required=True)

SELECTION_OPTIONS = option(
    "--include", "tokens: *, db.*, db.name or name", default="*"
) | option("--skip", "db.name entries to leave out", default="")
MAPPING_OPTIONS = SELECTION_OPTIONS | option(
    "--target-db", "one target database for all collections"
)

SKIP_INDEX_OPTION = flag_option("--skip-index", "leave index definitions out")
MIGRATION_OPTIONS = (
    option("--batch-size", "the most rows per request or file", type=positive)
    | flag_option("--skip-schema", "append to existing collections")
    | SKIP_INDEX_OPTION
    | option(
        "--if-exists",
        "if the name is taken",
        choices=get_args(IfExists),
        default="fail",
    )
    | flag_option("--merge", "unite same-named collections in --target-db")
    | flag_option(
        "--lenient", "leave out what does not fit, instead of refusing the run"
    )
    | flag_option("--keep-keys", "copy assigned keys instead of assigning new ones")
    | flag_option(
        "--no-shuffle",
        "write rows as they are read, at the price of more and smaller files",
    )
    | option("--partitions", "copy only these named partitions", nargs="+")
    | option(
        "--portions",
        "copy files in this many resumable steps",
        type=positive,
        default=1,
    )
    | option(
        "--collections-per-job", "how many collections share a Spark job", type=positive
    )
    | option(
        "--parallel-jobs",
        "Spark jobs at once",
        type=positive,
        default=DEFAULT_PARALLEL_JOBS,
    )
)

OUTPUT_OPTION = option(
    "--output", "write the report here as Parquet instead of printing it"
)
QUARANTINE_OPTION = option(
    "--quarantine", "a new folder for the refused rows", required=True
)
TIME_COLUMN_OPTION = option(
    "--time-column", "the column that says when a row was written", default="written_at"
)
STREAM_OPTIONS = (
    option("inbox", "the folder in which Parquet files arrive")
    | option("--state-dir", "where progress is kept between starts", required=True)
    | option(
        "--every", 'an interval such as "1 minute"; without one, catch up and stop'
    )
    | option(
        "--bytes-per-batch", "about the most input for one micro-batch", type=positive
    )
)
STATE_PARTITIONS_OPTION = option(
    "--state-partitions", "about one per core; fixed at the first start", type=positive
)


def open_store(spark: SparkSession, args: Namespace, role: str) -> Source:
    """Open the store configured by ``SOURCE_OPTIONS`` or ``TARGET_OPTIONS``."""
    location = getattr(args, role)
    kind = getattr(args, f"{role}_kind")
    if kind != "server":
        return _STORE_CLASSES[kind](spark, location)
    if not (args.connector and args.admin):
        raise MigrationError("a server needs --connector and --admin")
    token = os.environ.get(_token_env_var(role), "")
    admin = pkgutil.resolve_name(args.admin)(location, token)
    connector_options = dict(args.connector_options)
    return ConnectorStore(
        spark,
        args.connector,
        location,
        token,
        admin,
        connector_options,
        args.max_writers,
    )


def mapping_arguments(args: Namespace) -> dict[str, Any]:
    return {"include": args.include, "skip": args.skip, "target_db": args.target_db}


def migration_arguments(args: Namespace) -> dict[str, Any]:
    """Convert parsed ``MAPPING_OPTIONS`` and ``MIGRATION_OPTIONS`` to ``migrate`` keyword arguments."""
    arg_names = (
        flag.removeprefix("--").replace("-", "_") for flag in MIGRATION_OPTIONS
    )
    kwargs = {name: getattr(args, name) for name in arg_names}
    kwargs["strict"], kwargs["shuffle"] = not kwargs.pop("lenient"), not kwargs.pop(
        "no_shuffle"
    )
    return mapping_arguments(args) | kwargs
