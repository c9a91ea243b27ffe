"""Command-line interface: ``python -m vecferry.llm COMMAND INPUT OUTPUT``.

Each command applies one operator to a Parquet table and writes the result. The command fails if
the output path already exists, so nothing is ever overwritten.
"""

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vecferry.llm import pii, warc
from vecferry.llm.decontamination import find_benchmark_leaks
from vecferry.llm.license_scan import scan_licenses
from vecferry.llm.mixing import mix_sources
from vecferry.llm.near_duplicates import near_duplicate_groups
from vecferry.llm.perplexity import held_out_perplexity, apply_perplexity_cutoff
from vecferry.llm.quality_rules import apply_quality_rules, keep_good_documents
from vecferry.llm.secret_scan import scan_secrets
from vecferry.llm.substring_dedup import remove_repeated_passages
from vecferry.runtime.files import Folder
from vecferry.runtime.scratch import scratch_scope


class Command(NamedTuple):
    """An operator and its keyword arguments. All arguments except ``options`` are required."""

    purpose: str
    operator: Callable[..., DataFrame]
    options: Mapping[str, type] = {}
    tables: Sequence[str] = ()
    folders: Sequence[str] = ()
    read: Callable[[SparkSession, str], DataFrame] = (
        lambda spark, path: spark.read.parquet(path)
    )


def _filter_by_perplexity(
    docs: DataFrame, trusted: DataFrame, **cutoff: float
) -> DataFrame:
    return apply_perplexity_cutoff(held_out_perplexity(docs, trusted), **cutoff)


def _fit_and_scan_pii(docs: DataFrame, **training) -> DataFrame:
    return pii.scan_personal_data(docs, pii.fit_tagger(docs, **training))


def _load_archive_listing(spark: SparkSession, path: str) -> DataFrame:
    is_listing = Folder(spark, path).find("*.parquet")
    return spark.read.parquet(path) if is_listing else warc.list_archives(spark, path)


_QUALITY_OPTIONS = {"stratum": str, "max_false_rejection": float, "confidence": float}

COMMANDS = {
    "near-duplicates": Command(
        "Group similar texts, and mark one of each group as kept.",
        near_duplicate_groups,
        {"shingle_words": int, "threshold": float, "recall": float},
    ),
    "cut-repeats": Command(
        "Cut out passages that occurred before.",
        remove_repeated_passages,
        {"window_words": int},
    ),
    "quality": Command(
        "Judge texts by rules that are calibrated on labels.",
        apply_quality_rules,
        _QUALITY_OPTIONS,
        tables=["labels"],
    ),
    "keep-good": Command(
        "Keep the rows that the quality rules accept, with all their columns.",
        keep_good_documents,
        _QUALITY_OPTIONS,
        tables=["labels"],
    ),
    "fluency": Command(
        "Judge texts by their perplexity under a model of trusted text.",
        _filter_by_perplexity,
        {"quantile": float},
        tables=["trusted"],
    ),
    "leaks": Command(
        "List the documents that hold benchmark items.",
        find_benchmark_leaks,
        {"answer": str},
        tables=["benchmark"],
    ),
    "secrets": Command("Find and redact passwords, keys and tokens.", scan_secrets),
    "personal-data": Command(
        "Find and redact addresses and numbers.",
        _fit_and_scan_pii,
        {"spans": str, "max_rows": int, "steps": int},
    ),
    "licenses": Command("Name the licences in each text.", scan_licenses),
    "mix": Command(
        "Tell how often a mix takes each row of doc_id, source, size and quality.",
        mix_sources,
        {"share": float, "max_epochs": int, "seed": int},
        tables=["weights"],
    ),
    "archive": Command(
        "Write pages as web archives into a folder, and list these.",
        warc.archive_pages,
        {"captured_at": str, "min_revisit_bytes": int},
        folders=["folder"],
    ),
    "unarchive": Command(
        "Read a list or a folder of web archives as a table of chunks.",
        warc.read_archives,
        {"chunk_bytes": int},
        read=_load_archive_listing,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Omitted options fall back to the operator's defaults."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command, input_path, output_path = map(args.pop, ("command", "input", "output"))
    builder = SparkSession.builder.appName("vecferry.llm")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    if Folder(spark, output_path).exists("."):
        parser.error(f"{output_path} exists already")
    tables = {name: spark.read.parquet(args[name]) for name in command.tables}
    with scratch_scope():
        command.operator(
            command.read(spark, input_path), **args | tables
        ).write.parquet(output_path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vecferry.llm", description="Prepare training text on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="the table to read")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        for path_arg in (*command.tables, *command.folders):
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        for option, option_type in command.options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", type=option_type, default=SUPPRESS
            )
    return parser
