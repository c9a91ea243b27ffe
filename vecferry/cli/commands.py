"""CLI command handlers. Each opens its stores, runs one job and prints or saves the report."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.cli import options as o
from vecferry.cli.options import option, flag_option
from vecferry.errors import PreflightError, SelectionError
from vecferry.functions.sql_text import quoted
from vecferry.groups import CollectionGroup, with_placement_columns
from vecferry.jobs import definitions, intake, inventory, repair, sync, verify
from vecferry.jobs.cutover import cut_over
from vecferry.jobs.export import export_json, restore_json
from vecferry.jobs.load import load_collections
from vecferry.jobs.migrate import migrate
from vecferry.jobs.refresh import refresh_with_alias_swap
from vecferry.operators import reconcile
from vecferry.plans.moves import RelocatedSource, plan_moves
from vecferry.plans.selection import select_from_store
from vecferry.runtime.frames import union_all
from vecferry.runtime.scratch import materialize
from vecferry.sources import FolderStore, Source, Target
from vecferry.streaming.batches import read_parquet_stream
from vecferry.streaming.changes import change_schema, start_cdc_stream
from vecferry.streaming.copy import start_copy
from vecferry.streaming.lag import lag_input_schema, read_lag, start_lag_monitor

CommandHandler = Callable[[SparkSession, Namespace], int | None]

COMMANDS: dict[str, tuple[CommandHandler, o.Options]] = {}

_INSPECTIONS = {
    "counts": inventory.count_with_totals,
    "memory": inventory.estimate_memory,
    "keys": inventory.estimate_keys,
    "hot-keys": inventory.find_hot_partition_keys,
    "fingerprints": inventory.take_fingerprints,
    "violations": inventory.count_violations,
    "dynamic-fields": inventory.profile_dynamic_fields,
}
# Each check is paired with a SQL predicate that selects the mismatches in its report.
_CHECKS = {
    "definitions": (verify.verify_definitions, "TRUE"),
    "counts": (verify.verify_counts, "status != 'equal' OR n_partitions_off > 0"),
    "fingerprints": (verify.verify_fingerprints, "NOT is_equal"),
    "rows": (verify.verify_rows, "n_missing + n_extra > 0"),
}
_DIFF_MODES = {
    "keys": (reconcile.differing_keys, "TRUE"),
    "rows": (reconcile.differing_rows, "TRUE"),
    "assigned-keys": (
        reconcile.pair_reassigned_keys,
        "status IN ('source_only', 'target_only')",
    ),
}
_TIME_BASED_SYNC_MODES = {"upsert": sync.upsert, "newer-rows": sync.append_newer_rows}
_SYNC_MODES = {
    **_TIME_BASED_SYNC_MODES,
    "missing-keys": sync.append_missing_keys,
    "vanished-keys": sync.delete_vanished_keys,
    "surplus-copies": repair.remove_surplus_copies,
    "partitions": repair.restore_partitions,
    "exact": repair.repair,
    "key-map": repair.recover_key_map,
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SOURCE_TARGET_OPTIONS = o.SOURCE_OPTIONS | o.TARGET_OPTIONS | o.MAPPING_OPTIONS


def _register_command(
    name: str, options: o.Options
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = handler, options
        return handler

    return register


@_register_command(
    "migrate",
    _SOURCE_TARGET_OPTIONS
    | o.MIGRATION_OPTIONS
    | o.OUTPUT_OPTION
    | flag_option("--dry-run", "check and report only"),
)
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy collections and their definitions to a target."""
    kwargs = o.migration_arguments(args)
    _write_report(
        args, migrate(*_open_stores(spark, args), dry_run=args.dry_run, **kwargs)
    )


@_register_command(
    "cutover",
    _SOURCE_TARGET_OPTIONS
    | o.MIGRATION_OPTIONS
    | o.OUTPUT_OPTION
    | option("--report-dir", "where run reports are kept", required=True),
)
def _cutover(spark: SparkSession, args: Namespace) -> None:
    """Migrate, verify against the source, and load matching collections on a server target."""
    source, target = _open_stores(spark, args)
    kwargs = o.migration_arguments(args) | {"load": target.keeps_loaded}
    _write_report(args, cut_over(source, target, report_dir=args.report_dir, **kwargs))


@_register_command(
    "load",
    _SOURCE_TARGET_OPTIONS
    | o.OUTPUT_OPTION
    | option("--memory-budget", "refuse to have more bytes resident", type=o.positive),
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load migrated collections into server memory for querying."""
    source, target = _open_stores(spark, args)
    if not target.keeps_loaded:
        raise PreflightError(
            [f"{target.uri} would stay loaded only until this command ends"]
        )
    kwargs = o.mapping_arguments(args) | {"memory_budget": args.memory_budget}
    _write_report(args, load_collections(source, target, **kwargs))


@_register_command(
    "refresh",
    o.SOURCE_OPTIONS
    | o.FOLDER_TARGET_OPTION
    | o.SELECTION_OPTIONS
    | o.OUTPUT_OPTION
    | option("--suffix", "what the names of the new copies end with", default="_next")
    | option(
        "--old-suffix", "what the names of the copies in use end with", default=""
    ),
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Stage new copies alongside the live collections, verify them, and swap the aliases."""
    source = o.open_store(spark, args, "source")
    target = FolderStore(spark, args.target)
    suffixes = {"suffix": args.suffix, "old_suffix": args.old_suffix}
    _write_report(
        args,
        refresh_with_alias_swap(source, target, args.include, args.skip, **suffixes),
    )


@_register_command("define", _SOURCE_TARGET_OPTIONS | o.SKIP_INDEX_OPTION)
def _define(spark: SparkSession, args: Namespace) -> None:
    """Create empty collections on a target from the source definitions."""
    kwargs = o.mapping_arguments(args) | {"skip_index": args.skip_index}
    definitions.replicate_definitions(*_open_stores(spark, args), **kwargs)


@_register_command("index", _SOURCE_TARGET_OPTIONS)
def _index(spark: SparkSession, args: Namespace) -> None:
    """Add the index definitions that a run with --skip-index left out."""
    definitions.add_missing_indexes(
        _open_mapped_source(spark, args), o.open_store(spark, args, "target")
    )


@_register_command(
    "verify",
    _SOURCE_TARGET_OPTIONS
    | o.OUTPUT_OPTION
    | option("--by", "what to compare", choices=_CHECKS, default="rows"),
)
def _verify(spark: SparkSession, args: Namespace) -> int:
    """Verify target collections against the source. Exit with status 1 if any differ."""
    source = _open_mapped_source(spark, args)
    target = o.open_store(spark, args, "target")
    check, mismatch_condition = _CHECKS[args.by]
    report_df = materialize(check(source, target, list(source.collections())))
    _write_report(args, report_df)
    return 0 if report_df.where(mismatch_condition).isEmpty() else 1


@_register_command(
    "diff",
    option("what", "what to list", choices=_DIFF_MODES)
    | _SOURCE_TARGET_OPTIONS
    | o.OUTPUT_OPTION,
)
def _diff(spark: SparkSession, args: Namespace) -> int:
    """Diff source and target collections that share a schema. Exit with status 1 if any differ."""
    source = _open_mapped_source(spark, args)
    target = o.open_store(spark, args, "target")
    group = _require_single_group(source.groups())
    if args.what == "keys":
        sync.require_stable_keys(group, target)
    compare, mismatch_condition = _DIFF_MODES[args.what]
    report_df = materialize(compare(source.read(group), target.read(group), group))
    _write_report(args, report_df)
    n_differences = report_df.where(mismatch_condition).count()
    print(f"{n_differences} differences")
    return 1 if n_differences else 0


@_register_command(
    "sync",
    option("how", "what to change", choices=_SYNC_MODES)
    | o.SOURCE_OPTIONS
    | o.FOLDER_TARGET_OPTION
    | o.MAPPING_OPTIONS
    | o.TIME_COLUMN_OPTION
    | o.OUTPUT_OPTION,
)
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Incrementally sync or repair existing collections in a folder store."""
    source = _open_mapped_source(spark, args)
    target = FolderStore(spark, args.target)
    job = _SYNC_MODES[args.how]
    if args.how in _TIME_BASED_SYNC_MODES:
        job = partial(job, time=args.time_column)
    if report_dfs := [job(source, target, group) for group in source.groups()]:
        _write_report(args, union_all(report_dfs))


@_register_command(
    "adapt",
    _SOURCE_TARGET_OPTIONS
    | o.QUARANTINE_OPTION
    | o.OUTPUT_OPTION
    | o.key_value_option("--rename", "fields to pair, as old=new"),
)
def _adapt(spark: SparkSession, args: Namespace) -> None:
    """Append rows to existing collections with a different schema, quarantining invalid rows."""
    source = _open_mapped_source(spark, args)
    target = o.open_store(spark, args, "target")
    names = list(source.collections())
    rejected_df = intake.copy_with_schema_mapping(
        source, target, names, args.quarantine, dict(args.rename)
    )
    _write_report(args, intake.count_quarantine_reasons(rejected_df))


@_register_command(
    "import",
    option("files", "the JSON lines, as a path or a glob")
    | option("collection", "the existing collection that they go into")
    | option(
        "--fields",
        "the declared fields to read, besides the key",
        nargs="+",
        required=True,
    )
    | o.TARGET_OPTIONS
    | o.QUARANTINE_OPTION
    | o.OUTPUT_OPTION,
)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import JSON Lines files into a collection, quarantining invalid records."""
    target = o.open_store(spark, args, "target")
    names = select_from_store(target, args.collection)
    if len(names) != 1:
        raise SelectionError(f"{args.collection} does not name exactly one collection")
    raw_df = spark.read.text(args.files)
    lines_df = with_placement_columns(
        names[0], raw_df.selectExpr("_metadata.file_name", "value AS payload")
    )
    rejected_df = intake.import_lines(
        lines_df, target, target.group(names), args.fields, args.quarantine
    )
    _write_report(args, intake.count_quarantine_reasons(rejected_df))


@_register_command(
    "follow",
    option("what", "what the files hold", choices=["rows", "changes"])
    | o.STREAM_OPTIONS
    | o.FOLDER_TARGET_OPTION
    | o.SELECTION_OPTIONS
    | o.TIME_COLUMN_OPTION
    | o.STATE_PARTITIONS_OPTION,
)
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream new rows or CDC events into collections that share a schema."""
    target = FolderStore(spark, args.target)
    group = _require_single_group(_get_selected_groups(target, args))
    if args.what == "rows":
        stream_df = _read_inbox_stream(spark, args, group.schema)
        query = start_copy(stream_df, target, group, args.state_dir, args.every)
    else:
        changes_df = group.own_rows(
            _read_inbox_stream(spark, args, change_schema(group))
        )
        stream_options = {"every": args.every, "n_partitions": args.state_partitions}
        query = start_cdc_stream(
            changes_df,
            target,
            group.key,
            args.time_column,
            args.state_dir,
            **stream_options,
        )
    query.awaitTermination()


@_register_command(
    "lag",
    o.STREAM_OPTIONS
    | o.TIME_COLUMN_OPTION
    | o.OUTPUT_OPTION
    | o.STATE_PARTITIONS_OPTION,
)
def _lag(spark: SparkSession, args: Namespace) -> None:
    """Track hourly volume and lag metrics for a CDC stream."""
    changes_df = _read_inbox_stream(spark, args, lag_input_schema(args.time_column))
    start_lag_monitor(
        changes_df,
        args.time_column,
        args.state_dir,
        every=args.every,
        n_partitions=args.state_partitions,
    ).awaitTermination()
    _write_report(args, read_lag(spark, args.state_dir))


@_register_command("compact", o.FOLDER_TARGET_OPTION | o.SELECTION_OPTIONS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact collections in a folder store and list unreferenced folders."""
    target = FolderStore(spark, args.target)
    for group in _get_selected_groups(target, args):
        repair.compact(target, group)
    for folder in target.unused_folders():
        print(folder)


@_register_command(
    "inspect",
    option("what", "what to measure", choices=_INSPECTIONS)
    | o.SOURCE_OPTIONS
    | o.MAPPING_OPTIONS
    | o.OUTPUT_OPTION,
)
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Profile the collections in a store."""
    _write_report(args, _INSPECTIONS[args.what](_open_mapped_source(spark, args)))


@_register_command(
    "export",
    option("folder", "a new folder")
    | o.SOURCE_OPTIONS
    | o.SELECTION_OPTIONS
    | option("--compression", "a Spark codec, such as gzip", default="none"),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export collections to a folder of JSON Lines files."""
    source = o.open_store(spark, args, "source")
    export_json(
        source, args.folder, args.include, args.skip, compression=args.compression
    )


@_register_command(
    "restore", option("folder", "the export") | o.TARGET_OPTIONS | o.OUTPUT_OPTION
)
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore collections from a JSON export."""
    _write_report(args, restore_json(args.folder, o.open_store(spark, args, "target")))


def _open_stores(spark: SparkSession, args: Namespace) -> tuple[Source, Target]:
    return o.open_store(spark, args, "source"), o.open_store(spark, args, "target")


def _open_mapped_source(spark: SparkSession, args: Namespace) -> Source:
    source = o.open_store(spark, args, "source")
    return RelocatedSource(source, plan_moves(source, **o.mapping_arguments(args)))


def _read_inbox_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return read_parquet_stream(spark, args.inbox, schema, args.bytes_per_batch)


def _get_selected_groups(store: Source, args: Namespace) -> list[CollectionGroup]:
    return store.groups(select_from_store(store, args.include, args.skip))


def _require_single_group(groups: list[CollectionGroup]) -> CollectionGroup:
    if len(groups) != 1:
        raise SelectionError(
            "select one or more collections that all have the same columns"
        )
    return groups[0]


def _write_report(args: Namespace, report_df: DataFrame) -> None:
    """Write a report to Parquet, or print it in full as TSV, fetching one partition at a time."""
    if args.output:
        report_df.write.parquet(args.output)
        return
    print(*report_df.columns, sep="\t")
    cast_exprs = (f"string({quoted(column)})" for column in report_df.columns)
    tsv_col = F.to_csv(
        F.struct(*map(F.expr, cast_exprs)),
        {"sep": "\t", **_PRESERVE_WHITESPACE_OPTIONS},
    )
    for (line,) in report_df.select(tsv_col).toLocalIterator():
        print(line)
