"""Dry runs that preview submitted requests and detect migration conflicts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS
from vecferry.errors import PreflightError
from vecferry.functions.sql_text import in_collections
from vecferry.jobs.inventory import count_rows
from vecferry.operators.summaries import fill_missing_collections, row_counts
from vecferry.plans import audits, requests
from vecferry.plans.moves import plan_moves
from vecferry.plans.preflight import missing_databases, preflight
from vecferry.queries.rehearsal import TARGET_PASSAGES, source_snapshot, target_snapshot

log = logging.getLogger(__name__)

REQUESTS = "run_requests"


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests with a malformed selection, an invalid batch size or no separate target."""
    return requests.validate_requests(source_snapshot(spark, data_dir).table(REQUESTS))


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the collections each request selects, with their destinations and row counts."""
    source = source_snapshot(spark, data_dir)
    return requests.resolve_requests(
        source.table(REQUESTS), source.definitions_table(), count_rows(source)
    )


def find_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request tokens that match no database or collection, usually because of a typo."""
    source = source_snapshot(spark, data_dir)
    return requests.unmatched_tokens(
        source.table(REQUESTS), source.databases_table(), source.definitions_table()
    )


def preflight_existing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a full migration can run and the rows lost if conflicts are dropped."""
    source = source_snapshot(spark, data_dir)
    target = target_snapshot(spark, data_dir)
    moves = plan_moves(source)
    conflicts = [move.name for move in moves if move.name in target.collections()]
    try:
        preflight(moves, source, target)
    except PreflightError as error:
        log.warning("Dry run: %s", error)

    conflict_counts_df = row_counts(
        target.table(TARGET_PASSAGES).where(in_collections(conflicts))
    )
    target_counts_df = fill_missing_collections(conflicts, conflict_counts_df).toDF(
        *NAME_COLUMNS, "target_rows"
    )
    return (
        count_rows(source)
        .join(target_counts_df, NAME_COLUMNS, "left")
        .select(
            *NAME_COLUMNS,
            (~F.col("db_name").isin(list(missing_databases(moves, target)))).alias(
                "db_exists"
            ),
            F.isnotnull("target_rows").alias("conflict"),
            F.col("n_rows").alias("source_rows"),
            "target_rows",
            F.lit(not conflicts).alias("run_allowed"),
        )
    )


def find_flatten_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collections whose names would collide in one database and check if they can merge."""
    source = source_snapshot(spark, data_dir)
    return audits.flatten_collisions(source.definitions_table(), count_rows(source))


def find_alias_clashes(
    spark: SparkSession, data_dir: str, target_db: str = "unified"
) -> DataFrame:
    """Find aliases that would conflict if all collections migrated to one existing database."""
    source = source_snapshot(spark, data_dir)
    target = target_snapshot(spark, data_dir)
    return audits.find_alias_conflicts(
        source.definitions_table(), target.definitions_table(), target_db
    )


def check_schema_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schema differences between existing target collections and the source."""
    source = source_snapshot(spark, data_dir)
    target = target_snapshot(spark, data_dir)
    return audits.schema_differences(
        source.definitions_table(), target.definitions_table()
    )
