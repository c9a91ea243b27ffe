"""Ingest rows with validation: append valid rows to the target and quarantine the rest.

The quarantine is written first, to a directory that must not already exist. A rerun therefore
fails before it can append the valid rows a second time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import (
    DEFAULT_PARTITION,
    NAME_COLUMNS,
    NAMES_SCHEMA,
    PARTITION_COLUMN,
    Name,
)
from vecferry.functions.json_objects import to_json_text
from vecferry.functions.sql_text import quoted
from vecferry.groups import CollectionGroup
from vecferry.operators.conformity import with_rejection_reason
from vecferry.operators.field_mapping import convert_columns
from vecferry.operators.json_lines import parse_lines
from vecferry.runtime.frames import union_or_empty
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.runtime.threads import map_concurrently
from vecferry.sources.base import Source, Target


def copy_conforming(
    df: DataFrame, target: Target, group: CollectionGroup, quarantine_dir: str
) -> DataFrame:
    """Append the rows that conform to the definitions in ``group``, preserving their keys.

    Returns the quarantined rows with all their columns and a rejection ``reason``.
    """
    validated_df = with_rejection_reason(df, group)
    quarantine_df = _set_aside(validated_df, quarantine_dir)
    target.append(group, validated_df.where("reason IS NULL"))
    return quarantine_df


def copy_with_schema_mapping(
    source: Source,
    target: Target,
    names: Sequence[Name],
    quarantine_dir: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append to existing collections whose field names or types differ from the source.

    Fields are matched by ``renames`` (old to new) or by name, with a case-insensitive fallback,
    and cast to the target types. Rows that would lose a value are rejected as ``lost_value``;
    the rest are validated against the target definition. Returns each quarantined ``row`` as
    JSON, with its database name, collection name and rejection ``reason``.
    """
    plans = [
        (
            target_group,
            _adapt_to_schema(
                source.read(source.group(target_group.names)),
                target_group,
                renames or {},
            ),
        )
        for source_group in source.groups(names)
        for target_group in target.groups(source_group.names)
    ]
    row_json = to_json_text(F.col("_original")).alias("row")
    result_dfs = [
        validated_df.select(*NAME_COLUMNS, "reason", row_json)
        for _, validated_df in plans
    ]
    schema = f"{NAMES_SCHEMA}, reason string, row string"
    quarantine_df = _set_aside(
        union_or_empty(source.spark, result_dfs, schema), quarantine_dir
    )

    def append_valid_rows(plan: tuple[CollectionGroup, DataFrame]) -> None:
        target_group, validated_df = plan
        auto_id_names = {
            collection.name for collection in target_group if collection.auto_id
        }
        target.append(
            target_group, validated_df.where("reason IS NULL"), new_keys=auto_id_names
        )

    map_concurrently(source.spark, append_valid_rows, plans)
    return quarantine_df


@scratch_scope()
def import_lines(
    lines: DataFrame,
    target: Target,
    group: CollectionGroup,
    fields: Sequence[str],
    quarantine_dir: str,
) -> DataFrame:
    """Import JSON lines from the ``payload`` column into the collection named in each row.

    The key and ``fields`` are parsed from the payload, and its other members become dynamic
    fields. Remaining collection columns use the input column of the same name, or null if absent.
    Returns the quarantined lines with their rejection ``reason``.
    """
    parsed_df = parse_lines(lines.withColumn("_line", F.struct("*")), group, fields)
    missing_columns = {
        column: F.lit(DEFAULT_PARTITION if column == PARTITION_COLUMN else None).cast(
            data_type
        )
        for column, data_type in group.row_columns.items()
        if column not in parsed_df.columns
    }
    # Materialize so that each line is parsed once. Only rejected lines need their raw text.
    validated_df = materialize(
        parsed_df.withColumns(missing_columns).selectExpr(
            *map(quoted, group.row_columns),
            "reason",
            "IF(reason IS NULL, NULL, _line) AS _line",
        )
    )
    quarantine_df = _set_aside(validated_df.select("_line.*", "reason"), quarantine_dir)
    target.append(group, validated_df.where("reason IS NULL"))
    return quarantine_df


def count_quarantine_reasons(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows by collection and rejection reason."""
    return quarantine_df.groupBy(*NAME_COLUMNS, "reason").agg(
        F.count("*").alias("n_rows")
    )


def _adapt_to_schema(
    df: DataFrame, target_group: CollectionGroup, renames: Mapping[str, str]
) -> DataFrame:
    validated_df = with_rejection_reason(
        convert_columns(df, target_group.columns, renames), target_group
    )
    return validated_df.withColumn(
        "reason", F.expr("IF(_loses_value, 'lost_value', reason)")
    )


def _set_aside(validated_df: DataFrame, quarantine_dir: str) -> DataFrame:
    # Rejected rows are few and spread across partitions. Rebalance to avoid one tiny file per task.
    validated_df.where("reason IS NOT NULL").hint("rebalance").write.parquet(
        quarantine_dir
    )
    return validated_df.sparkSession.read.schema(validated_df.schema).parquet(
        quarantine_dir
    )
