"""Transform dynamic fields and ingest rows or raw JSON lines, quarantining invalid records."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import DYNAMIC_COLUMN, NAME_COLUMNS, Field
from vecferry.functions import json_objects as js
from vecferry.groups import CollectionGroup
from vecferry.jobs import intake, inventory, reshape
from vecferry.jobs.definitions import ensure_collections
from vecferry.operators import dynamic_fields
from vecferry.queries.rehearsal import (
    PASSAGE_KEY,
    PASSAGES,
    VECTOR,
    WRITTEN_AT,
    create_empty_target,
    reopen_store,
    source_snapshot,
)

# Dynamic fields present in most passages, mapped to their target column types.
COMMON_FIELDS = {
    "lang": "string",
    "page": "bigint",
    "score": "double",
    "reviewed": "boolean",
}


def unpack_dynamic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each passage into one row per dynamic field, with a typed value."""
    passages_df = source_snapshot(spark, data_dir).table(PASSAGES)
    return dynamic_fields.explode_fields(passages_df, [*NAME_COLUMNS, PASSAGE_KEY])


def profile_dynamic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's dynamic fields to help design target schemas."""
    return inventory.profile_dynamic_fields(source_snapshot(spark, data_dir))


def pack_dynamic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all passages with ``doc_ref`` and ``tags`` as dynamic fields, and read those back."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    passages_df = source.table(PASSAGES)
    source_group = source.group_in(PASSAGES)
    group = reshape.copy_packed(
        passages_df,
        target,
        PASSAGE_KEY,
        ["doc_ref", "tags"],
        f"{target.uri}/unreadable",
        source_group,
    )
    return (
        reopen_store(target)
        .read(group)
        .withColumn("members", js.members(DYNAMIC_COLUMN))
        .withColumns(
            {name: js.get_member("members", name) for name in ("doc_ref", "tags")}
        )
        .select(
            *group.row_key,
            DYNAMIC_COLUMN,
            js.member_names("members").alias("member_names"),
            js.typed_value(F.col("doc_ref"), "string").alias("packed_doc_ref"),
            F.expr("IF(tags.json_type = 'array', json_array_length(tags.value), NULL)")
            .cast("bigint")
            .alias("n_tags"),
        )
    )


def promote_dynamic_fields(
    spark: SparkSession, data_dir: str, fields: Mapping[str, str] = COMMON_FIELDS
) -> DataFrame:
    """Copy all passages, promote ``fields`` to typed columns and list remaining dynamic fields."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    passages_df = source.table(PASSAGES)
    source_group = source.group_in(PASSAGES)
    group = reshape.copy_promoted(
        passages_df, target, PASSAGE_KEY, fields, source_group
    )
    target_df = (
        reopen_store(target)
        .read(group)
        .withColumn("members", js.members(DYNAMIC_COLUMN))
    )
    return target_df.select(
        *group.row_key, *fields, js.member_names("members").alias("rest_names")
    )


def copy_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy passages that match their schema, quarantine the rest and report each row's outcome."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = source.group_in(PASSAGES)
    ensure_collections(target, group)
    passages_df = source.table(PASSAGES, group.schema)
    quarantine_df = intake.copy_conforming(
        passages_df, target, group, f"{target.uri}/quarantine"
    )
    combined_df = (
        reopen_store(target)
        .read(group)
        .unionByName(quarantine_df, allowMissingColumns=True)
    )
    return combined_df.selectExpr(
        *group.row_key, WRITTEN_AT, "coalesce(reason, 'copied') AS outcome"
    )


def import_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import staged JSON lines into passage collections and report each line's status."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = _with_line_id_field(source.group_in(PASSAGES))
    ensure_collections(target, group)
    lines_df = source.table("dump_lines").withColumn(WRITTEN_AT, F.localtimestamp())
    fields = ["tenant", "body", VECTOR]
    quarantine_df = intake.import_lines(
        lines_df, target, group, fields, f"{target.uri}/quarantine"
    )

    target_df = (
        reopen_store(target)
        .read(group)
        .withColumn("members", js.members(DYNAMIC_COLUMN))
    )
    accepted_df = target_df.select(
        "line_id",
        F.lit("ok").alias("status"),
        PASSAGE_KEY,
        *fields,
        js.member_names("members").alias("extra_names"),
    )
    rejected_df = quarantine_df.selectExpr("line_id", "reason AS status")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def _with_line_id_field(group: CollectionGroup) -> CollectionGroup:
    """Return the group with dynamic fields enabled and a ``line_id`` field for row lineage."""
    columns = {**group.columns, "line_id": "bigint"}
    line_id_field = Field("line_id", "bigint")
    members = (
        replace(
            c,
            field_defs=(*c.field_defs, line_id_field),
            columns=columns,
            enable_dynamic=True,
        )
        for c in group
    )
    return CollectionGroup(group.key, columns, tuple(members))
