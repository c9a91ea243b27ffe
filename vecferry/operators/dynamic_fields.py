"""Move values between declared fields and the JSON object of undeclared (dynamic) fields.

Only top-level members are considered. Text that is not a single valid JSON object has no members.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import DYNAMIC_COLUMN, NAME_COLUMNS
from vecferry.functions import json_objects as js
from vecferry.functions.sql_text import any_of, literal, quoted
from vecferry.operators.summaries import row_counts


def explode_fields(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per dynamic field, with ``keep_columns`` and its name, type and value."""
    member = F.col("_member")
    return _explode_members(df, keep_columns).select(
        *keep_columns,
        member["name"].alias("member_name"),
        member["json_type"].alias("json_type"),
        js.typed_value(member, "string").alias("text_value"),
        js.typed_value(member, "double").alias("number_value"),
        js.typed_value(member, "boolean").alias("bool_value"),
        js.json_text(member).alias("json_text"),
    )


def profile_fields(df: DataFrame) -> DataFrame:
    """Compute the row count and maximum string size per collection, dynamic field and type.

    ``df`` is read from a store, so the size of the broadcast row counts is bounded by its catalog.
    """
    totals = row_counts(df).withColumnRenamed("n_rows", "n_all")
    return (
        _explode_members(df, NAME_COLUMNS)
        .selectExpr(
            *NAME_COLUMNS,
            "_member.name AS member_name",
            "_member.json_type",
            "_member.value",
        )
        .groupBy(*NAME_COLUMNS, "member_name", "json_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                "bigint(max(IF(json_type = 'string', octet_length(value), NULL))) AS max_bytes"
            ),
        )
        .join(F.broadcast(totals), NAME_COLUMNS)
        .withColumn("share", F.expr("n_rows / n_all"))
        .select(
            *NAME_COLUMNS, "member_name", "json_type", "n_rows", "share", "max_bytes"
        )
    )


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge ``columns`` into the dynamic JSON object, which is never null in the result.

    Non-null values overwrite members of the same name; nulls are skipped. Existing text that is
    not a JSON object is treated as empty, so save it with ``find_malformed_rows`` first.
    """
    new_pairs = (
        F.when(
            F.isnotnull(quoted(c)),
            js.format_pair(F.lit(c), js.to_json_text(F.col(quoted(c)))),
        )
        for c in columns
    )
    existing_pairs = F.coalesce(
        js.format_pairs(_members_not_in_columns(columns)), F.array()
    )
    return (
        df.withColumn("_members", js.members(DYNAMIC_COLUMN))
        .withColumn(
            DYNAMIC_COLUMN,
            js.format_object(F.concat(existing_pairs, F.array(*new_pairs))),
        )
        .drop("_members", *columns)
    )


def find_malformed_rows(df: DataFrame) -> DataFrame:
    """Return rows whose dynamic column is non-null but is not a single JSON object."""
    return df.where(F.isnotnull(DYNAMIC_COLUMN) & ~js.is_object(DYNAMIC_COLUMN))


def promote_fields(df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Promote the dynamic fields in ``field_types`` (name to type) to typed columns.

    A member that does not match its column's type stays dynamic, so no value is lost or coerced.
    """
    if conflicts := sorted(
        {c.lower() for c in df.columns} & {name.lower() for name in field_types}
    ):
        raise ValueError(f"the rows already have the column {', '.join(conflicts)}")
    members = {name: js.get_member("_members", name) for name in field_types}
    typed_values = {
        name: js.typed_value(F.col(quoted(name)), t) for name, t in field_types.items()
    }
    any_promoted = F.expr(any_of(f"{quoted(name)} IS NOT NULL" for name in field_types))
    remaining_json = js.format_object(
        js.format_pairs(_members_not_in_columns(list(field_types)))
    )
    return (
        df.withColumn("_members", js.members(DYNAMIC_COLUMN))
        .withColumns(members)
        .withColumns(typed_values)
        .withColumn(
            DYNAMIC_COLUMN,
            F.when(any_promoted, remaining_json).otherwise(F.col(DYNAMIC_COLUMN)),
        )
        .drop("_members")
    )


def _explode_members(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    exploded = F.explode(js.members(DYNAMIC_COLUMN)).alias("_member")
    return df.where(F.isnotnull(DYNAMIC_COLUMN)).select(*keep_columns, exploded)


def _members_not_in_columns(columns: Sequence[str]) -> Column:
    has_column_value = any_of(
        f"m.name = {literal(c)} AND {quoted(c)} IS NOT NULL" for c in columns
    )
    return F.expr(f"filter(_members, m -> NOT {has_column_value})")
