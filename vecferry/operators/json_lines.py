"""Parse raw JSON lines into rows for their target collections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import DYNAMIC_COLUMN
from vecferry.functions import json_objects as js
from vecferry.functions.sql_text import (
    in_collections,
    case_by_collection,
    literal,
    quoted,
)
from vecferry.groups import CollectionGroup


def parse_lines(
    lines: DataFrame,
    group: CollectionGroup,
    fields: Sequence[str],
    payload_column: str = "payload",
) -> DataFrame:
    """Parse the key and ``fields`` into typed columns, and add the dynamic column and ``reason``.

    All other JSON members become dynamic fields. ``reason`` is null for valid lines. Otherwise it
    is the first failed check: ``unknown_collection``, ``bad_json``, ``bad_id``, then, in ``fields``
    order, ``bad_vector`` (not a numeric array of the declared dimension) or ``bad_text`` /
    ``bad_value`` (a non-null value of the wrong type).
    """
    fields = [group.key, *(name for name in fields if name != group.key)]
    member_columns = {name: f"_member_{i}" for i, name in enumerate(fields)}
    typed_values = {
        name: js.typed_value(F.col(member_columns[name]), group.columns[name])
        for name in fields
    }

    reason = F.when(~F.expr(in_collections(group.names)), "unknown_collection")
    reason = reason.when(F.isnull("_members"), "bad_json")
    for name in fields:
        reason = reason.when(*_rejection_rule(group, name, member_columns[name]))

    dynamic_members = F.filter("_members", lambda member: ~member["name"].isin(fields))
    dynamic_json = F.nullif(
        js.format_object(js.format_pairs(dynamic_members)), F.lit("{}")
    )
    return (
        lines.withColumn("_members", js.members(payload_column))
        .withColumns(
            {member_columns[name]: js.get_member("_members", name) for name in fields}
        )
        .withColumns(typed_values)
        .withColumns({DYNAMIC_COLUMN: dynamic_json, "reason": reason})
        .drop("_members", *member_columns.values())
    )


def _rejection_rule(
    group: CollectionGroup, name: str, member_column: str
) -> tuple[Column, str]:
    value = quoted(name)
    data_type = group.columns[name]
    if name == group.key:
        return F.isnull(value), "bad_id"
    if data_type.startswith("array"):
        dims = {
            c.name: literal(f.dim)
            for c in group
            for f in c.field_defs
            if f.field_name == name
        }
        is_invalid_vector = (
            f"{value} IS NULL OR array_size({value}) != {case_by_collection(dims)}"
        )
        return F.expr(is_invalid_vector), "bad_vector"
    is_type_mismatch = F.expr(
        f"{value} IS NULL AND {member_column}.json_type != 'null'"
    )
    return is_type_mismatch, "bad_text" if data_type == "string" else "bad_value"
