"""Validate rows against their collection's schema, as a strict target would."""

from collections.abc import Iterator
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import DYNAMIC_COLUMN, NAME_COLUMNS
from vecferry.functions.json_objects import is_object
from vecferry.functions.sql_text import quoted
from vecferry.functions.vectors import has_invalid_element
from vecferry.groups import CollectionGroup, join_collection_values

# Rejection reasons for rows that violate a field constraint, highest priority first.
FIELD_VIOLATIONS = ("null_value", "wrong_dim", "bad_element", "too_long")

_LIMITS_SCHEMA = """
    _allows_dynamic boolean, _limits array<struct<is_nullable:boolean, dim:int, max_length:int>>
"""


class Rule(NamedTuple):
    field_name: str
    violation: str
    is_broken: Column


def count_violations(rows: DataFrame, group: CollectionGroup) -> DataFrame:
    """Count the rows that violate each rule, per collection and field, in a single scan."""
    violation_counts = (
        F.struct(
            F.lit(rule.field_name).alias("field_name"),
            F.lit(rule.violation).alias("violation"),
            F.count_if(rule.is_broken).alias("n_rows"),
        )
        for rule in (*_field_rules(group), *_dynamic_rules(group))
    )
    counts_type = "array<struct<field_name:string,violation:string,n_rows:bigint>>"
    return (
        _with_limits(rows, group)
        .groupBy(NAME_COLUMNS)
        .agg(F.array(*violation_counts).cast(counts_type).alias("tallies"))
        .select(*NAME_COLUMNS, F.inline("tallies"))
        .where("n_rows > 0")
    )


def with_rejection_reason(rows: DataFrame, group: CollectionGroup) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid rows. Dynamic fields are not validated."""
    reason = F.when(F.isnull("_limits"), "unknown_collection")
    for rule in sorted(
        _field_rules(group), key=lambda r: FIELD_VIOLATIONS.index(r.violation)
    ):
        reason = reason.when(rule.is_broken, rule.violation)
    return _with_limits(rows, group).select(
        *map(quoted, rows.columns), reason.alias("reason")
    )


def _with_limits(rows: DataFrame, group: CollectionGroup) -> DataFrame:
    """Join each row with its collection's field constraints, listed in column order."""
    constraints = {}
    for collection in group:
        field_defs = {
            field.field_name: asdict(field) for field in collection.field_defs
        }
        limits = [field_defs.get(column) for column in group.columns]
        constraints[collection.name] = collection.enable_dynamic, limits
    return join_collection_values(rows, constraints, _LIMITS_SCHEMA)


def _field_rules(group: CollectionGroup) -> Iterator[Rule]:
    """Yield the rules of all collections in the group. Columns without rules are not scanned."""
    for i, (column, data_type) in enumerate(group.columns.items()):
        value, limit = quoted(column), f"_limits[{i}]"
        field_defs = [
            field for c in group for field in c.field_defs if field.field_name == column
        ]
        has_dim = any(field.dim is not None for field in field_defs)

        if not all(field.is_nullable for field in field_defs):
            yield Rule(
                column,
                "null_value",
                F.expr(f"{value} IS NULL AND NOT {limit}.is_nullable"),
            )
        if data_type == "string" and any(
            field.max_length is not None for field in field_defs
        ):
            yield Rule(
                column,
                "too_long",
                F.expr(f"octet_length({value}) > {limit}.max_length"),
            )
        if data_type == "binary" and has_dim:
            yield Rule(
                column,
                "wrong_dim",
                F.expr(f"8L * octet_length({value}) != {limit}.dim"),
            )
        if data_type.startswith("array") and has_dim:
            yield Rule(
                column, "wrong_dim", F.expr(f"array_size({value}) != {limit}.dim")
            )
        if data_type == "array<float>":
            yield Rule(column, "bad_element", has_invalid_element(column))


def _dynamic_rules(group: CollectionGroup) -> Iterator[Rule]:
    if DYNAMIC_COLUMN in group.columns:
        is_set = F.isnotnull(DYNAMIC_COLUMN)
        is_allowed = F.col("_allows_dynamic")
        yield Rule(DYNAMIC_COLUMN, "not_dynamic", is_set & ~is_allowed)
        yield Rule(
            DYNAMIC_COLUMN, "bad_json", is_set & is_allowed & ~is_object(DYNAMIC_COLUMN)
        )
