"""Safely escaped SQL fragments for expressions generated from collection definitions.

These expressions can have hundreds of terms. A SQL string is sent to Spark in a single call,
whereas the Column API would need several calls per term.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from vecferry.catalog import Name


def quoted(name: str) -> str:
    """Quote a column name so that dots and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | bool | None) -> str:
    """Format a SQL literal, escaping quotes, backslashes and ``$`` (used in variable substitution)."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return str(value).upper()


def type_name(data_type: DataType) -> str:
    """Format a data type as a DDL string that Spark can parse."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_name(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_name(data_type.keyType)},{type_name(data_type.valueType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{_quote_field_name(f.name)}:{type_name(f.dataType)}" for f in data_type
        )
        return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def _quote_field_name(name: str) -> str:
    return name if name.isascii() and name.isidentifier() else quoted(name)


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def any_of(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "FALSE") + ")"


def in_collections(names: Iterable[Name]) -> str:
    """Build a predicate that matches rows belonging to any of the given collections.

    Uses at most three set lookups for any number of collections. The first two push down to file scans.
    """
    pairs = sorted(
        {
            (literal(db_name), literal(collection_name))
            for db_name, collection_name in names
        }
    )
    if not pairs:
        return "FALSE"
    db_names, collection_names = (sorted(set(values)) for values in zip(*pairs))
    allowed_values = {"db_name": db_names, "collection_name": collection_names}
    if len(pairs) < len(db_names) * len(collection_names):
        allowed_values["(db_name, collection_name)"] = [
            f"({', '.join(pair)})" for pair in pairs
        ]
    predicates = (
        f"{expr} IN ({', '.join(values)})" for expr, values in allowed_values.items()
    )
    return f"({' AND '.join(predicates)})"


def case_by_collection(expressions: Mapping[Name, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression that selects the expression for each row's collection.

    Each distinct expression adds a branch. For many distinct values, use ``groups.join_collection_values``.
    """
    names_by_expr = defaultdict(list)
    for name, expr in expressions.items():
        if expr != otherwise:
            names_by_expr[expr].append(name)
    if not names_by_expr:
        return otherwise
    branches = " ".join(
        f"WHEN {in_collections(names)} THEN {expr}"
        for expr, names in names_by_expr.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"
