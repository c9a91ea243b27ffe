"""Row digests that let comparisons shuffle 16 bytes per row instead of full vectors.

Equality follows ``GROUP BY`` semantics: null equals null, NaN equals NaN and -0.0 equals 0.0.
Order matters for arrays but not for maps. Null and empty are distinct at every nesting level.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    VariantType,
)

from vecferry.functions.sql_text import quoted


def digest(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a 128-bit digest of the given columns of ``df``, as a struct of two longs.

    The hash is not cryptographic: it detects accidental changes but not deliberate collisions.
    """
    inputs = [
        expr
        for name in columns
        for expr in _hash_input_exprs(quoted(name), df.schema[name].dataType)
    ]
    high, low = (f"xxhash64({', '.join([seed, *inputs])})" for seed in ("1", "2"))
    return F.expr(f"named_struct('high', {high}, 'low', {low})")


def column_hash(df: DataFrame, column: str) -> Column:
    """Return a 64-bit hash of one column, which is sufficient for pairwise comparison."""
    return F.expr(
        f"xxhash64({', '.join(_hash_input_exprs(quoted(column), df.schema[column].dataType))})"
    )


def sum_hashes(hash_col: Column) -> Column:
    """Aggregate 64-bit hashes into an exact sum that is order-independent but sensitive to duplicates."""
    return F.sum(hash_col.cast("decimal(28,0)"))


def _hash_input_exprs(expr: str, data_type: DataType, depth: int = 0) -> list[str]:
    """Return hashable SQL expressions that together encode the value of ``expr`` unambiguously.

    ``xxhash64`` skips nulls, ignores array boundaries, and does not support maps or variants.
    Null flags, lengths, sorted entries and JSON serialization work around these limitations.
    """
    item = f"item{depth}"
    if isinstance(data_type, StructType):
        exprs_by_field = (
            _hash_input_exprs(f"{expr}.{quoted(f.name)}", f.dataType, depth)
            for f in data_type
        )
        inputs = [
            field_expr for field_exprs in exprs_by_field for field_expr in field_exprs
        ]
    elif isinstance(data_type, MapType):
        entry_exprs = _hash_input_exprs(f"{item}.key", data_type.keyType, depth + 1)
        entry_exprs += _hash_input_exprs(
            f"{item}.value", data_type.valueType, depth + 1
        )
        entries = f"transform(map_entries({expr}), {item} -> struct({', '.join(entry_exprs)}))"
        inputs = [f"array_size(map_keys({expr}))", f"sort_array({entries})"]
    elif isinstance(data_type, ArrayType) and _is_float(data_type.elementType):
        # array_contains returns false only if the vector has no nulls, so nearly all
        # vectors skip the slower per-element null check.
        may_have_nulls = f"array_contains({expr}, float('nan')) IS NOT FALSE"
        null_mask = (
            f"IF({may_have_nulls}, transform({expr}, {item} -> {item} IS NULL), NULL)"
        )
        inputs = [f"array_size({expr})", may_have_nulls, null_mask, expr]
    elif isinstance(data_type, ArrayType):
        element_sql = ", ".join(
            _hash_input_exprs(item, data_type.elementType, depth + 1)
        )
        inputs = [
            f"array_size({expr})",
            f"transform({expr}, {item} -> struct({element_sql}))",
        ]
    elif isinstance(data_type, VariantType):
        inputs = [f"to_json({expr})"]
    else:
        inputs = [expr]
    return [f"{expr} IS NULL", *inputs]


def _is_float(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))
