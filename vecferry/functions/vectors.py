"""Expressions over vectors: dense ones are ``array<float>``, sparse ones ``map<int,float>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vecferry.functions.sql_text import quoted


def has_invalid_element(vector_column: str) -> Column:
    """Return whether the vector contains null, NaN or infinity. False for a null vector."""
    vector = quoted(vector_column)
    return F.expr(f"""{vector} IS NOT NULL AND (
            array_contains({vector}, float('nan'))
            OR array_contains({vector}, float('inf'))
            OR array_contains({vector}, float('-inf'))
        ) IS NOT FALSE""")


def is_valid_vector(vector_column: str) -> Column:
    """Return whether the vector is non-empty with only finite elements, as distance metrics require."""
    return F.expr(
        f"(array_size({quoted(vector_column)}) > 0) IS TRUE"
    ) & ~has_invalid_element(vector_column)


def abs_sum(vector_column: str) -> Column:
    """Sum the absolute values of the finite elements, for use as a human-readable checksum."""
    return F.expr(
        f"aggregate({quoted(vector_column)}, 0D,"
        " (total, x) -> IF(abs(x) < float('inf'), total + abs(x), total))"
    )


def abs_differences(left: str, right: str) -> Column:
    """Return the element-wise absolute difference of two vectors, in double precision."""
    return F.expr(
        f"zip_with({quoted(left)}, {quoted(right)}, (a, b) -> abs(double(a) - b))"
    )


def norm(vector_column: str) -> Column:
    """Return the Euclidean (L2) norm, in double precision."""
    return F.expr(
        f"sqrt(aggregate({quoted(vector_column)}, 0D, (total, x) -> total + double(x) * x))"
    )


def hashed_word_counts(column: str) -> str:
    """Return SQL for a sparse term-frequency vector of space-delimited words, indexed by CRC32 mod 2**31."""
    words = f"array_remove(split({quoted(column)}, ' '), '')"
    indices = f"transform({words}, word -> int(crc32(word) % {2**31}))"
    entry = "struct(place, float(size(places) - size(array_remove(places, place))))"
    counts = f"map_from_entries(transform(array_distinct(places), place -> {entry}))"
    return f"transform(array({indices}), places -> {counts})[0]"
