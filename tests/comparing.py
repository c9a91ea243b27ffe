"""Helpers for comparing Spark results with expected rows, ignoring order but counting duplicates."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert multiset equality, with a float tolerance because summation order affects rounding."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(found, wanted), f"\nfound  {found}\nwanted {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    if expected:
        assert df.columns == list(expected[0])
    assert_same_rows(records(df), expected)


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return f"[{','.join(map(_sort_key, value))}]"
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_equal(found[k], wanted[k]) for k in found
        )
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11)
    return type(found) is type(wanted) and found == wanted
