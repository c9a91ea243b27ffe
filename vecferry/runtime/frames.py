"""DataFrame helpers. Only metadata is transferred between Python and Spark."""

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vecferry.errors import StoreError

# Maximum number of databases or collections per run. This limit makes it safe to hold
# definitions in memory and to broadcast tables that have one row per collection.
MAX_METADATA_ROWS = 100_000


def collect_metadata(df: DataFrame, entity_type: str) -> list[Row]:
    """Collect a metadata table. Raise ``StoreError`` instead of truncating at the row limit."""
    rows = df.take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise StoreError(
            f"found more than {MAX_METADATA_ROWS} {entity_type}, too many for one run"
        )
    return rows


def count_by_name(name_col: Column) -> Column:
    """Build an aggregate that counts rows per name, since observations do not support grouping.

    Uses a frequent-items sketch, which is exact until its hash map is full. Its capacity is
    twice the number of names that ``parse_observed_counts`` accepts.
    """
    sketch_limits = F.lit(MAX_METADATA_ROWS + 1), F.lit(2 * MAX_METADATA_ROWS)
    return F.struct(
        F.call_function("approx_top_k", name_col, *sketch_limits), F.count("*")
    )


def parse_observed_counts(metric: Row, entity_type: str) -> Counter[str]:
    """Parse a ``count_by_name`` metric into exact counts, raising if it has too many names."""
    items, n_rows = metric
    counts = Counter(dict(map(tuple, items)))
    if len(counts) > MAX_METADATA_ROWS or counts.total() != n_rows:
        raise StoreError(
            f"found more than {MAX_METADATA_ROWS} {entity_type}, too many for one run"
        )
    return counts


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any] | tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts or tuples, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    rows = [
        r if isinstance(r, Mapping) else dict(zip(struct.names, r)) for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(1)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    tables = list(tables)
    if len(tables) <= 1:
        return tables[0]
    # Build a balanced tree, because Spark reanalyzes the entire subplan for each union.
    mid = len(tables) // 2
    return union_all(tables[:mid]).unionByName(
        union_all(tables[mid:]), allowMissingColumns=True
    )


def union_or_empty(
    spark: SparkSession, tables: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Like ``union_all``, but return an empty DataFrame with ``schema`` if there are no inputs."""
    return union_all(list(tables) or [empty_table(spark, schema)])


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for vectors, which do not benefit."""
    vector_cols = (
        column for column, data_type in df.dtypes if data_type == "array<float>"
    )
    return {
        f"parquet.enable.dictionary#{column}.list.element": "false"
        for column in vector_cols
    }
