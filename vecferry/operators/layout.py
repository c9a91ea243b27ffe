"""Column expressions that assign rows to storage partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vecferry.catalog import BUCKET_PREFIX, DEFAULT_PARTITION, PARTITION_COLUMN
from vecferry.functions.sql_text import case_by_collection, literal, quoted
from vecferry.groups import CollectionGroup

# Names that are valid on any file system. Spark reserves __HIVE_DEFAULT_PARTITION__ for nulls.
_SAFE_NAME = r"^(?!__HIVE)\w{1,100}\z"


def storage_partition(group: CollectionGroup) -> Column:
    """Return the row's hash bucket if it has a partition key, otherwise its ``partition_folder``.

    Buckets are named ``_default_<number>`` and depend only on the key's string value and the
    bucket count, so they are stable across collections and runs. Rows without a partition name
    fall back to the default partition.
    """
    bucket_exprs = {
        c.name: f"concat({literal(BUCKET_PREFIX)}, {_bucket(c.partition_key, c.num_partitions)})"
        for c in group
        if c.partition_key in group.columns
    }
    named_partition = partition_folder(F.col(PARTITION_COLUMN))
    return F.coalesce(
        F.expr(case_by_collection(bucket_exprs)),
        named_partition,
        F.lit(DEFAULT_PARTITION),
    )


def partition_folder(partition_name: Column) -> Column:
    """Return a partition's directory name, hashing names that are too long or not path-safe."""
    hashed_name = F.concat(F.lit("sha256-"), F.sha2(partition_name, 256))
    return F.when(partition_name.rlike(_SAFE_NAME), partition_name).otherwise(
        hashed_name
    )


def bucket_number(partition: Column) -> Column:
    """Extract the bucket number from a partition name."""
    return F.substr(partition, F.lit(len(BUCKET_PREFIX) + 1)).cast("int")


def partition_key_text(group: CollectionGroup) -> Column:
    """Return the row's partition key value cast to a string."""
    cast_exprs = {
        c.name: f"string({quoted(c.partition_key)})" for c in group if c.partition_key
    }
    return F.expr(case_by_collection(cast_exprs, "string(NULL)"))


def _bucket(column: str, n_buckets: int) -> str:
    return f"pmod(xxhash64(string({quoted(column)})), {n_buckets})"
