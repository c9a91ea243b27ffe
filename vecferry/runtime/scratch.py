"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from vecferry.errors import MigrationError
from vecferry.runtime.files import TemporaryFolder
from vecferry.runtime.frames import parquet_options

_tables_in_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "tables", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the URI for a new scratch folder accessible to all executors."""
    return TemporaryFolder(spark, _shared_root(spark), prefix).uri


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back.

    The result is computed once and survives executor loss. It also improves join planning: Spark
    knows its actual size and broadcasts it only if it is small. Otherwise both sides are plain
    shuffles, whose skewed partitions adaptive query execution (AQE) can split. AQE cannot do
    this when an aggregation feeds directly into the join.
    """
    return _materialize_in_scope(df, partition_by, _tables_in_scope.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. Also works as a decorator.

    Tables materialized outside any scope are kept, because a lazy result may still need them.
    """
    folders: list[TemporaryFolder] = []
    reset_token = _tables_in_scope.set(folders)
    try:
        yield
    finally:
        _tables_in_scope.reset(reset_token)
        for folder in folders:
            folder.remove()


def stored_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_scope = _tables_in_scope.get()
        with scratch_scope():
            return _materialize_in_scope(compute(*args, **kwargs), (), caller_scope)

    return wrapper


def _materialize_in_scope(
    df: DataFrame, partition_by: Sequence[str], scope: list[TemporaryFolder] | None
) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _shared_root(spark), "table")
    if scope is not None:
        scope.append(folder)
    df.write.options(**parquet_options(df)).partitionBy(*partition_by).parquet(
        folder.uri
    )
    return spark.read.schema(df.schema).parquet(folder.uri)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise MigrationError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root().name


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="vecferry-", ignore_cleanup_errors=True)
