"""Partitioned Parquet layout for collection rows, with functions to read and write it.

::

    _write=<id>/_collection=<db>.<name>/_partition=<name or bucket>/part-*.parquet

A single partitioned write handles any number of collections with the same schema. Each write uses
its own folder, so writes can run concurrently.
"""

import hashlib
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import (
    DEFAULT_PARTITION,
    PARTITION_COLUMN,
    SOURCE_KEY_COLUMN,
    Name,
)
from vecferry.functions.sql_text import (
    in_collections,
    case_by_collection,
    literal,
    quoted,
)
from vecferry.groups import CollectionGroup
from vecferry.operators.keys import MAX_KEY, KEY_HEADROOM_THRESHOLD, with_unused_keys
from vecferry.operators.layout import storage_partition
from vecferry.runtime.frames import (
    count_by_name,
    parse_observed_counts,
    parquet_options,
)
from vecferry.runtime.scratch import scratch_scope

LABEL_COLUMN = "_collection"
STORED_IN = "_partition"
FILE_COLUMN = "_file"

# A row address uniquely identifies a row by its write ID and its row ID within that write.
ROW_ADDRESS_COLUMNS = ["_write", "_row"]
ROW_ADDRESS_SCHEMA = "_write string, _row bigint"

LOCATION = [SOURCE_KEY_COLUMN, *ROW_ADDRESS_COLUMNS, STORED_IN, FILE_COLUMN]


class WriteStats(NamedTuple):
    """Statistics for one write to one collection. ``key_bound`` is an upper bound on its keys."""

    write_id: str
    n_rows: int
    key_bound: int = 0
    partition_names: Sequence[str] = ()
    has_new_keys: bool = False
    lacks_source_keys: bool = False


WriteStatsByCollection = dict[Name, WriteStats]


def label(name: Name) -> str:
    """Return ``db.name``, or a hash if either part is too long or unsafe for a folder name."""
    if all(re.fullmatch(r"(?a)\w{1,100}", part) for part in name):
        return str(name)
    return f"sha256-{hashlib.sha256(json.dumps(name).encode()).hexdigest()}"


def label_column(group: CollectionGroup) -> Column:
    hashed_labels = {
        name: literal(label(name)) for name in group.names if label(name) != str(name)
    }
    return F.expr(
        case_by_collection(hashed_labels, "concat(db_name, '.', collection_name)")
    )


def get_write_path(name: Name, write_id: str) -> str:
    return f"_write={write_id}/{LABEL_COLUMN}={label(name)}"


@scratch_scope()
def write_rows(
    root: str,
    group: CollectionGroup,
    rows: DataFrame,
    *,
    key_bounds: Mapping[Name, int],
    read_stored: Callable[[CollectionGroup], DataFrame],
    batch_size: int | None,
    clustered: bool,
) -> WriteStatsByCollection:
    """Write and count the rows of all collections in the group in a single job.

    Collections in ``key_bounds`` get new keys, with the originals kept in ``SOURCE_KEY_COLUMN``.
    Keys, row addresses and counts are computed in the final stage, where a retried task replaces
    only its own output, so executor loss cannot cause duplicate keys or incorrect counts. The
    per-row cost is independent of the number of collections.
    """
    write_id = _new_write_id()
    rows = group.with_generated_values(rows)
    rows = rows.withColumns(
        {LABEL_COLUMN: label_column(group), STORED_IN: storage_partition(group)}
    )
    if not clustered:
        # Shuffle so that tasks do not each write a small file to every folder. Unlike a plain
        # repartition, a rebalance splits a skewed partition across as many tasks as needed.
        rows = rows.hint("rebalance", LABEL_COLUMN, STORED_IN)
    if rekey_bounds := {
        name: key_bounds[name] for name in group.names if name in key_bounds
    }:
        source_key = case_by_collection(
            dict.fromkeys(rekey_bounds, quoted(group.key)), SOURCE_KEY_COLUMN
        )
        rows = rows.withColumn(SOURCE_KEY_COLUMN, F.expr(source_key))
        rows = with_unused_keys(rows, group, rekey_bounds, read_stored)
    rows = rows.withColumn("_row", F.monotonically_increasing_id())

    observation = Observation()
    writer = rows.observe(observation, *_write_metric_columns(group)).write.partitionBy(
        LABEL_COLUMN, STORED_IN
    )
    writer = writer.options(**parquet_options(rows))
    if batch_size:
        writer = writer.option("maxRecordsPerFile", batch_size)
    writer.parquet(f"{root}/_write={write_id}")
    return _build_write_stats(write_id, group, observation.get)


def write_addresses(
    root: str, group: CollectionGroup, rows: DataFrame
) -> WriteStatsByCollection:
    """Write the row addresses to a new folder under ``root`` and count them per collection."""
    write_id = _new_write_id()
    observation = Observation()
    (
        rows.select(label_column(group).alias(LABEL_COLUMN), *ROW_ADDRESS_COLUMNS)
        .hint("rebalance", *ROW_ADDRESS_COLUMNS)
        .observe(observation, count_by_name(F.col(LABEL_COLUMN)).alias("counts"))
        .write.parquet(f"{root}/{write_id}")
    )
    counts = parse_observed_counts(observation.get["counts"], "collections")
    return {name: WriteStats(write_id, counts[label(name)]) for name in group.names}


def read_row_addresses(
    spark: SparkSession, folders: list[str], names: list[Name]
) -> DataFrame:
    """Read the row addresses of the named collections from ``folders``."""
    addresses_df = spark.read.schema(
        f"{LABEL_COLUMN} string, {ROW_ADDRESS_SCHEMA}"
    ).parquet(*folders)
    labels = ", ".join(literal(label(name)) for name in names)
    return addresses_df.where(f"{LABEL_COLUMN} IN ({labels})").select(
        ROW_ADDRESS_COLUMNS
    )


def schema_with_location(group: CollectionGroup) -> str:
    """Return the group's DDL schema with the ``LOCATION`` columns appended."""
    return f"{_stored_schema(group)}, {FILE_COLUMN} string"


def read_rows(
    spark: SparkSession, root: str, group: CollectionGroup, folders: list[str]
) -> DataFrame:
    """Read rows from one or more write folders, with the columns of ``schema_with_location``."""
    reader = spark.read.schema(
        f"{_stored_schema(group)}, {LABEL_COLUMN} string"
    ).option("basePath", root)
    rows = reader.parquet(*(f"{root}/{folder}" for folder in folders))
    columns = [
        *map(quoted, group.row_columns),
        SOURCE_KEY_COLUMN,
        *ROW_ADDRESS_COLUMNS,
        STORED_IN,
    ]
    return rows.selectExpr(*columns, f"_metadata.file_path AS {FILE_COLUMN}")


def _stored_schema(group: CollectionGroup) -> str:
    source_key_ddl = f"{SOURCE_KEY_COLUMN} {group.columns[group.key]}"
    return f"{group.schema}, {source_key_ddl}, {ROW_ADDRESS_SCHEMA}, {STORED_IN} string"


def _new_write_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def _write_metric_columns(group: CollectionGroup) -> list[Column]:
    """Build the write metrics, ignoring partition names where a partition key overrides them."""
    key = quoted(group.key)
    numeric_key = key if group.columns[group.key] == "bigint" else "0L"
    partition_name = f"IF({in_collections(c.name for c in group if c.partition_key)}, NULL, {PARTITION_COLUMN})"
    partition_label = f"concat({LABEL_COLUMN}, '/', coalesce({partition_name}, {literal(DEFAULT_PARTITION)}))"
    conditions = {
        "crowded": f"{numeric_key} >= {KEY_HEADROOM_THRESHOLD}",
        "renumbered": f"string({SOURCE_KEY_COLUMN}) != string({key})",
        "unmapped": f"{SOURCE_KEY_COLUMN} IS NULL",
    }
    return [
        count_by_name(F.expr(partition_label)).alias("counts"),
        F.expr(
            f"max(IF({numeric_key} < {KEY_HEADROOM_THRESHOLD}, {numeric_key}, 0L)) AS key_bound"
        ),
        *(
            F.expr(f"collect_set(IF({c}, {LABEL_COLUMN}, NULL)) AS {n}")
            for n, c in conditions.items()
        ),
    ]


def _build_write_stats(
    write_id: str, group: CollectionGroup, metrics: Mapping
) -> WriteStatsByCollection:
    partition_counts = defaultdict(Counter)
    for partition_label, n_rows in parse_observed_counts(
        metrics["counts"], "partitions"
    ).items():
        collection_label, partition_name = partition_label.split("/", 1)
        partition_counts[collection_label][partition_name] = n_rows
    low_headroom, rekeyed, unmapped = (
        set(metrics[n]) for n in ("crowded", "renumbered", "unmapped")
    )
    return {
        name: WriteStats(
            write_id,
            partition_counts[collection_label].total(),
            MAX_KEY if collection_label in low_headroom else metrics["key_bound"] or 0,
            sorted(partition_counts[collection_label]),
            collection_label in rekeyed,
            collection_label in unmapped,
        )
        for name, collection_label in zip(group.names, map(label, group.names))
    }
