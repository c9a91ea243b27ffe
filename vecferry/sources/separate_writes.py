"""Append helpers for stores that write one collection at a time, e.g. servers and catalog tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from vecferry.catalog import Collection, Name
from vecferry.groups import CollectionGroup
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.runtime.threads import map_concurrently
from vecferry.sources.folder_layout import LABEL_COLUMN, label, label_column


@scratch_scope()
def append_each(
    group: CollectionGroup,
    rows: DataFrame,
    append_one: Callable[[Collection, DataFrame], int],
) -> dict[Name, int]:
    """Call ``append_one`` with each collection and its rows, and return the resulting row counts.

    With multiple collections, the rows are first staged in scratch storage, partitioned by
    collection. This scans the input once, whereas filtering would scan it once per collection.
    """
    rows = group.own_rows(rows).withColumn(LABEL_COLUMN, label_column(group))
    if len(group) > 1:
        rows = materialize(rows, partition_by=[LABEL_COLUMN])

    def append_collection(collection: Collection) -> int:
        return append_one(
            collection, rows.where(F.col(LABEL_COLUMN) == label(collection.name))
        )

    return dict(
        zip(
            group.names,
            map_concurrently(rows.sparkSession, append_collection, group.collections),
        )
    )


def write_and_count(rows: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write the rows with ``save`` and return the row count without a second scan."""
    observation = Observation()
    save(rows.observe(observation, F.count("*").alias("n_rows")).write)
    return observation.get["n_rows"]
