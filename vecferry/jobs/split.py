"""Split the largest tenants of a shared collection into dedicated collections during the copy."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, NAMES_SCHEMA, Collection, Name
from vecferry.groups import CollectionGroup
from vecferry.jobs.definitions import create_new_collections
from vecferry.operators.layout import partition_key_text
from vecferry.operators.summaries import frequent_values
from vecferry.runtime.frames import collect_metadata, create_local_dataframe
from vecferry.sources.base import Source, Target

ROUTES_SCHEMA = f"{NAMES_SCHEMA}, key_value string, moved_to string"


def copy_splitting_hot_values(
    source: Source, target: Target, group: CollectionGroup, share: float = 0.05
) -> DataFrame:
    """Copy the group into new collections, isolating hot partition key values.

    A value that accounts for at least ``share`` of a collection's rows would cause bucket skew. Its
    rows go to a collection ``<name>_<n>`` with the same fields and indexes, where ``n`` is its
    rank by row count. All other rows, and the aliases, stay under the original name.

    Returns a routing table for applications, mapping each ``key_value`` to ``moved_to``.
    """
    df = source.read(group).withColumn("_key_value", partition_key_text(group))
    # Spark selects the hot values. Each becomes a collection, so the plan size limit applies.
    hot_values = collect_metadata(
        frequent_values(df, "_key_value", share), "collections to create"
    )
    originals_by_name = {c.name: c for c in group}
    ranks = Counter()
    routes, split_definitions = [], []
    for db_name, collection_name, value, _ in sorted(
        hot_values, key=lambda r: (-r.n_rows, r._key_value)
    ):
        name = Name(db_name, collection_name)
        ranks[name] += 1
        split_definitions.append(
            _build_split_definition(originals_by_name[name], ranks[name])
        )
        routes.append((*name, value, split_definitions[-1].collection_name))

    target_group = replace(group, collections=(*group, *split_definitions))
    create_new_collections(target, target_group, source)
    # At most 1 / share routes per collection, which bounds the broadcast size.
    routes_df = create_local_dataframe(source.spark, routes, ROUTES_SCHEMA)
    lookup_df = F.broadcast(routes_df.toDF(*NAME_COLUMNS, "_key_value", "_moved_to"))
    routed_df = df.join(lookup_df, [*NAME_COLUMNS, "_key_value"], "left").withColumn(
        "collection_name", F.coalesce("_moved_to", "collection_name")
    )
    target.append(
        target_group, routed_df, new_keys={c.name for c in target_group if c.auto_id}
    )
    return routes_df


def _build_split_definition(original: Collection, rank: int) -> Collection:
    name = f"{original.collection_name}_{rank}"
    definition = replace(original, collection_name=name, alias_names=())
    return definition.with_partition_key(original.partition_key, 1)
