"""Skew tests: one key holds half of the rows, and broadcast joins are off to mimic full scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.samples import GROUP
from vecferry.jobs.reshape import copy_with_dense_keys, copy_to_new_collections
from vecferry.operators import edits, fidelity, keys, reconcile
from vecferry.operators.sieve import bloom_filter_rows, bloom_anti_join
from vecferry.runtime.scratch import materialize

N_ROWS = 8000


@pytest.fixture(autouse=True)
def scaled_down_limits(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


def make_skewed_df(spark, version, copies=False):
    """Build a DataFrame where every other row has key 0. ``copies`` makes those rows identical."""
    key_expr = "IF(id % 2 = 0, 0, id)"
    seed_expr = key_expr if copies else "id"
    df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "'a' AS db_name",
        "'x' AS collection_name",
        "'_default' AS partition_name",
        f"{key_expr} AS id",
        f"sha2(string({seed_expr}), 256) AS text",
        f"array(float({seed_expr}), {version}F) AS vec",
        "TIMESTAMP_NTZ '2025-01-01' AS at",
        "string(NULL) AS extra",
    )
    return materialize(df)


def with_row_locations(df):
    return materialize(df.selectExpr("*", "uuid() AS _write", "0L AS _row"))


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


JOIN_OPERATIONS = {
    "upserted_rows": lambda s, t: edits.upsert(
        s, with_row_locations(t), GROUP, "at"
    ).inserts,
    "replaced_rows": lambda s, t: edits.upsert(
        s, with_row_locations(t), GROUP, "at"
    ).deletes,
    "missing_rows": lambda s, t: edits.insert_missing_keys(
        s, t.limit(0), GROUP
    ).inserts,
}


@pytest.mark.parametrize("operator", JOIN_OPERATIONS)
def test_joins_split_skewed_partitions(spark, capsys, operator):
    result_df = JOIN_OPERATIONS[operator](
        make_skewed_df(spark, 1), make_skewed_df(spark, 2)
    )
    assert "skew=true" in get_final_plan(result_df, capsys)


def test_unmatched_hot_key_is_filtered_before_join(spark, capsys):
    drift_df = fidelity.vector_drift(
        make_skewed_df(spark, 1), make_skewed_df(spark, 2), GROUP, "vec"
    )
    plan = get_final_plan(drift_df, capsys)
    assert "SortMergeJoin" in plan and "_sieve_word" in plan and "skew=true" not in plan


def test_duplicates_are_partially_aggregated_before_final_shuffle(spark, capsys):
    input_dfs = make_skewed_df(spark, 1, copies=True), make_skewed_df(
        spark, 2, copies=True
    )
    plan = get_final_plan(reconcile.differing_rows(*input_dfs, GROUP), capsys)
    assert plan.index("Exchange") < plan.index("partial_first") < plan.index("Join")


def test_dense_keys_distribute_duplicate_rows_across_partitions(spark, capsys):
    rekeyed_df = keys.with_dense_keys(
        make_skewed_df(spark, 1, copies=True), "id", ["at", "id"]
    )
    assert "SinglePartition" not in get_final_plan(rekeyed_df, capsys)
    partition_counts_df = rekeyed_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < N_ROWS / 3


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    counts_df = bloom_filter_rows(df, keys_df).groupBy(F.col("id") % 10 == 0).count()
    assert Counter(dict(counts_df.collect())) - Counter({False: 20}) == {True: 20_000}
    assert bloom_anti_join(df, keys_df).count() == 180_000


ROW_FETCH_OPERATIONS = {
    "repair": lambda s, t: edits.compute_diff(s, with_row_locations(t), GROUP).inserts,
    "differing_rows": lambda s, t: reconcile.differing_rows(s, t, GROUP),
    "upserted_rows": JOIN_OPERATIONS["upserted_rows"],
    "missing_rows": JOIN_OPERATIONS["missing_rows"],
    "vector_drift": lambda s, t: fidelity.vector_drift(s, t, GROUP, "vec"),
}


def find_vector_shuffles(df):
    """Return the physical subplan of each shuffle that includes a vector column."""

    def walk_plan(node):
        if (
            node.nodeName() == "Exchange"
            and "array<float>" in node.schema().catalogString()
        ):
            yield node.toString()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk_plan(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


@pytest.mark.parametrize("operator", ROW_FETCH_OPERATIONS)
def test_vectors_are_shuffled_only_after_bloom_filter(spark, written, operator):
    result_df = ROW_FETCH_OPERATIONS[operator](
        make_skewed_df(spark, 1), make_skewed_df(spark, 2)
    )
    shuffles = [
        plan for df in (*written, result_df) for plan in find_vector_shuffles(df)
    ]
    # A materialized table with digests has already been filtered.
    assert shuffles and all(
        re.search("_sieve_word|FileScan.*_digest", plan) for plan in shuffles
    )


def test_dense_keys_shuffle_and_write_vectors_once(spark, target, tmp_path, written):
    copy_with_dense_keys(
        make_skewed_df(spark, 1), target, "id", ["at", "id"], str(tmp_path / "map")
    )
    _, copied_df = (df for df in written if "vec" in df.columns)
    assert len(find_vector_shuffles(copied_df)) == 1
    new_ids_df = spark.read.parquet(str(tmp_path / "map")).select("new_id")
    assert sorted(row.new_id for row in new_ids_df.collect()) == list(
        range(1, N_ROWS + 1)
    )


def test_deleted_rows_are_filtered_without_shuffling_vectors(spark, target):
    group = copy_to_new_collections(make_skewed_df(spark, 1), target, "id")
    target.edit(group, deletes=target.read(group, located=True).where("id = 0"))
    assert (
        not find_vector_shuffles(target.read(group))
        and target.read(group).count() == N_ROWS / 2
    )
