import threading
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vecferry import MigrationError, Name, StoreError
from vecferry.functions.sql_text import in_collections, literal
from vecferry.runtime import frames
from vecferry.runtime.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    stored_result,
)
from vecferry.runtime.settings import session_settings, shuffle_partitions
from vecferry.runtime.threads import map_concurrently
from vecferry.sources.folder_layout import label


def get_first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    checkpoint_root = Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).parent
    assert unscoped_file.is_relative_to(checkpoint_root)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_oversized_metadata_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_METADATA_ROWS", 3)
    assert len(frames.collect_metadata(spark.range(3), "things")) == 3
    with pytest.raises(StoreError, match="more than 3 things"):
        frames.collect_metadata(spark.range(4), "things")


def test_no_new_jobs_start_after_failure(spark):
    started, barrier = [], threading.Barrier(2)

    def fail(item):
        started.append(item)
        barrier.wait(timeout=30)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        map_concurrently(spark, fail, range(10), parallel_jobs=2)
    assert sorted(started) == [0, 1]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "\\",
        "\\u0041",
        "${env:HOME}",
        "a\nb",
        "🧭",
        "",
        None,
        True,
        -(2**63),
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


@pytest.mark.parametrize("n_names", [0, 1, 3, 3000])
def test_collection_filter_is_exact_and_compiles_for_any_name_count(
    spark, configure, n_names
):
    configure({"spark.sql.codegen.fallback": "false"})
    names = [Name(f"d{i % 50}", f"c{i}") for i in range(n_names)]
    df = spark.range(50 * 3000).selectExpr(
        "concat('d', id % 50) AS db_name", "concat('c', id div 50) AS collection_name"
    )
    assert sorted(df.where(in_collections(names)).collect()) == sorted(names)


def test_vectors_are_written_without_dictionary_encoding(spark):
    df = materialize(
        spark.range(100, numPartitions=1).selectExpr("array(1F) AS vec", "1F AS x")
    )
    row_group = pq.read_metadata(get_first_input_file(df)).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(2)] == [False, True]


@given(
    st.sets(st.tuples(st.text("a.-2e/é", max_size=5), st.text("a.-2e/é", max_size=5)))
)
def test_folder_labels_are_unique_and_path_safe(names):
    labels = {label(Name(*name)) for name in names}
    assert len(labels) == len(names)
    assert all(text.isascii() and "/" not in text for text in labels)


def test_stored_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediates = []

    @stored_result
    def double_ids():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].selectExpr("2 * id AS id")

    assert (
        sorted(double_ids().collect()) == [(0,), (2,), (4,)]
        and not get_first_input_file(intermediates[0]).exists()
    )


def test_session_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "vecferry.test": "on"}
    with pytest.raises(InterruptedError), session_settings(spark, overrides):
        assert shuffle_partitions(spark) == 3
        raise InterruptedError
    assert (shuffle_partitions(spark), spark.conf.get("vecferry.test", None)) == (
        8,
        None,
    )


def test_observed_counts_are_exact_up_to_metadata_limit(spark):
    name_col = (F.col("id") % frames.MAX_METADATA_ROWS).cast("string")
    df = spark.range(2 * frames.MAX_METADATA_ROWS + 1)
    counts = frames.parse_observed_counts(
        df.select(frames.count_by_name(name_col)).first()[0], "names"
    )
    assert counts.pop("0") == 3 and set(counts.values()) == {2}
