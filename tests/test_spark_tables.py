import uuid
from pathlib import Path

import pytest

from tests.samples import Item, MemorySource, collection, collect_items
from vecferry import (
    Index,
    Name,
    PreflightError,
    SparkTables,
    StoreError,
    cut_over,
    migrate,
)
from vecferry.jobs.definitions import add_missing_indexes

AX = Name("a", "x")
UPPER_X = Name("a", "X")
Z = Name("default", "z")
INDEX = Index("by_url", "vec", "FLAT", "L2", {"tokenizer": "it's"})
ITEMS = [
    *(Item(1, partition_name=name) for name in ("01", "1", "1", "", "null")),
    *(Item(i, f"k{i}", collection_name="X") for i in range(20)),
    *[Item(2**53 + 1, db_name="default", collection_name="z")] * 3,
]


@pytest.fixture
def source(spark):
    collections = [
        collection("a.x", index_defs=(INDEX,), alias_names=("main", "Main")),
        collection("a.X").with_partition_key("text", 3),
        collection("a.empty"),
        collection("default.z", auto_id=True),
    ]
    return MemorySource(
        spark, collections, ITEMS, {"a": {"owner": "me", "Owner": None}}
    )


@pytest.fixture
def prefix():
    return f"t{uuid.uuid4().hex[:8]}_"


@pytest.fixture
def tables(spark, prefix, tmp_path):
    return SparkTables(spark, prefix, str(tmp_path / "tables"))


def read_sorted_items(store, name):
    return sorted(collect_items(store.read(store.group([name]))))


def test_reopened_store_reads_definitions_and_rows(spark, source, tables, prefix):
    migrate(source, tables, skip_index=True)
    add_missing_indexes(source, tables)
    reopened = SparkTables(spark, prefix)
    assert reopened.collections() == source.collections()
    assert reopened.databases() == source.databases() | {"default": {}}
    assert (
        read_sorted_items(reopened, AX) + read_sorted_items(reopened, UPPER_X)
        == sorted(ITEMS[:5]) + ITEMS[5:25]
    )
    with pytest.raises(PreflightError, match="onto itself"):
        migrate(reopened, tables, skip_schema=True)


def test_aliases_buckets_and_batch_files_are_visible_in_spark_sql(
    spark, source, tables
):
    migrate(source, tables, "a.*", batch_size=2)
    for alias in ("main", "Main"):
        assert spark.table(tables.table_name(Name("a", alias))).count() == 5
    bucketed_table = tables.table_name(UPPER_X)
    assert spark.sql(f"SHOW PARTITIONS {bucketed_table}").count() == 3
    assert len(spark.table(bucketed_table).inputFiles()) >= 10


def test_auto_ids_do_not_collide_across_appends(source, tables):
    migrate(source, tables, "z", keep_keys=True)
    for _ in range(2):
        migrate(source, tables, "z", skip_schema=True)
    assert len({item.id for item in read_sorted_items(tables, Z)}) == 7


def test_cutover_caches_tables(source, tables, tmp_path):
    cut_over(source, tables, "a.x,z", report_dir=str(tmp_path / "reports"))
    assert tables.is_loaded(AX) and tables.is_loaded(Z)
    with pytest.raises(StoreError, match="no collection a.X"):
        tables.is_loaded(UPPER_X)


def test_replacing_never_deletes_files(spark, source, tables, prefix):
    migrate(source, tables, "a.x")
    files = spark.table(tables.table_name(AX)).inputFiles()
    migrate(source, tables, "a.x", if_exists="replace")
    assert len(read_sorted_items(tables, AX)) == 5
    assert files and all(Path(file.removeprefix("file://")).exists() for file in files)

    managed = SparkTables(spark, f"m{prefix}")
    migrate(source, managed, "a.x")
    with pytest.raises(StoreError, match="would delete its files"):
        migrate(source, managed, "a.x", if_exists="replace")
    assert len(read_sorted_items(managed, AX)) == 5


def test_regular_spark_tables_are_exposed_as_collections(spark, prefix, target):
    spark.sql(f"CREATE DATABASE {prefix}sales COMMENT 'by hand'")
    spark.range(3).write.saveAsTable(f"{prefix}sales.orders")
    spark.sql(f"CREATE VIEW {prefix}sales.recent AS TABLE {prefix}sales.orders")
    migrate(SparkTables(spark, prefix), target)
    assert list(target.collections()) == [Name("sales", "orders")]
    migrate(target, SparkTables(spark, prefix), skip_schema=True)
    assert spark.table(f"{prefix}sales.recent").count() == 6
