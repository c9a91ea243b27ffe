import random
import re
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    FIELDS,
    GROUP,
    Item,
    collection,
    populate_store,
    collect_items,
    table,
)
from vecferry import (
    CollectionGroup,
    FolderStore,
    Index,
    Name,
    PreflightError,
    SparkTables,
    StoreError,
    migrate,
)
from vecferry.jobs.definitions import ensure_collections
from vecferry.jobs.export import export_json, restore_json
from vecferry.jobs.repair import compact
from vecferry.jobs.reshape import copy_to_new_collections
from vecferry.queries.rehearsal import reopen_store
from vecferry.runtime import frames
from vecferry.runtime.files import Folder
from vecferry.runtime.threads import map_concurrently
from vecferry.sources import folder_layout, folder_store

X = Name("a", "x")

# A typical, an edge-case and an empty value for each type. A fourth row holds nulls for all types.
VALUES_BY_TYPE = {
    "boolean": ("true", "false", "false"),
    "tinyint": ("1", "-128", "0"),
    "smallint": ("1", "32767", "0"),
    "int": ("1", "-2147483648", "0"),
    "bigint": ("9007199254740993", "9223372036854775807", "0"),
    "float": ("'1.4e-45'", "'nan'", "'-0.0'"),
    "double": ("'0.1'", "'-inf'", "'-0.0'"),
    "decimal(38,10)": ("1.5", "'-9999999999999999999999999999.9999999999'", "0"),
    "string": ("'01 '", "'größe \\n\"\\\\'", "''"),
    "binary": ("X'00FF'", "X'0A'", "X''"),
    "date": ("'1969-12-31'", "'0001-01-01'", "'9999-12-31'"),
    "timestamp": (
        "'2025-03-30 01:30:00.123456Z'",
        "'1969-12-31 23:59:59.999999Z'",
        "'1970-01-01'",
    ),
    "timestamp_ntz": ("'2025-03-30 02:30:00.000001'", "'1582-10-10'", "'1970-01-01'"),
    "array<float>": ("array(1, 2)", "array(NULL, 'nan', 'inf', '-0.0')", "array()"),
    "array<string>": ("array('a', 'a')", "array(NULL, '')", "array()"),
    "map<string,string>": ("map('b', '1', 'a', '2')", "map('', NULL)", "map()"),
    "map<int,float>": ("map(7, 0.5)", "map(-1, NULL)", "map()"),
    "struct<`a b`:int,c:array<int>>": ("(1, array(2))", "(NULL, NULL)", "(0, array())"),
}


@pytest.fixture
def every_type(spark):
    value_columns = (
        f"get(array({', '.join(f'CAST({v} AS {data_type})' for v in values)}), int(id)) AS `c.{i}`"
        for i, (data_type, values) in enumerate(VALUES_BY_TYPE.items())
    )
    location_columns = (
        "'a' AS db_name",
        "'x' AS collection_name",
        "'_default' AS partition_name",
    )
    return spark.range(4).selectExpr(*location_columns, "id", *value_columns)


def collect_row_reprs(df):
    return sorted(map(repr, df.collect()))


def test_copy_preserves_all_data_types(every_type, target):
    df = every_type.withColumn("variant", F.expr("""parse_json('{"a":[1,null]}')"""))
    group = copy_to_new_collections(df, target, "id")
    assert reopen_store(target).read(group).dtypes == df.dtypes
    assert collect_row_reprs(reopen_store(target).read(group)) == collect_row_reprs(df)


def test_json_export_round_trips_all_data_types(spark, every_type, target, tmp_path):
    group = copy_to_new_collections(every_type, target, "id")
    restored = FolderStore(spark, tmp_path / "again")
    export_json(target, str(tmp_path / "export"), compression="gzip")
    restore_json(str(tmp_path / "export"), restored)
    assert collect_row_reprs(restored.read(group)) == collect_row_reprs(every_type)


def test_special_collection_and_partition_names_do_not_collide(spark, target):
    partitions = [
        "01",
        "1",
        "1e3",
        "null",
        "",
        None,
        "a/b=%",
        "é",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    names = [
        ("a.b", "c"),
        ("a", "b.c"),
        ("", "it's ${x}\\"),
        ("a", "*{é}"),
        ("a", "b" * 255),
    ]
    items = [Item(i, partition_name=name) for i, name in enumerate(partitions)]
    items += [Item(0, db_name=db, collection_name=name) for db, name in names]
    group = copy_to_new_collections(table(spark, items), target, "id")
    store = reopen_store(target)
    assert set(collect_items(store.read(group))) == set(items)
    assert [store.table(Name(*name)).count() for name in names] == [1, 1, 1, 1, 1]
    filtered_df = store.read(store.group([X]), partitions=["01", "é"])
    assert sorted(item.partition_name for item in collect_items(filtered_df)) == [
        "01",
        "é",
    ]


def test_reading_one_bucket_prunes_other_buckets(spark, target):
    fields = tuple(replace(f, is_partition_key=f.field_name == "text") for f in FIELDS)
    items = [Item(i, f"k{i}") for i in range(400)]
    group = populate_store(
        target, [collection(field_defs=fields, num_partitions=4)], items
    )
    # Corrupt the files of all other buckets so that reading them would fail.
    for file in Path(target.uri.removeprefix("file:")).glob(
        "**/_partition=*[123]/*.parquet"
    ):
        file.write_bytes(b"ruined")
    assert 60 < len(target.read(group, partitions=["_default_0"]).collect()) < 140


def test_definitions_persist_and_new_collections_are_empty(target):
    index = Index("by_vec", "vec", "GRAPH", "IP", {"M": "16", "note": None})
    definition = collection(
        alias_names=("y",), index_defs=(index,), props={"k": "é", "K": ""}
    )
    ensure_collections(target, [definition])
    store = reopen_store(target)
    assert store.collections() == {X: definition}
    assert store.resolve_alias("a", "y") == X
    assert dict(store.table(X).dtypes) == GROUP.row_columns and store.table(X).isEmpty()
    with pytest.raises(StoreError, match="no alias"):
        store.resolve_alias("default", "y")


def test_append_matches_columns_by_name_and_validates_types(spark, target):
    group = populate_store(target, [collection()], [])
    df = table(spark, [Item(1, extra="{}")])
    target.append(group, df.select(df.columns[::-1]))
    assert collect_items(target.read(group)) == [Item(1, extra="{}")]
    with pytest.raises(StoreError, match="id should be bigint but is string"):
        target.append(group, df.withColumn("id", F.lit("1")))
    with pytest.raises(StoreError, match="vec should be array<float> but is missing"):
        target.append(group, df.drop("vec"))


@pytest.mark.parametrize("key", ["id", "text"])
def test_generated_keys_are_unique_across_writes(spark, target, key):
    df = table(spark, [Item(2**53 + 1)] * 20)
    group = CollectionGroup.modelled_on(df, key, [X])
    ensure_collections(target, group)
    target.append(group, df.limit(1))
    target.append(group, df, new_keys=[X])
    reopen_store(target).append(group, df, new_keys=[X])
    assert (
        reopen_store(target).read(group).select(key).dropna().distinct().count() == 41
    )


def test_concurrent_appends_generate_unique_keys(spark, target):
    group = populate_store(target, [collection(auto_id=True)], [])
    df = table(spark, [Item(1)] * 5)
    map_concurrently(spark, lambda _: target.append(group, df, new_keys=[X]), range(2))
    assert target.read(group).select("id").distinct().count() == 10


def test_uncommitted_write_is_not_visible(spark, target, monkeypatch):
    group = populate_store(target, [collection()], [Item(1)])

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "publish_json", interrupt_commit)
        target.edit(group, table(spark, [Item(2)]), target.read(group, located=True))
    assert (
        collect_items(target.read(group))
        == collect_items(reopen_store(target).read(group))
        == [Item(1)]
    )
    assert len(target.unused_folders()) == 2


def test_detects_concurrent_writer_conflict(target):
    stale_store = reopen_store(target)
    target.create_databases({"a": {}})
    with pytest.raises(StoreError, match="another run"):
        stale_store.create_databases({"b": {}})


def test_deletes_one_of_several_duplicate_rows(spark, target):
    group = populate_store(target, [collection()], [Item(1)] * 3)
    before_df = target.read(group, located=True)
    counts = target.edit(group, table(spark, [Item(2)]), before_df.limit(1))
    assert counts == {X: (1, 1)}
    assert sorted(item.id for item in collect_items(target.read(group))) == [1, 1, 2]
    assert before_df.count() == 3


def test_compaction_preserves_rows_and_leaves_old_folders_unused(spark, target):
    group = populate_store(target, [collection(auto_id=True)], [Item(1), Item(2)])
    target.edit(
        group, table(spark, [Item(3)]), target.read(group, located=True).where("id = 1")
    )
    assert target.unused_folders() == []
    compact(target, group)
    assert sorted(collect_items(target.read(group))) == [Item(2), Item(3)]
    assert len(target.unused_folders()) == 3


def test_large_groups_are_written_in_multiple_jobs(spark, target):
    target.collections_per_job = 2
    items = [Item(i, collection_name=f"c{i}") for i in range(5)]
    group = copy_to_new_collections(table(spark, items), target, "id")
    assert sorted(collect_items(target.read(group))) == items


def test_loaded_collection_reflects_new_writes_until_dropped(spark, target):
    group = populate_store(
        target, [collection(), collection("a.empty"), collection("a.void")], [Item(1)]
    )
    target.load(X)
    target.load(Name("a", "empty"))
    assert not target.is_loaded(Name("a", "void"))
    target.append(group, table(spark, [Item(2)]))
    assert reopen_store(target).is_loaded(X)
    assert spark.table(target.view_name(X)).count() == target.table(X).count() == 2
    target.drop_collections([X])
    assert not spark.catalog.tableExists(target.view_name(X))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_generated_keys_do_not_collide_with_existing_keys(
    spark, target, tmp_path, in_catalog
):
    if in_catalog:
        target = SparkTables(spark, "crowded_", str(tmp_path / "tables"))
    rng = random.Random(0)
    existing_keys = {
        "random": [rng.randrange(-(2**63), 2**63) for _ in range(3000)] + [2**63 - 1],
        "edge": [4_600_000_000_000_000_000, 2**62 - 1],
        "negative": [-(2**63), -1],
    }
    items = [
        Item(key, collection_name=name)
        for name, keys in existing_keys.items()
        for key in keys
    ]
    group = populate_store(
        target, [collection(f"a.{name}", auto_id=True) for name in existing_keys], items
    )
    for _ in range(2):
        target.append(group, table(spark, items), new_keys=group.names)
    assert target.read(group).select(
        group.row_key
    ).dropna().distinct().count() == 3 * len(items)


def test_collections_with_same_schema_can_be_written_concurrently(
    spark, target, monkeypatch
):
    group = populate_store(target, [collection("a.x"), collection("a.y")], [])
    df = table(spark, [Item(1), Item(2, collection_name="y")])
    barrier = threading.Barrier(2)
    write_rows = folder_layout.write_rows

    def write_after_barrier(*args, **kwargs):
        barrier.wait(timeout=60)
        return write_rows(*args, **kwargs)

    monkeypatch.setattr(folder_layout, "write_rows", write_after_barrier)
    map_concurrently(spark, lambda chunk: target.append(chunk, df), group.chunks(1))
    assert reopen_store(target).read(group).count() == 2


def test_write_metric_count_is_independent_of_group_size(
    spark, target, written, capsys
):
    expr_counts = set()
    for n in (2, 60):
        group = CollectionGroup.of(*(collection(f"d{n}.c{i}") for i in range(n)))
        ensure_collections(target, group)
        row_collections = [
            name for i, name in enumerate(group.names) for _ in range(i % 3)
        ]
        df = table(spark, (Item(1, **name._asdict()) for name in row_collections))
        assert target.append(group, df) == {
            name: row_collections.count(name) for name in group.names
        }
        written[-1].explain()
        expr_counts.add(
            re.search("CollectMetrics.*", capsys.readouterr().out)[0].count("(")
        )
    assert len(expr_counts) == 1


def test_write_fails_when_partition_count_exceeds_limit(spark, target, monkeypatch):
    monkeypatch.setattr(frames, "MAX_METADATA_ROWS", 3)
    items = [Item(i, partition_name=f"p{i}") for i in range(40)]
    with pytest.raises(StoreError, match="more than 3 partitions"):
        populate_store(target, [collection()], items)
    bucketed = collection("a.y").with_partition_key("text", 2)
    populate_store(
        target, [bucketed], [item._replace(collection_name="y") for item in items]
    )
    assert [target.table(name).count() for name in target.collections()] == [0, 40]


def test_applies_deletions_above_broadcast_threshold(spark, target, monkeypatch):
    monkeypatch.setattr(folder_store, "MAX_BROADCAST_DELETIONS", 3)
    group = populate_store(target, [collection()], map(Item, range(50)))
    target.edit(group, deletes=target.read(group, located=True).where("id >= 10"))
    assert sorted(collect_items(target.read(group))) == list(map(Item, range(10)))


def test_reads_collection_by_alias(target):
    populate_store(target, [collection(alias_names=("main",))], [Item(1)])
    assert collect_items(reopen_store(target).table(Name("a", "main"))) == [Item(1)]
    with pytest.raises(StoreError, match="no collection"):
        target.table(Name("b", "main"))


def test_rejects_target_symlinked_to_source(spark, target, tmp_path):
    populate_store(target, [collection()], [Item(1)])
    (tmp_path / "link").symlink_to(tmp_path / "target")
    with pytest.raises(PreflightError, match="onto itself"):
        migrate(
            target, FolderStore(spark, f"file://{tmp_path}/link/"), if_exists="replace"
        )
