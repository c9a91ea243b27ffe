"""Tests for change log replay and foreign keys after the target reassigns primary keys."""

from collections import Counter

import pytest

from tests.comparing import assert_matches_sql
from tests.samples import (
    FIELDS,
    GROUP,
    Item,
    MemorySource,
    collection,
    day,
    populate_store,
    collect_items,
    table,
)
from vecferry import Field, Name, PreflightError, TableFolder, migrate
from vecferry.jobs import repair, sync
from vecferry.jobs.links import ForeignKey, migrate_linked
from vecferry.jobs.reshape import copy_with_dense_keys
from vecferry.jobs.verify import require_matching_fingerprints
from vecferry.queries import migrations, migrations_sql, updates, updates_sql
from vecferry.queries.rehearsal import reopen_store
from vecferry.runtime.frames import create_local_dataframe

X = Name("a", "x")
SOURCE_ITEMS = [Item(key, f"row {key}") for key in range(3, 8)]


def make_auto_id_source(spark, items):
    return MemorySource(spark, [collection(auto_id=True)], items)


def replay_change_log(target, *changes):
    records = [
        {"change_id": n, "change_kind": kind, **item._asdict()}
        for n, kind, item in changes
    ]
    schema = f"change_id bigint, change_kind string, {GROUP.schema}"
    sync.apply_changes(
        create_local_dataframe(target.spark, records, schema),
        reopen_store(target),
        "id",
        "at",
    )


@pytest.mark.parametrize("keep_keys", [False, True])
def test_changes_are_applied_by_source_key(spark, target, keep_keys):
    migrate(make_auto_id_source(spark, SOURCE_ITEMS), target, keep_keys=keep_keys)
    unchanged_items = {
        item for item in collect_items(target.table(X)) if item.text > "row 4"
    }
    upserted = Item(4, "new")
    inserted = Item(1, "first")
    updated = Item(1, "second", at=day(1))
    replay_change_log(
        target, (1, "delete", Item(3)), (2, "upsert", upserted), (3, "insert", inserted)
    )
    repair.compact(reopen_store(target), GROUP)
    replay_change_log(target, (4, "upsert", updated), (5, "delete", Item(2)))

    require_matching_fingerprints(
        make_auto_id_source(spark, [upserted, updated, *SOURCE_ITEMS[2:]]),
        reopen_store(target),
        [X],
    )
    stored_items = collect_items(reopen_store(target).table(X))
    assert len({item.id for item in stored_items}) == 5 and unchanged_items < set(
        stored_items
    )
    assert sync.read_unmatched_deletes(target).collect() == [("a", "x", "2", 5)]


def test_replay_fails_until_key_map_is_recovered(spark, target):
    rekeyed_items = [item._replace(id=item.id - 2) for item in SOURCE_ITEMS]
    group = populate_store(target, [collection(auto_id=True)], rekeyed_items)
    with pytest.raises(PreflightError, match="a.x has keys of its own and no key map"):
        replay_change_log(target, (1, "delete", Item(3)))
    repair.recover_key_map(make_auto_id_source(spark, SOURCE_ITEMS), target, group)
    replay_change_log(target, (1, "delete", Item(3)))
    assert sorted(collect_items(reopen_store(target).table(X))) == rekeyed_items[1:]


def test_repair_keeps_key_map_consistent(spark, target):
    migrate(make_auto_id_source(spark, [Item(3), Item(4)]), target)
    source = make_auto_id_source(spark, [Item(4), Item(8), Item(9)])
    repair.repair(source, target, source.groups()[0])
    assert sorted(row.old_id for row in target.key_map(GROUP).collect()) == [4, 8, 9]


def test_dense_key_copy_accepts_change_log_but_rejects_upsert_by_key(
    spark, target, tmp_path
):
    copy_with_dense_keys(
        table(spark, SOURCE_ITEMS), target, "id", ["id"], str(tmp_path / "map")
    )
    with pytest.raises(PreflightError, match="keys of a.x differ"):
        sync.upsert(MemorySource(spark, GROUP, SOURCE_ITEMS), target, GROUP, "at")
    replay_change_log(target, (1, "delete", Item(3)))
    assert sorted(item.id for item in collect_items(reopen_store(target).table(X))) == [
        2,
        3,
        4,
        5,
    ]


def test_append_and_repair_avoid_collisions_with_extreme_keys(spark, target):
    keys = [4_600_000_000_000_000_000, 2**63 - 1, -(2**63), -7, 0x5851F42D4C957F2D]
    existing_items = [item._replace(id=key) for item, key in zip(SOURCE_ITEMS, keys)]
    group = populate_store(target, [collection(auto_id=True)], existing_items)
    migrate(make_auto_id_source(spark, SOURCE_ITEMS), target, skip_schema=True)
    repair.repair(make_auto_id_source(spark, SOURCE_ITEMS * 3), target, group)
    stored_items = collect_items(target.table(X))
    assert len({item.id for item in stored_items}) == len(stored_items) == 15 and set(
        existing_items
    ) < set(stored_items)


def test_orphaned_and_ambiguous_foreign_keys_are_quarantined(spark, target, tmp_path):
    tables = {
        "people": (
            [(7, "ann"), (8, "bo"), (8, "cy"), (9, "di")],
            "id long, name string",
        ),
        "notes": (
            [(1, 7), (2, 8), (3, 404), (4, None), (1, 7)],
            "id long, author long",
        ),
    }
    for name, (rows, schema) in tables.items():
        create_local_dataframe(spark, rows, schema).write.parquet(
            f"{tmp_path}/in/{name}.parquet"
        )
    people, notes = (Name("default", name) for name in tables)
    source = TableFolder(spark, f"{tmp_path}/in")
    quarantine_dir = str(tmp_path / "broken")
    migrate_linked(
        source,
        target,
        [ForeignKey(notes, "author", people)],
        quarantine_dir,
        auto_id=[people],
    )

    names_by_id = dict(target.table(people).select("id", "name").collect())
    note_rows = target.table(notes).select("id", "author").collect()
    authors = Counter(
        (note_id, author_id and names_by_id[author_id])
        for note_id, author_id in note_rows
    )
    assert len(names_by_id) == 4 and authors == {
        (1, "ann"): 2,
        (2, None): 1,
        (3, None): 1,
        (4, None): 1,
    }
    assert sorted(row[2:] for row in spark.read.parquet(quarantine_dir).collect()) == [
        ("2", "author", "8", "ambiguous"),
        ("3", "author", "404", "unknown"),
    ]


@pytest.mark.parametrize(
    ("link", "problem"),
    [
        (ForeignKey(X, "parent", X), "circle"),
        (ForeignKey(X, "text", X), "no column text"),
        (ForeignKey(X, "parent", Name("a", "y")), "leaves the selection"),
    ],
)
def test_invalid_foreign_keys_are_rejected_before_any_write(
    spark, target, tmp_path, link, problem
):
    tree = collection(field_defs=(*FIELDS, Field("parent", "bigint")), auto_id=True)
    with pytest.raises(PreflightError, match=problem):
        migrate_linked(
            MemorySource(spark, [tree]), target, [link], str(tmp_path / "broken")
        )
    assert not target.databases()


def test_replays_full_change_log_with_reassigned_keys(spark, data_dir):
    result_df = updates.replay_changes_with_new_ids(spark, data_dir)
    assert_matches_sql(
        result_df.drop("new_id"), data_dir, updates_sql.ROWS_BY_SOURCE_KEY
    )
    keys_df = result_df.select("db_name", "collection_name", "new_id").dropna()
    assert keys_df.distinct().count() == result_df.count()


def test_migrated_line_items_join_to_their_orders_and_customers(spark, data_dir):
    result_df = migrations.migrate_linked_collections(spark, data_dir)
    source_keyed_df = result_df.drop("new_orderkey", "new_custkey")
    assert_matches_sql(
        source_keyed_df, data_dir, migrations_sql.JOINED_LINKED_COLLECTIONS
    )
    for key in ("orderkey", "custkey"):
        old_keys, new_keys = zip(
            *result_df.select(f"old_{key}", f"new_{key}").distinct().collect()
        )
        assert len(old_keys) == len(set(old_keys)) == len(set(new_keys))
