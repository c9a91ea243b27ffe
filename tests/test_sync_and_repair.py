from collections import Counter

import pytest

from tests.samples import (
    GROUP,
    Item,
    MemorySource,
    collection,
    count_item_contents,
    day,
    populate_store,
    collect_items,
    random_items,
)
from vecferry import Name, PreflightError, VerificationError
from vecferry.jobs import repair, sync, verify
from vecferry.runtime.frames import create_local_dataframe

CHANGES_SCHEMA = f"change_id bigint, change_kind string, {GROUP.schema}"


def set_up_stores(target, source_items, target_items, **settings):
    collections = [collection("a.x", **settings), collection("a.y", **settings)]
    source = MemorySource(target.spark, collections, source_items)
    return source, target, populate_store(target, collections, target_items)


def sum_edit_counts(report_df):
    rows = report_df.collect()
    return sum(row.n_deleted for row in rows), sum(row.n_inserted for row in rows)


@pytest.mark.parametrize("auto_id", [False, True])
def test_repair_applies_minimal_edits(target, auto_id):
    source_items = random_items(1)
    target_items = random_items(2)
    source, target, group = set_up_stores(
        target, source_items, target_items, auto_id=auto_id
    )
    with pytest.raises(VerificationError, match="a.x, a.y"):
        verify.require_matching_fingerprints(source, target, group.names)
    source_counts = count_item_contents(source_items, not auto_id)
    target_counts = count_item_contents(target_items, not auto_id)

    expected_edits = (target_counts - source_counts).total(), (
        source_counts - target_counts
    ).total()
    assert sum_edit_counts(repair.repair(source, target, group)) == expected_edits
    repaired_items = collect_items(target.read(group))
    assert count_item_contents(repaired_items, not auto_id) == source_counts
    if auto_id:
        new_keys = {
            (i.collection_name, i.id) for i in repaired_items if i.id > 2**53 + 1
        }
        assert len(new_keys) == expected_edits[1]
    assert sum_edit_counts(repair.repair(source, target, group)) == (0, 0)


@pytest.mark.parametrize("auto_id", [False, True])
def test_removes_excess_duplicates_but_keeps_at_least_one_row(target, auto_id):
    source_items = random_items(1)
    target_items = random_items(2) * 2
    source, target, group = set_up_stores(
        target, source_items, target_items, auto_id=auto_id
    )
    source_counts = count_item_contents(source_items, not auto_id)
    target_counts = count_item_contents(target_items, not auto_id)
    repair.remove_surplus_copies(source, target, group)
    remaining_items = collect_items(target.read(group))
    assert count_item_contents(remaining_items, not auto_id) == {
        c: min(n, source_counts[c] or 1) for c, n in target_counts.items()
    }
    assert count_item_contents(remaining_items) <= count_item_contents(target_items)
    assert sum_edit_counts(repair.remove_surplus_copies(source, target, group)) == (
        0,
        0,
    )


def test_restores_partition_when_key_has_single_source_partition(target):
    def make_items(*pairs):
        return [Item(key, partition_name=partition) for key, partition in pairs]

    source_items = make_items(
        (1, "01"), (1, "01"), (2, "01"), (2, "1"), (3, "01"), (4, "_default")
    )
    unchanged_items = make_items(
        (2, "_default"), (3, "other"), (4, "_default"), (5, "_default")
    )
    job_args = set_up_stores(
        target, source_items, make_items((1, "_default")) * 3 + unchanged_items
    )
    assert sum_edit_counts(repair.restore_partitions(*job_args)) == (3, 3)
    assert (
        sorted(collect_items(target.read(job_args[2])))
        == make_items((1, "01")) * 3 + unchanged_items
    )
    assert sum_edit_counts(repair.restore_partitions(*job_args)) == (0, 0)


def test_upsert_overwrites_target_with_latest_source_row(target):
    source_items = [Item(1, "old"), Item(1, None, at=day(1)), Item(2, at=None)]
    target_items = [Item(1, "newer", at=day(9)), Item(1), Item(3), Item(3)]
    job_args = set_up_stores(target, source_items, target_items)
    for _ in range(2):
        sync.upsert(*job_args, "at")
        assert Counter(collect_items(target.read(job_args[2]))) == Counter(
            source_items[1:] + target_items[2:]
        )


def test_only_missing_keys_are_appended(target):
    job_args = set_up_stores(
        target,
        [Item(1), Item(2), Item(2), Item(1, collection_name="y")],
        [Item(1, "x")],
    )
    assert sum_edit_counts(sync.append_missing_keys(*job_args)) == (0, 3)
    assert sum_edit_counts(sync.append_missing_keys(*job_args)) == (0, 0)


def test_only_keys_absent_from_source_are_deleted(target):
    target_items = [Item(1, "other"), Item(2), Item(2), Item(1, collection_name="y")]
    job_args = set_up_stores(target, [Item(1), Item(3)], target_items)
    assert sum_edit_counts(sync.delete_vanished_keys(*job_args)) == (3, 0)
    assert collect_items(target.read(job_args[2])) == target_items[:1]
    assert sum_edit_counts(sync.delete_vanished_keys(*job_args)) == (0, 0)


def test_newer_rows_are_appended_and_older_rows_counted(target):
    source_items = [Item(1, at=day(2)), Item(2), Item(2, at=day(1)), Item(2, at=day(3))]
    job_args = set_up_stores(
        target, [*source_items, Item(1, collection_name="y")], [Item(1, at=day(1))]
    )
    assert sync.append_newer_rows(*job_args, "at").collect() == [
        ("a", "x", day(1), 2, 2),
        ("a", "y", None, 1, 0),
    ]
    assert {
        row.rows_appended for row in sync.append_newer_rows(*job_args, "at").collect()
    } == {0}


def test_key_based_sync_rejects_auto_id_collections(target):
    with pytest.raises(PreflightError, match="keys of a.x differ"):
        sync.append_missing_keys(*set_up_stores(target, [], [], auto_id=True))


def test_only_latest_change_per_key_is_applied(spark, target):
    group = populate_store(
        target,
        [collection()],
        [Item(1, at=day(99)), Item(1), Item(2), Item(3), Item(3)],
    )
    change_log = [
        (9, "upsert", Item(1, "early")),
        (2, "upsert", Item(1, None, at=day(1), partition_name=None)),
        (1, "delete", Item(1, at=day(1))),
        (4, "delete", Item(2)),
        (5, "delete", Item(404)),
        (6, "insert", Item(1, collection_name="new")),
    ]
    records = [
        {"change_id": n, "change_kind": kind, **item._asdict()}
        for n, kind, item in change_log
    ]
    for _ in range(2):
        sync.apply_changes(
            create_local_dataframe(spark, records * 2, CHANGES_SCHEMA),
            target,
            "id",
            "at",
        )
        assert sorted(collect_items(target.read(group))) == [
            change_log[1][2],
            Item(3),
            Item(3),
        ]
        assert collect_items(target.table(Name("a", "new"))) == [change_log[5][2]]
