"""Reconciliation tests on random rows with many duplicates, checked against a Python reference."""

import itertools
from collections import Counter, defaultdict

import pytest

from tests.comparing import records
from tests.samples import (
    GROUP,
    INF,
    NAN,
    Item,
    collection,
    count_item_contents,
    random_items,
    table,
)
from vecferry import CollectionGroup
from vecferry.operators import reconcile
from vecferry.operators.fidelity import vector_drift

SOURCE, TARGET = random_items(1), random_items(2)


def make_collection_group(auto_id=False):
    return CollectionGroup.of(
        *(collection(name, auto_id=auto_id) for name in ("a.x", "a.y"))
    )


@pytest.fixture
def sides(spark):
    return table(spark, SOURCE), table(spark, TARGET)


def group_items(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_by_row_key(items):
    return group_items(items, lambda item: (item.collection_name, item.id))


@pytest.mark.parametrize("auto_id", [False, True])
@pytest.mark.parametrize("by_value", [False, True])
def test_differing_rows(sides, auto_id, by_value):
    source = count_item_contents(SOURCE, not auto_id)
    target = count_item_contents(TARGET, not auto_id)
    expected = [
        (c, source[c], target[c]) for c in source | target if source[c] != target[c]
    ]
    actual = []
    for row in records(
        reconcile.differing_rows(
            *sides, make_collection_group(auto_id), by_value=by_value
        )
    ):
        counts = row.pop("n_source"), row.pop("n_target")
        vec = None if row["vec"] is None else tuple(row["vec"])
        actual.append((Item(**row | {"vec": vec}).content(), *counts))
    assert Counter(actual) == Counter(expected)


def test_count_differences(sides):
    source = count_item_contents(SOURCE)
    target = count_item_contents(TARGET)
    rows = reconcile.count_differences(*sides, make_collection_group()).collect()
    assert sum(row.n_missing for row in rows) == (source - target).total()
    assert sum(row.n_extra for row in rows) == (target - source).total()


def test_differing_keys(spark):
    matching_items = [Item(1, vec=(NAN, 0.0)), Item(2), Item(2, "other")]
    source = [
        *matching_items,
        Item(3),
        Item(5, None, extra="t"),
        Item(6),
        Item(7),
        Item(7),
    ]
    target = [
        Item(1, vec=(NAN, -0.0)),
        *matching_items[:0:-1],
        Item(4),
        Item(5, partition_name="p"),
    ]
    target += [Item(6), Item(6), Item(7, ""), Item(7, "")]
    diff_df = reconcile.differing_keys(
        table(spark, source), table(spark, target), GROUP
    )
    assert sorted(row[2:] for row in diff_df.collect()) == [
        (3, "missing", 1, 0, []),
        (4, "extra", 0, 1, []),
        (5, "changed", 1, 1, ["extra", "partition_name", "text"]),
        (6, "repeated", 1, 2, []),
        (7, "repeated", 2, 2, []),
    ]


def test_fingerprints_detect_content_changes_and_ignore_row_order(spark):
    rows = [Item(1, None, extra="e"), Item(2)]
    versions = [
        rows,
        [rows[1]._replace(partition_name="p"), rows[0]],
        [*rows, rows[1], rows[1]],
        [rows[0], Item(2, vec=(1.0, 2.0000002))],
        [Item(1, "", extra="e"), rows[1]],
        [Item(1, "e"), rows[1]],
        [],
    ]
    items = [
        item._replace(collection_name=f"v{n}")
        for n, version in enumerate(versions)
        for item in version
    ]
    group = CollectionGroup.of(*(collection(f"a.v{n}") for n in range(len(versions))))
    hashed_df = reconcile.with_digest(table(spark, items), group)
    fingerprints = (
        reconcile.compute_fingerprints(hashed_df, group.names)
        .sort("collection_name")
        .collect()
    )
    original, *others = (row.fingerprint for row in fingerprints)
    assert original == others[0] and len(set(others)) == len(others)


def test_missing_key_ranges(sides, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source = group_by_row_key(SOURCE)
    target = group_by_row_key(TARGET)
    expected = []
    for (name, in_target), key_range in itertools.groupby(
        sorted(source), lambda k: (k[0], k in target)
    ):
        keys = list(key_range)
        if not in_target:
            n_rows = sum(len(source[key]) for key in keys)
            expected.append(("a", name, keys[0][1], keys[-1][1], len(keys), n_rows))
    assert (
        sorted(reconcile.missing_key_ranges(*sides, "id").collect()) == expected != []
    )


def test_reassigned_keys_are_paired_in_sorted_order(spark):
    source = [*SOURCE, Item(5, "only")]
    target = [*TARGET, Item(77, "only")]
    source_groups, target_groups = (
        group_items(side, lambda item: item.content(False)) for side in (source, target)
    )
    expected = Counter()
    for content in source_groups.keys() | target_groups.keys():
        ids = [
            sorted(item.id for item in side[content])
            for side in (source_groups, target_groups)
        ]
        for old_id, new_id in itertools.zip_longest(*ids):
            pair_status = "matched" if len(ids[0]) == len(ids[1]) == 1 else "ambiguous"
            status = (
                "target_only"
                if old_id is None
                else "source_only" if new_id is None else pair_status
            )
            expected[(*content[:2], old_id, new_id, status)] += 1
    input_dfs = table(spark, source), table(spark, target)
    key_pairs_df = reconcile.pair_reassigned_keys(
        *input_dfs, make_collection_group(auto_id=True)
    )
    assert Counter(map(tuple, key_pairs_df.collect())) == expected


def test_vector_drift(spark):
    pairs = [
        ((0.0, 1.0), (-0.0, 1.0)),
        ((0.0, 0.0), (3.0, -4.0)),
        ((2.0, 1.0), (1.0, 1.0)),
        *(
            (invalid, invalid)
            for invalid in (None, (), (NAN, 1.0), (INF, 1.0), (None, 1.0))
        ),
        ((1.0, 1.0), (1.0,)),
    ]
    source, target = (
        [Item(i, vec=pair[side]) for i, pair in enumerate(pairs)] for side in (0, 1)
    )
    input_dfs = table(spark, [*source, Item(50), Item(50)]), table(
        spark, [*target, Item(50), Item(51)]
    )
    assert sorted(
        vector_drift(*input_dfs, make_collection_group(), "vec").collect()
    ) == [
        ("a", "x", 9, 6, 1, 2, 4.0, 3.0),
        ("a", "y", 0, 0, 0, 0, None, None),
    ]
