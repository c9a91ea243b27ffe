"""Tests for table-backed catalogs and collection refresh via alias swap."""

import zlib
from collections import Counter

import pytest

from tests.comparing import assert_matches_sql
from tests.samples import Item, MemorySource, collection, populate_store, collect_items
from vecferry import FolderStore, Name, PreflightError, VerificationError
from vecferry.functions.vectors import hashed_word_counts
from vecferry.jobs import catalogs
from vecferry.jobs.refresh import refresh_with_alias_swap
from vecferry.queries import copies, copies_sql, definitions
from vecferry.queries.rehearsal import reopen_store, source_snapshot, target_snapshot
from vecferry.runtime.frames import create_local_dataframe

MAIN, SIDE = Name("a", "main"), Name("a", "side")
LIVE_COLLECTIONS = [
    collection("a.x", alias_names=("main",)),
    collection("a.y", alias_names=("side",)),
]
OLD, NEW = ([Item(key), Item(key, collection_name="y")] for key in (1, 2))


def test_catalog_replica_has_no_rows_and_rerun_is_idempotent(spark, data_dir, tmp_path):
    source = source_snapshot(spark, data_dir)
    replica = catalogs.replicate_catalog(source, str(tmp_path / "twin"))
    assert replica.collections() == source.collections()
    for group in replica.groups():
        assert (
            replica.read(group).isEmpty()
            and replica.read(group).dtypes == source.read(group).dtypes
        )
    assert (
        catalogs.create_databases(source, replica, f"{tmp_path}/a").databases()
        == replica.databases()
    )
    assert (
        catalogs.add_indexes(source, replica, f"{tmp_path}/b").collections()
        == replica.collections()
    )


def test_reports_all_catalog_differences(spark, data_dir):
    def format_value(value):
        return value if value is None or isinstance(value, str) else str(value).lower()

    def iter_entries(c, has_partition_key):
        settings = [
            "description",
            "auto_id",
            "enable_dynamic",
            "consistency",
            "num_shards",
        ]
        settings += ["num_partitions"] * has_partition_key
        yield from (
            (("setting", name), {"value": getattr(c, name)}) for name in settings
        )
        yield from (
            (("property", name), {"value": value}) for name, value in c.props.items()
        )
        yield from (
            (("field", field.field_name), vars(field)) for field in c.field_defs
        )
        yield from ((("partition", name), {}) for name in c.partition_names)
        yield from ((("alias", name), {}) for name in c.alias_names)
        for index in c.index_defs:
            params = {f"params.{name}": value for name, value in index.params.items()}
            yield ("index", index.index_name), vars(index) | params | {"params": None}

    expected = []
    target_defs = target_snapshot(spark, data_dir).collections()
    for name, source_def in source_snapshot(spark, data_dir).collections().items():
        if name not in target_defs:
            expected.append((*name, "collection", name[1], "present", "true", "false"))
            continue
        old, new = (
            dict(iter_entries(c, bool(source_def.partition_key)))
            for c in (source_def, target_defs[name])
        )
        for key in old.keys() ^ new.keys():
            expected.append(
                (
                    *name,
                    *key,
                    "present",
                    format_value(key in old),
                    format_value(key in new),
                )
            )
        for key in old.keys() & new.keys():
            values = (
                (attr, old[key].get(attr), new[key].get(attr))
                for attr in old[key] | new[key]
            )
            expected += [
                (*name, *key, attr, format_value(x), format_value(y))
                for attr, x, y in values
                if x != y
            ]
    assert Counter(
        definitions.verify_definitions(spark, data_dir).collect()
    ) == Counter(expected)


def test_refresh_swaps_aliases_and_preserves_load_state_and_old_collections(
    spark, target
):
    group = populate_store(target, LIVE_COLLECTIONS, OLD)
    target.load(Name("a", "x"))
    refresh_with_alias_swap(MemorySource(spark, LIVE_COLLECTIONS, NEW), target)
    store = reopen_store(target)
    assert [
        item.id for alias in (MAIN, SIDE) for item in collect_items(store.table(alias))
    ] == [2, 2]
    assert [store.is_loaded(store.resolve_alias(*alias)) for alias in (MAIN, SIDE)] == [
        True,
        False,
    ]
    assert sorted(collect_items(store.read(group))) == OLD


def test_alias_is_not_swapped_when_copy_fails_verification(spark, target, monkeypatch):
    def append_subset(group, df, **options):
        return FolderStore.append(
            target, group, df.where("collection_name > 'y'"), **options
        )

    populate_store(target, LIVE_COLLECTIONS, OLD)
    monkeypatch.setattr(target, "append", append_subset)
    with pytest.raises(VerificationError, match="a.x_next"):
        refresh_with_alias_swap(MemorySource(spark, LIVE_COLLECTIONS, NEW), target)
    assert [target.resolve_alias(*alias)[1] for alias in (MAIN, SIDE)] == [
        "x",
        "y_next",
    ]


def test_refresh_rejects_copy_name_that_conflicts_with_alias(spark, target):
    populate_store(
        target, [*LIVE_COLLECTIONS, collection("a.z", alias_names=("x_next",))], []
    )
    with pytest.raises(PreflightError, match="a.x_next"):
        refresh_with_alias_swap(MemorySource(spark, LIVE_COLLECTIONS, NEW), target)
    assert len(target.collections()) == 3


def expected_word_counts(title):
    if title is not None:
        return Counter(
            zlib.crc32(word.encode()) % 2**31 for word in title.split(" ") if word
        )


def test_sparse_vectors_are_generated_from_titles(spark, data_dir):
    titles_df = create_local_dataframe(
        spark, [(None,), ("",), ("  a\tb A é  A ",)], "title string"
    )
    for title, word_counts in titles_df.selectExpr(
        "title", hashed_word_counts("title")
    ).collect():
        assert word_counts == expected_word_counts(title)
    result_df = copies.copy_without_generated_fields(spark, data_dir)
    assert_matches_sql(
        result_df.drop("sparse_terms"), data_dir, copies_sql.LISTING_TITLES
    )
    for title, entries in result_df.select("title", "sparse_terms").collect():
        assert entries == (
            None if title is None else sorted(expected_word_counts(title).items())
        )
