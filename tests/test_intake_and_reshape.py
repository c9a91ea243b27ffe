from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.json_model import parse
from tests.samples import (
    FIELDS,
    GROUP,
    INF,
    NAN,
    Item,
    collection,
    day,
    populate_store,
    collect_items,
    table,
)
from vecferry import CollectionGroup, Field, FolderStore, Index, PreflightError
from vecferry.jobs import intake, reshape
from vecferry.operators import dynamic_fields
from vecferry.operators.conformity import count_violations
from vecferry.runtime.frames import create_local_dataframe

NON_NULLABLE_COLLECTION = collection(
    field_defs=tuple(replace(field, is_nullable=False) for field in FIELDS)
)

# Synthetic rows and their expected rejection reasons. All but the first are deliberately invalid.
VALIDATION_CASES = [
    (Item(1, "éééé", extra="{"), None),
    (Item(2, "éééé!"), "too_long"),
    (Item(3, "éééé!", (NAN, 1.0)), "bad_element"),
    (Item(4, vec=(None, 1.0)), "bad_element"),
    (Item(5, vec=(-INF,)), "wrong_dim"),
    (Item(6, None, ()), "null_value"),
    (Item(7, vec=None), "null_value"),
    (Item(8, None, collection_name="X"), "unknown_collection"),
]


def test_writes_valid_rows_and_quarantines_invalid_rows(spark, target, tmp_path):
    group = populate_store(target, [NON_NULLABLE_COLLECTION], [])
    df = table(spark, (item for item, _ in VALIDATION_CASES))
    quarantine_df = intake.copy_conforming(
        df, target, group, str(tmp_path / "quarantine")
    )
    expected = [(item.id, reason) for item, reason in VALIDATION_CASES[1:]]
    assert sorted(quarantine_df.select("id", "reason").collect()) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        intake.copy_conforming(df, target, group, str(tmp_path / "quarantine"))
    assert collect_items(target.read(group)) == [VALIDATION_CASES[0][0]]


def test_counts_row_under_every_violated_rule(spark):
    group = CollectionGroup.of(
        NON_NULLABLE_COLLECTION, collection("a.X", enable_dynamic=True)
    )
    items = [item for item, _ in VALIDATION_CASES] + [
        Item(9, extra="[]", collection_name="X")
    ]
    assert sorted(
        row[1:] for row in count_violations(table(spark, items), group).collect()
    ) == [
        ("X", "extra", "bad_json", 1),
        ("x", "extra", "not_dynamic", 1),
        ("x", "text", "null_value", 1),
        ("x", "text", "too_long", 2),
        ("x", "vec", "bad_element", 3),
        ("x", "vec", "null_value", 1),
        ("x", "vec", "wrong_dim", 2),
    ]


def test_import_validates_json_lines_against_collection_schema(spark, target, tmp_path):
    # Synthetic payloads, including deliberately invalid ones.
    payloads = {
        ' {"vec":[1,2e0],"n":1.50,"id":0,"id":9007199254740993,"text":null} ': None,
        '{"id":1,"vec":[1,2]': "bad_json",
        '{"id":1.0,"text":1}': "bad_id",
        '{"id":9223372036854775808,"vec":[1,2]}': "bad_id",
        '{"id":1,"text":1}': "bad_text",
        '{"id":1}': "bad_vector",
        '{"id":1,"vec":[1]}': "bad_vector",
        '{"id":1,"vec":[1,"2"]}': "bad_vector",
    }
    schema = "db_name string, collection_name string, payload string"
    lines_df = create_local_dataframe(
        spark, [("a", "x", payload) for payload in payloads], schema
    )
    group = populate_store(target, [collection()], [])
    rejected_df = intake.import_lines(
        lines_df, target, group, ["text", "vec"], str(tmp_path / "refused")
    )
    assert dict(rejected_df.select("payload", "reason").collect()) == dict(
        list(payloads.items())[1:]
    )
    assert collect_items(target.read(group)) == [
        Item(2**53 + 1, None, at=None, extra='{"n":1.50}')
    ]


def test_packing_preserves_existing_members_and_quarantines_invalid_json(
    spark, target, tmp_path
):
    items = [
        Item(1, 'a"\n', (1.5, None), extra='{"text":1,"n":1.000000000000000000001}'),
        Item(2, None, None, extra='{"text":1}'),
        Item(3, None, None, extra='{"cut":'),
    ]
    quarantine_path = str(tmp_path / "unreadable")
    group = reshape.copy_packed(
        table(spark, items), target, "id", ["text", "vec"], quarantine_path
    )
    assert list(group.columns) == ["id", "at", "extra"]
    assert [parse(row.extra) for row in target.read(group).sort("id").collect()] == [
        {"n": "1.000000000000000000001", "text": 'a"\n', "vec": ["1.5", None]},
        {"text": "1"},
        {},
    ]
    assert spark.read.parquet(quarantine_path).select("id", "extra").collect() == [
        (3, '{"cut":')
    ]


def test_promotes_only_members_matching_target_type(spark):
    texts = ['{"a.n":1,"a.n":2,"s":null}', '{"a.n": 2.0}', "[1", None]
    df = table(spark, [Item(i, extra=text) for i, text in enumerate(texts)])
    promoted_df = dynamic_fields.promote_fields(df, {"a.n": "int", "s": "string"}).sort(
        "id"
    )
    assert promoted_df.select("`a.n`", "s", "extra").collect() == [
        (2, None, '{"s":null}'),
        *((None, None, text) for text in texts[1:]),
    ]
    with pytest.raises(ValueError, match="already have the column text"):
        dynamic_fields.promote_fields(df, {"Text": "string"})


def test_merge_keeps_latest_row_including_nulls(spark, target):
    items = [Item(1, "old"), Item(1, "c", at=day(1), db_name="c")]
    items += [Item(1, None, at=day(1), db_name="b"), Item(1, "timeless", at=None)]
    group = reshape.merge_latest(table(spark, items), target, "id", "at", "all")
    merged_df = target.read(group).select(
        "db_name", "source_db", "text", "n_candidates"
    )
    assert merged_df.collect() == [("all", "b", None, 4)]


def test_reshape_rejects_existing_collections(spark, target):
    populate_store(target, GROUP, [])
    with pytest.raises(PreflightError, match="a.x exists"):
        reshape.copy_to_new_collections(table(spark, [Item(1)]), target, "id")


def test_reshape_preserves_collection_definition(spark, target, tmp_path):
    indexes = (Index("by_vec", "vec"), Index("by_text", "text"))
    original = collection(alias_names=("main",), index_defs=indexes).with_partition_key(
        "text", 4
    )
    df = table(spark, [Item(1, extra='{"n":1}')])
    (promoted,) = reshape.copy_promoted(df, target, "id", {"n": "int"}, [original])
    assert set(promoted.field_defs) == {*original.field_defs, Field("n", "int")}
    assert (
        replace(promoted, field_defs=original.field_defs, columns=original.columns)
        == original
    )

    other_store = FolderStore(spark, tmp_path / "other")
    quarantine_path = str(tmp_path / "unreadable")
    (packed,) = reshape.copy_packed(
        df, other_store, "id", ["text"], quarantine_path, [original]
    )
    assert (packed.index_defs, packed.alias_names) == (indexes[:1], ("main",))
    assert (packed.partition_key, packed.num_partitions, packed.enable_dynamic) == (
        None,
        1,
        True,
    )
