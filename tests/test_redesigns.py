"""Tests for copying into collections whose schema, partitioning or keys differ from the source."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.comparing import assert_matches_sql
from tests.json_model import parse
from tests.samples import (
    FIELDS,
    GROUP,
    Item,
    MemorySource,
    collection,
    populate_store,
    collect_items,
    table,
)
from vecferry import Field, Name, PreflightError
from vecferry.catalog import PLACEMENT_COLUMNS
from vecferry.jobs.definitions import ensure_collections
from vecferry.jobs.intake import copy_with_schema_mapping
from vecferry.jobs.split import copy_splitting_hot_values
from vecferry.operators.field_mapping import convert_columns, match_columns
from vecferry.operators.keys import translate_keys
from vecferry.operators.reconcile import pair_reassigned_keys
from vecferry.queries import redesigns, redesigns_sql


@pytest.mark.parametrize(
    ("old", "new", "renames", "expected"),
    [
        (["a", "b"], ["B", "a", "c"], {}, {"a": "a", "B": "b"}),
        (["a", "b"], ["a", "b"], {"a": "b", "b": "a"}, {"a": "b", "b": "a"}),
        (["a", "b"], ["b"], {"a": "b"}, {"b": "a"}),
        (["ab", "Ab"], ["AB"], {}, {}),
        (["a"], ["A", "a"], {}, {"a": "a"}),
    ],
)
def test_source_column_maps_to_at_most_one_target_column(old, new, renames, expected):
    assert match_columns(old, new, renames) == expected


@pytest.mark.parametrize(
    ("new_type", "kept", "lost"),
    [
        ("double", "12.34BD", "1234567890123456789.5BD"),
        ("double", "9007199254740992L", "9007199254740993L"),
        ("tinyint", "-128", "128"),
        ("int", "'1'", "'01'"),
        ("array<float>", "array(0.5D, NULL, double('nan'))", "array(0.1D)"),
        ("map<string,int>", "map('a', '1')", "map('a', 'one')"),
        (
            "date",
            "TIMESTAMP_NTZ '2025-01-01'",
            "TIMESTAMP_NTZ '2025-01-01 00:00:00.000001'",
        ),
    ],
)
def test_cast_is_lossy_unless_value_round_trips(spark, new_type, kept, lost):
    values_expr = f"explode(array({kept}, {lost}, NULL)) AS `v.1`"
    df = table(spark, [Item(1)]).selectExpr(*PLACEMENT_COLUMNS, values_expr)
    converted_df = convert_columns(df, {"v.1": new_type}, {})
    assert converted_df.dtypes[-1] == ("v.1", new_type)
    assert [row["_loses_value"] for row in converted_df.collect()] == [
        False,
        True,
        False,
    ]


def test_schema_mapping_copies_valid_rows_and_quarantines_rejects_intact(
    spark, target, tmp_path
):
    fields = (
        Field("ID", "int", is_primary=True),
        Field("title", "string", is_nullable=False),
        Field("vec", "array<double>", dim=2),
        Field("added", "string"),
    )
    ensure_collections(target, [collection(field_defs=fields)])
    items = [
        Item(1, at=None, extra="{"),
        Item(2**31, at=None),
        Item(3),
        Item(4, None, at=None),
    ]
    source = MemorySource(spark, GROUP, items)
    name = Name("a", "x")
    rejected_df = copy_with_schema_mapping(
        source, target, [name], str(tmp_path / "refused"), {"text": "title"}
    )
    assert [row[3:] for row in target.table(name).collect()] == [
        (1, "t", [1, 2], None, "{")
    ]
    rejected_rows = [(parse(row.row), row.reason) for row in rejected_df.collect()]
    assert {row["id"]: (reason, row["at"]) for row, reason in rejected_rows} == {
        str(2**31): ("lost_value", None),
        "3": ("lost_value", "2025-01-01T00:00:00.000000"),
        "4": ("null_value", None),
    }


def test_schema_adaptation_reports_outcome_for_every_row(spark, data_dir):
    outcomes_df = redesigns.adapt_to_differing_fields(spark, data_dir)
    assert_matches_sql(outcomes_df, data_dir, redesigns_sql.SCHEMA_ADAPTATION_OUTCOMES)


def test_hot_values_are_routed_to_dedicated_collections(spark, target):
    shared_collection = collection(alias_names=("main",)).with_partition_key("text", 4)
    key_values = ["big"] * 3 + ["", "Big"] * 2 + [None] * 2 + ["small"]
    items = [Item(1, value) for value in key_values]
    source = MemorySource(spark, [shared_collection], items)
    routes_df = copy_splitting_hot_values(source, target, source.groups()[0], share=0.2)
    collection_by_key = dict(routes_df.select("key_value", "moved_to").collect())
    assert collection_by_key == {"big": "x_1", "": "x_2", "Big": "x_3"}
    expected = [
        item._replace(collection_name=collection_by_key.get(item.text, "x"))
        for item in items
    ]
    assert Counter(collect_items(target.read(target.groups()[0]))) == Counter(expected)
    assert target.resolve_alias("a", "main") == shared_collection.name


def test_split_fails_on_collection_name_collision(spark, target):
    fields = tuple(replace(f, is_partition_key=f.field_name == "text") for f in FIELDS)
    source = MemorySource(spark, [collection(field_defs=fields)], [Item(1)])
    populate_store(target, [collection("a.x_1")], [])
    with pytest.raises(PreflightError, match="a.x_1 exists"):
        copy_splitting_hot_values(source, target, source.groups()[0])
    assert list(target.collections()) == [Name("a", "x_1")]


def test_translates_only_unambiguously_matched_keys(spark):
    group = replace(GROUP, collections=(collection(auto_id=True),))
    source_rows = [
        (1, "one"),
        (2, "twin"),
        (3, "twin"),
        (4, "lost"),
        (5, "first"),
        (5, "second"),
    ]
    target_rows = [
        (11, "one"),
        (12, "twin"),
        (13, "twin"),
        (15, "first"),
        (16, "stray"),
    ]
    input_dfs = (
        table(spark, [Item(*row) for row in rows])
        for rows in (source_rows, target_rows)
    )
    references_df = table(spark, [Item(key) for key in (1, 1, 2, 4, 5, 16)])
    translated_df = translate_keys(
        references_df, pair_reassigned_keys(*input_dfs, group), "id"
    )
    assert translated_df.sort("id").select("id", "new_id", "status").collect() == [
        (1, 11, "translated"),
        (1, 11, "translated"),
        (2, None, "ambiguous"),
        (4, None, "not_copied"),
        (5, None, "ambiguous"),
        (16, None, "unknown"),
    ]
