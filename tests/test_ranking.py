import itertools
import random
from collections import defaultdict

import pytest

from tests.samples import (
    Item,
    count_item_contents,
    day,
    collect_items,
    random_items,
    table,
)
from vecferry.operators.keys import with_dense_keys
from vecferry.operators.ranking import number_rows, running_total
from vecferry.runtime.frames import create_local_dataframe


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rows(spark):
    choice = random.Random(1).choice
    values = [
        (choice(["hot", "hot", "b", None]), choice([0, 0, i]), i) for i in range(600)
    ]
    return create_local_dataframe(spark, values, "grp string, rank int, serial int")


@pytest.mark.parametrize("order_by", [["rank"], []])
@pytest.mark.parametrize("few_groups", [True, False])
def test_row_numbers_are_consecutive_within_each_group(rows, order_by, few_groups):
    groups = defaultdict(list)
    for row in number_rows(rows, ["grp"], order_by, few_groups=few_groups).collect():
        groups[row.grp].append(row)
    assert sorted(row.serial for group in groups.values() for row in group) == list(
        range(600)
    )
    for group in groups.values():
        group.sort(key=lambda row: ([row[column] for column in order_by], row.row_no))
        assert [row.row_no for row in group] == list(range(1, len(group) + 1))
        assert {row.group_size for row in group} == {len(group)}


def test_running_totals_accumulate_across_partitions(rows):
    actual = (
        running_total(rows, ["grp"], ["serial"], "rank")
        .orderBy("grp", "serial")
        .collect()
    )
    assert len(actual) == 600
    for _, group in itertools.groupby(actual, key=lambda row: row.grp):
        amounts, totals = zip(*((row.rank, row.running_total) for row in group))
        assert tuple(itertools.accumulate(amounts)) == totals


def test_number_rows_handles_empty_input(rows):
    assert number_rows(rows.where("serial < 0"), ["grp"], ["rank"]).isEmpty()


def test_dense_keys_are_independent_of_input_order_and_partitioning(spark):
    items = [*random_items(1), Item(-5, at=day(1))]
    baseline_df, reordered_df = (
        with_dense_keys(df, "id", ["at", "id"])
        for df in (table(spark, items), table(spark, items[::-1]).repartition(3))
    )
    assert count_item_contents(collect_items(baseline_df)) == count_item_contents(
        collect_items(reordered_df)
    )
    last_row = (
        baseline_df.where("collection_name = 'x'").sort("id", ascending=False).first()
    )
    assert (last_row.old_id, last_row.id) == (
        -5,
        sum(item.collection_name == "x" for item in items),
    )
