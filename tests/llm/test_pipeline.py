from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, prose, table
from vecferry.runtime.frames import create_local_dataframe
from vecferry.runtime.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose("item", 30)


def make_document_rows(texts):
    return [
        (i, text, "en", f"s{(i or 0) % 2}", text and len(text) or None)
        for i, text in texts
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus of clean documents (IDs 0-99) plus one to trigger each stage (IDs 100+)."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(i, 200) for i in range(100)]
    texts += [
        prose(100).replace(" ", "### "),
        apply_random_edits(texts[0], 1, 0),
        f"{prose(102)} {BENCHMARK_ITEM}",
    ]
    # Fake credential for testing.
    texts.append(f"{prose(103)} password=not-a-real-one")
    tables = {
        "documents": (make_document_rows(enumerate(texts)), DOCS_SCHEMA),
        "labels": (
            [(i, 1, 0) for i in range(100)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_local_dataframe(spark, rows, schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    counts_by_id = Counter(row.doc_id for row in mixed_rows)
    # Odd IDs belong to the source with weight 2, which is sampled for more than one full epoch.
    assert {i for i in counts_by_id if i % 2} == {*range(1, 100, 2), 103}
    assert {i for i in counts_by_id if i % 2 == 0} < set(range(0, 100, 2))
    assert {row.epoch for row in mixed_rows} == set(counts_by_id.values()) == {1, 2}
    assert all(
        row.n_chars == len(row.text) and "password" not in row.text
        for row in mixed_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = make_document_rows(
        [*enumerate(EDGE_CASE_TEXTS), (None, prose(1)), (50, prose(2)), (50, prose(2))]
    )
    docs_df = materialize(
        table(spark, [*rows, (51, prose(3), None, None, None)], DOCS_SCHEMA)
    )
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "source_mix":
        assert result_df.columns == [*docs_df.columns, "epoch"]
        assert (
            {51} <= {row.doc_id for row in result_df.collect()} <= {3, 4, 5, 6, 50, 51}
        )
    else:
        expected_df = (
            docs_df.where("doc_id >= 50") if name == "quality_rules" else docs_df
        )
        assert result_df.dtypes == docs_df.dtypes and Counter(
            result_df.collect()
        ) == Counter(expected_df.collect())
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
