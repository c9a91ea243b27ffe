import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    table,
    words,
)
from vecferry.llm import latent, queries
from vecferry.llm.benchmark_items import BenchmarkItems
from vecferry.llm.decontamination import SearchConfig, find_benchmark_leaks
from vecferry.llm.recipes import read_table

ITEMS_SCHEMA = "item_id long, text string, solution string"


def embed_passage(passage, seed):
    return f"{prose(f'before{seed}', 20 + seed)} {passage} {prose(f'after{seed}', 40)}"


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 8000])
def test_detects_exact_and_paraphrased_items_without_false_positives(
    spark, slice_bytes
):
    items = [prose(f"item{i}", 20 + i) for i in range(40)] + [prose("long", 300)]
    reformatted = [item.upper().replace(" ", ",\n“") for item in items]
    paraphrased = [apply_random_edits(item, len(words(item)) // 5, 0) for item in items]
    leaks = [
        embed_passage(text, i)
        for i, text in enumerate(items + reformatted + paraphrased)
    ]
    clean_texts = [
        embed_passage(" ".join(words(item)[-7:]), i) for i, item in enumerate(items)
    ]
    clean_texts += [embed_passage(" ".join(sorted(words(item))), 0) for item in items]
    docs = make_documents_df(
        spark, [*leaks, *clean_texts, *EDGE_CASE_TEXTS, "too short to search"]
    )
    edge_case_items = [None, "", "too short to search"]
    benchmark = table(
        spark,
        [(i, text, None) for i, text in enumerate(items + edge_case_items)],
        ITEMS_SCHEMA,
    )
    matches = find_benchmark_leaks(docs, benchmark, slice_bytes=slice_bytes).collect()
    assert sorted(row[:2] for row in matches) == [
        (i, i % len(items)) for i in range(len(leaks))
    ]
    assert all((row.overlap == 1) == (row.doc_id < 2 * len(items)) for row in matches)


def test_loose_paraphrase_matches_only_with_answer(spark):
    question = prose("question", 40)
    paraphrase = apply_random_edits(question, 16, 0)
    rows = [
        (1, embed_passage(f"{paraphrase} It is: Forty-two!", 1)),
        (2, embed_passage(f"{paraphrase} forty three", 2)),
    ]
    rows += [(None, question), (3, question), (3, question)]
    benchmark = table(spark, [(None, question, "forty two")] * 2, ITEMS_SCHEMA)
    matches = collect_by_id(
        find_benchmark_leaks(table(spark, rows), benchmark, answer="solution")
    )
    actual = {doc_id: (row.overlap, row.has_answer) for doc_id, row in matches.items()}
    assert actual == {1: (0.6, True), 3: (1, False), None: (1, False)}


def collect_contaminated_pairs(spark, texts, items, **options):
    benchmark = table(
        spark, [(i, text, None) for i, text in enumerate(items)], ITEMS_SCHEMA
    )
    matches_df = find_benchmark_leaks(
        make_documents_df(spark, texts), benchmark, **options
    )
    return {row[:2] for row in matches_df.collect()}


def test_scans_texts_once_for_thousands_of_items(spark, written):
    items = [prose(f"item{i}", 15 + i % 50) for i in range(2000)]
    leaks = [
        embed_passage(
            apply_random_edits(items[i], i % 2 * len(words(items[i])) // 5, 0), i
        )
        for i in range(200)
    ]
    assert collect_contaminated_pairs(spark, leaks, items) == {
        (i, i) for i in range(200)
    }
    assert sum(df.columns == ["doc_id", "terms"] for df in written) == 1


def test_detects_templated_and_heavily_duplicated_items(spark):
    items = [f"{prose('template', 30)} {prose(f'item{i}', 4)}" for i in range(300)]
    items.append(prose("copied", 60))
    leaks = [embed_passage(items[i], i) for i in range(40)] + [
        embed_passage(items[-1], i) for i in range(40)
    ]
    leaks += leaks[-1:] * 200
    expected = {(i, i if i < 40 else 300) for i in range(len(leaks))}
    assert collect_contaminated_pairs(spark, leaks, items) >= expected


def test_chunks_long_items_and_matches_short_items_when_configured(spark):
    long_item_words = words(prose("book", 7000))
    short_item = "fakalo surtavo pregon dihufa"
    leaks = [
        embed_passage(" ".join(long_item_words[start : start + 130]), 0)
        for start in range(0, 6900, 229)
    ]
    options = {"search": SearchConfig(min_item_words=4), "slice_bytes": 30_000}
    matches = collect_contaminated_pairs(
        spark,
        [embed_passage(short_item, 1), *leaks],
        [short_item, " ".join(long_item_words)],
        **options,
    )
    assert matches == {(0, 0), *((i + 1, 1) for i in range(len(leaks)))}


def test_empty_corpus_or_benchmark(spark):
    benchmark = table(spark, [(0, prose(0), None)], ITEMS_SCHEMA)
    assert find_benchmark_leaks(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        find_benchmark_leaks(
            make_documents_df(spark, [prose(0)]), benchmark.limit(0)
        ).collect()
        == []
    )


def test_lcs_lengths_match_dynamic_programming_reference():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=n)) for n in (8, 31, 63, 64)]
    items = BenchmarkItems(
        pa.table({"item_id": range(4), "text": texts, "answer": [""] * 4})
    )
    regions = (
        np.random.default_rng(0)
        .integers(items.n_terms, size=(90, 40))
        .astype(items.dtype)
    )
    query_ids = np.arange(40) % 4
    expected = [
        lcs_length(items.passages[query_id][: items.lengths[query_id]], region)
        for query_id, region in zip(query_ids, regions.T)
    ]
    assert items.common_lengths(query_ids, regions).tolist() == expected
    assert (items.common_length_bounds(query_ids, regions) >= expected).all()


def test_randomized_svd_approximates_exact_svd():
    rng = np.random.default_rng(0)
    topics = rng.integers(6, size=(500, 1))
    passages = latent.FIRST_TERM + 10 * topics + rng.integers(10, size=(500, 32))
    counts = np.stack([np.bincount(passage, minlength=62) for passage in passages])
    frequencies = latent.passage_frequencies(passages, 62)
    assert (
        frequencies[latent.FIRST_TERM :].tolist()
        == (counts > 0).sum(axis=0)[2:].tolist()
    )
    idf = latent.compute_idf(frequencies)
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    _, exact_values, exact_vectors = np.linalg.svd(tfidf, full_matrices=False)

    vectors, values = latent.randomized_svd(
        partial(latent.gram_product, passages, idf), 62, 6, 2
    )
    assert values == pytest.approx(exact_values[:6], rel=0.01)
    assert np.linalg.norm(exact_vectors[:6] @ vectors, axis=1) == pytest.approx(
        1, abs=0.01
    )


def test_benchmark_leaks_end_to_end(spark, data_dir):
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    normalized_items = [
        " ".join(re.findall(r"\w+", item.text.lower())) for item in items.collect()
    ]
    normalized_docs = {
        doc.doc_id: " ".join(re.findall(r"\w+", doc.text.lower()))
        for doc in docs.collect()
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, data_dir))
    expected = {
        i: any(item_text in text for item_text in normalized_items)
        for i, text in normalized_docs.items()
    }
    assert {i: row.contaminated for i, row in actual.items()} == expected and any(
        expected.values()
    )
