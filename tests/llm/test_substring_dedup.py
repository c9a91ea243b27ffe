import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    table,
    words,
)
from vecferry.llm import queries, queries_sql, super_kmers
from vecferry.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(docs, width):
    """Return the words remaining in each document after removing repeated windows."""
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(docs):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        words_by_id[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return words_by_id


@pytest.mark.parametrize("width", [1, 7, 20])
def test_dedup_matches_brute_force(spark, width):
    rng = random.Random(0)
    shared_text = prose("shared", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(i, 30)}\n{apply_random_edits(shared_text, i % 3, i)}"
            for i in range(30)
        ),
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(5)]
    texts += [
        shared_text.upper(),
        shared_text.replace(" ", "\t\n"),
        " ".join(words(shared_text)[: width - 1]),
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window_words=width)
    )
    for doc_id, expected_words in brute_force_dedup(enumerate(texts), width).items():
        row = rows_by_id[doc_id]
        n_words = len(words(texts[doc_id]))
        assert (row.n_words, row.n_removed, words(row.text)) == (
            n_words,
            n_words - len(expected_words),
            expected_words,
        )
        assert row.n_removed or row.text == texts[doc_id]


def test_preserves_whitespace_and_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b c"),
        (-4, "a b c"),
        (-4, "a b c"),
        (2, " x\na b c\n\ny\tz "),
        (2, "q r s"),
    ]
    result_df = remove_repeated_passages(table(spark, rows), window_words=3).select(
        "doc_id", "text"
    )
    expected = {(None, ""): 1, (-4, "a b c"): 2, (2, " x\ny\tz "): 1, (2, "q r s"): 1}
    assert Counter(result_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def build_packets(texts, is_overloaded, first_id=0):
    ids = np.arange(first_id, first_id + len(texts))
    batch = pa.record_batch(
        {"key_id": ids, "key_version": ids.astype(np.int32), "text": texts}
    )
    routed_batches = super_kmers.cut_and_route(
        [batch], 5, len(is_overloaded), is_overloaded
    )
    return pa.Table.from_batches(routed_batches)


def test_windows_in_skewed_bucket_are_redistributed():
    texts = [
        f"{prose(i, 1)}{i} one common four words {i}{prose(-i, 1)}" for i in range(2000)
    ]

    def measure_skew(is_overloaded):
        sizes = np.array(
            [len(p) for p in build_packets(texts, is_overloaded)["packet"].to_pylist()]
        )
        return sizes.max() / sizes.sum(), sizes == sizes.max()

    initial_max_share, is_largest = measure_skew(np.zeros(20, bool))
    assert initial_max_share > 0.3 and measure_skew(is_largest)[0] < 0.1


def test_deduplicates_across_tasks_while_reading_bucket(monkeypatch):
    monkeypatch.setattr(super_kmers, "_HELD_BYTES", 100)
    bucket = [
        build_packets([prose(0, 50)], np.zeros(1, bool), i).to_batches()[0]
        for i in (3, 2, 1, 4)
    ]
    repeats = pa.Table.from_batches(super_kmers.find_repeats(bucket, 5))
    totals = repeats.group_by("key_id").aggregate([("n_windows", "sum")]).to_pydict()
    assert dict(zip(*totals.values())) == {2: 46, 3: 46, 4: 46}


def test_repeated_passages_query_end_to_end(spark, data_dir):
    result_df = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.TEXTS_WITHOUT_REPEATS)
