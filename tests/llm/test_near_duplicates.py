import random
import string
from collections import Counter, defaultdict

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
from vecferry.llm import queries, queries_sql
from vecferry.llm.components import connected_components
from vecferry.llm.near_duplicates import near_duplicate_groups, trees_for_recall

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts, width):
    """Return expected rows by id, using exact Jaccard similarity for all pairs sharing a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    parents = {}

    def find_root(doc_id):
        return doc_id if parents[doc_id] == doc_id else find_root(parents[doc_id])

    for doc_id, text in sorted(texts):
        tokens = words(text and text.translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        shingle_sets[doc_id], parents[doc_id] = {
            tuple(tokens[i : i + width]) for i in starts
        }, doc_id
        for other_id, n_shared in Counter(
            o for s in shingle_sets[doc_id] for o in inverted_index[s]
        ).items():
            if 100 * n_shared >= 80 * (
                len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - n_shared
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    return {
        i: (i, len(shingle_sets[i]), find_root(i), find_root(i) == i)
        for i in shingle_sets
    }


def test_groups_match_brute_force(spark):
    chain_words = words(prose("chain", 400))
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    random.Random(1).shuffle(chain_texts)
    # 84 and 83 of 104 words give Jaccard similarities of exactly 0.80 and 0.79.
    boundary_texts = [prose(seed, 104) for seed in range(60)]
    boundary_texts += [
        " ".join(words(text)[: 83 + i % 2]) for i, text in enumerate(boundary_texts)
    ]
    short_texts = [
        "One two",
        "one\nTWO",
        "two one",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a a",
        "a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain_texts,
        *boundary_texts,
        *short_texts,
        prose(0, 20_000),
    ]
    texts.append(apply_random_edits(texts[-1], 100, 0))
    actual = collect_by_id(near_duplicate_groups(make_documents_df(spark, texts)))
    assert actual == brute_force_near_duplicates(enumerate(texts), 5)


def test_large_cluster_with_outliers_matches_brute_force(spark):
    cluster = [
        apply_random_edits(prose("crowd"), 1 + seed % 5, seed) for seed in range(150)
    ]
    texts = [
        *cluster,
        *(apply_random_edits(text, 2, -i) for i, text in enumerate(cluster[:40])),
        *[cluster[0]] * 50,
    ]
    actual = collect_by_id(
        near_duplicate_groups(make_documents_df(spark, texts), tile_size=8)
    )
    assert actual == brute_force_near_duplicates(enumerate(texts), 5)


def test_variants_without_unique_shingles_split_to_max_depth(spark):
    rng = random.Random(0)
    parts = [prose(f"part{i}", 12) for i in range(20)]
    texts = [
        " ".join(parts[2 * i + (rng.random() < 0.3)] for i in range(10))
        for _ in range(90)
    ]
    actual = collect_by_id(
        near_duplicate_groups(
            make_documents_df(spark, texts), shingle_words=2, tile_size=2
        )
    )
    assert actual == brute_force_near_duplicates(enumerate(texts), 2)


def test_null_and_duplicate_ids(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (3, apply_random_edits(text_b, 1, 0)),
        (9, text_a),
        (7, None),
    ]
    groups_df = near_duplicate_groups(table(spark, rows)).drop("n_shingles")
    assert Counter(groups_df.collect()) == {
        (None, None, True): 1,
        (3, 3, True): 1,
        (5, 3, False): 3,
        (9, 3, False): 1,
        (7, 7, True): 1,
    }


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_long_path_forms_one_connected_component(spark):
    ids = random.Random(0).sample(range(-50, 50), 40)
    edges = table(
        spark, [*zip(ids, ids[1:]), (100, 101), (102, 102)], "doc_id long, root long"
    )
    expected = {i: min(ids) for i in ids if i != min(ids)} | {101: 100}
    assert dict(connected_components(edges).collect()) == expected


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert 1 == trees_for_recall(1, 0.99) < trees_for_recall(0.8, 0.99)
    assert (
        trees_for_recall(0.8, 0.99)
        < trees_for_recall(0.8, 0.999)
        < trees_for_recall(0.6, 0.999)
    )
    with pytest.raises(ValueError):
        trees_for_recall(0.8, 1)


def test_near_duplicates_end_to_end(spark, data_dir):
    groups_df = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(groups_df, data_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
