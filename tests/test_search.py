import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.samples import INF, NAN, Item, table
from vecferry.operators.scoring import best_in_batches
from vecferry.operators.search import nearest_keys, search_parity
from vecferry.runtime.frames import create_local_dataframe

PROBES_SCHEMA = (
    "probe_id bigint, db_name string, collection_name string, metric string,"
    " query_vector array<float>"
)


def compute_reference_score(metric, vector, query):
    if not vector or len(vector) != len(query):
        return None
    if not all(x is not None and math.isfinite(x) for x in (*vector, *query)):
        return None
    dot_product = sum(a * b for a, b in zip(vector, query))
    norm_product = math.sqrt(sum(a * a for a in vector)) * math.sqrt(
        sum(b * b for b in query)
    )
    return {
        "IP": dot_product,
        "COSINE": dot_product / norm_product if norm_product else None,
        "L2": sum((a - b) ** 2 for a, b in zip(vector, query)),
    }.get(metric)


@pytest.mark.parametrize(("key", "probes_per_scan"), [("id", 1000), ("text", 8)])
def test_search_matches_brute_force(spark, configure, key, probes_per_scan):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    choice = random.Random(3).choice
    values = [-2.0, -1.0, 0.0, 0.0, 1.0, 2.0]
    vectors = [(choice(values), choice(values)) for _ in range(300)]
    vectors += [None, (), (1.0,), (NAN, 1.0), (INF, 1.0), (None, 1.0)]
    items = [
        Item(n := choice(range(60)), str(n), v, collection_name=choice("xy"))
        for v in vectors
    ]
    queries = [(1.0, -2.0), (0.0, 0.0), (3.0,), (), (NAN, 1.0), (None, 1.0)]
    searches = [
        (metric, query) for metric in ("IP", "COSINE", "L2", "l2") for query in queries
    ]
    probes = [(probe_id, "a", "x", *search) for probe_id, search in enumerate(searches)]

    expected = []
    for probe_id, (metric, query) in enumerate(searches):
        sign, best_scores = 1 if metric == "L2" else -1, {}
        for item in items:
            score = compute_reference_score(metric, item.vec, query)
            if item.collection_name == "x" and score is not None:
                best_scores[getattr(item, key)] = min(
                    sign * score, best_scores.get(getattr(item, key), INF)
                )
        nearest = sorted(best_scores, key=lambda k: (best_scores[k], k))[:5]
        expected += [
            (probe_id, "s", rank, k, sign * best_scores[k])
            for rank, k in enumerate(nearest, start=1)
        ]

    probes = create_local_dataframe(spark, probes, PROBES_SCHEMA)
    result = nearest_keys(
        {"s": table(spark, items)}, probes, key, "vec", 5, probes_per_scan
    )
    assert_same_rows(result.collect(), expected)


def test_search_parity_is_empty_without_probes(spark):
    df = table(spark, [Item(1)])
    assert search_parity(
        df, df, create_local_dataframe(spark, [], PROBES_SCHEMA), "id", "vec"
    ).isEmpty()


def test_task_emits_only_top_k_keys_across_batches():
    batches = [
        pa.record_batch(
            {"lane": [0] * 4, "key": [9 - i, 20, 21, 22], "vector": [[1.0]] * 4}
        )
        for i in range(6)
    ]
    (top_k,) = best_in_batches(batches, {0: [(7, "IP", np.ones(1))]}, k=3)
    assert top_k["key"].to_pylist() == [4, 5, 6]
