"""Vector search scoring over the Arrow batches of a single task.

This is the only part of a migration that runs in Python workers. The module is pickled by value
and shipped with the job, so it must not import the rest of the package.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

METRICS = ("COSINE", "IP", "L2")

# A search query: (probe ID, metric, query vector).
Probe = tuple[int, str, np.ndarray]


def best_in_batches(
    batches: Iterable[pa.RecordBatch], lanes: Mapping[int, list[Probe]], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` keys for each probe from batches of ``lane, key, vector``.

    A lane identifies a collection and vector dimension; ``lanes`` maps each one to its probes.
    Any key in the global top ``k`` is also in the top ``k`` of the task holding its best row, so
    each task only needs to keep its local top ``k`` and emit it after the last batch.
    """
    top_k: dict[tuple[int, str], dict] = {}
    for batch in batches:
        key_type = batch["key"].type
        lane_ids = batch["lane"].to_numpy()
        for lane_id in np.unique(lane_ids):
            rows = batch.filter(lane_ids == lane_id).sort_by("key")
            matrix = (
                rows["vector"]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(len(rows), -1)
            )
            norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
            _, key_offsets = np.unique(
                rows["key"].to_numpy(zero_copy_only=False), return_index=True
            )
            for probe_id, metric, query in lanes[lane_id]:
                costs = np.minimum.reduceat(
                    _compute_costs(matrix, norms, query, metric), key_offsets
                )
                indices = _top_k_indices(costs, k)
                candidates = zip(
                    rows["key"].take(key_offsets[indices]).to_pylist(), costs[indices]
                )
                top_k[probe_id, metric] = _merge_top_k(
                    top_k.get((probe_id, metric), {}), candidates, k
                )
    for (probe_id, metric), cost_by_key in top_k.items():
        costs = np.array(list(cost_by_key.values()))
        yield pa.record_batch(
            {
                "probe_id": np.full(len(costs), probe_id, dtype=np.int64),
                "key": pa.array(list(cost_by_key), key_type),
                "cost": costs,
                "score": costs if metric == "L2" else -costs,
            }
        )


def _top_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest finite costs, breaking ties by lowest index."""
    threshold = np.partition(costs, k - 1)[k - 1] if len(costs) > k else np.inf
    indices = np.flatnonzero((costs <= threshold) & np.isfinite(costs))
    return indices[np.argsort(costs[indices], kind="stable")[:k]]


def _merge_top_k(cost_by_key: dict, candidates: Iterable[tuple], k: int) -> dict:
    for key, cost in candidates:
        cost_by_key[key] = min(cost, cost_by_key.get(key, np.inf))
    return dict(sorted(cost_by_key.items(), key=lambda entry: entry[::-1])[:k])


def _compute_costs(
    matrix: np.ndarray, norms: np.ndarray, query: np.ndarray, metric: str
) -> np.ndarray:
    """Return each row's score as a cost (lower is better), or infinity if it is undefined.

    ``einsum`` sums every row in the same order, so identical vectors get identical costs. Matrix
    multiplication does not guarantee this.
    """
    if metric == "L2":
        diffs = matrix - query
        return np.einsum("ij,ij->i", diffs, diffs)
    dot_products = np.einsum("ij,j->i", matrix, query)
    if metric == "IP":
        return -dot_products
    scale = norms * np.sqrt(query @ query)
    return np.divide(
        -dot_products, scale, out=np.full(len(scale), np.inf), where=scale > 0
    )
