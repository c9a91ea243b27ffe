"""NumPy helpers for the work inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier that spreads small numbers over all 64 bits.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``max_bytes`` in ``column``. No row is cut."""
    for batch in batches:
        for start, end in block_bounds(batch[column], max_bytes):
            yield batch.slice(start, end - start)


def block_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of strings that hold ``max_bytes`` plus at most one string each."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    block_of_row = (np.cumsum(sizes) - sizes) // max_bytes
    return pairwise([*run_starts(block_of_row).tolist(), len(values)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the row before."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sum_by_key(
    keys: np.ndarray, amounts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their amounts or else their number."""
    if amounts is None:
        keys = np.sort(keys)
        starts, lengths = find_runs(keys)
        return keys[starts], lengths
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(amounts[order], starts)


def lookup_sorted(
    sorted_keys: np.ndarray,
    values: np.ndarray,
    wanted: np.ndarray,
    default: np.ndarray | float = 0,
) -> np.ndarray:
    """The value of each wanted key, or ``default`` where there is no such key."""
    if not len(sorted_keys):
        return np.full(wanted.shape, default, values.dtype)
    places = np.searchsorted(sorted_keys, wanted).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[places] == wanted, values[places], default)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every bit affects all others (SplitMix64)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """One value for each ``width`` consecutive ones, by combining halves that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive hashes, in their order."""
    return sliding_reduce(
        hashes, width, lambda left, right: splitmix64(left) + right * GOLDEN_RATIO
    )
