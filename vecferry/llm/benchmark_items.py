"""Encode benchmark items as passages of term IDs and verify candidate matches against them."""

import math
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecferry.llm.arrays import lookup_sorted, concat_ranges, sum_by_key
from vecferry.llm.latent import FIRST_TERM, OTHER_WORD, PADDING
from vecferry.llm.words import Words

# Items are split evenly into passages whose word positions fit in a 64-bit mask.
MAX_QUERY_WORDS = 64
# An item with no answer is treated as a completion task, with this many final words as the answer.
_TRAILING_WORDS = 5
# Terms are bucketed by these low bits to compute a fast upper bound on the match length.
_FOLD_MASK = 1023

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class BenchmarkItems:
    """Benchmark items encoded as query ``passages``, with ``lengths``, ``item_ids`` and answers.

    The vocabulary is limited to words in the items, as no other word can count towards a match.
    Items shorter than ``min_words`` produce no passages.
    """

    def __init__(self, items: pa.Table, min_words: int = 1):
        texts, answers = (
            _tokenize_normalized(items[c].combine_chunks()) for c in ("text", "answer")
        )
        self._words = pa.array(np.union1d(texts.hashes(), answers.hashes()))
        self.n_terms = FIRST_TERM + len(self._words)
        self.dtype = np.min_scalar_type(max(self.n_terms, _FOLD_MASK))

        self.item_ids, self._answers, chunks = [], [], []
        for item_id, text, answer in zip(
            items["item_id"], *map(self._split, (texts, answers))
        ):
            if len(text) >= max(min_words, 1):
                for chunk in np.array_split(
                    text, math.ceil(len(text) / MAX_QUERY_WORDS)
                ):
                    chunks.append(chunk)
                    self.item_ids.append(item_id.as_py())
                    self._answers.append(
                        answer if len(answer) else text[-_TRAILING_WORDS:]
                    )
        self.lengths = np.array([len(chunk) for chunk in chunks], np.int64)
        self.passages = np.full((len(chunks), MAX_QUERY_WORDS), PADDING, self.dtype)
        for passage, chunk in zip(self.passages, chunks):
            passage[: len(chunk)] = chunk

        query_ids, positions = np.nonzero(self.passages)
        terms = self.passages[query_ids, positions]
        bits = np.uint64(1) << positions.astype(np.uint64)
        self._positions = sum_by_key(query_ids * self.n_terms + terms, bits)
        self._folded_positions = np.zeros((len(chunks), _FOLD_MASK + 1), np.uint64)
        np.bitwise_or.at(self._folded_positions, (query_ids, terms & _FOLD_MASK), bits)

    def encode(self, texts: pa.Array, pad_multiple: int) -> list[bytes]:
        """Encode each text as term IDs, padded to a multiple of ``pad_multiple`` terms."""
        words = _tokenize_normalized(texts)
        sizes = -(-words.counts // pad_multiple) * pad_multiple
        ends = np.cumsum(sizes)
        padded = np.full(sizes.sum(), PADDING, self.dtype)
        padded[concat_ranges(ends - sizes, words.counts)] = self._terms(words)
        return [padded[end - size : end].tobytes() for size, end in zip(sizes, ends)]

    def common_lengths(self, query_ids: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return the longest common subsequence length of each query and its ``regions`` column."""
        return _lcs_lengths(
            lookup_sorted(*self._positions, query_ids * self.n_terms + regions)
        )

    def common_length_bounds(
        self, query_ids: np.ndarray, regions: np.ndarray
    ) -> np.ndarray:
        """Return upper bounds on ``common_lengths`` that are several times faster to compute."""
        row_offsets = query_ids * (_FOLD_MASK + 1)
        bucket_masks = self._folded_positions
        return _lcs_lengths(
            bucket_masks.take(row_offsets + (terms & _FOLD_MASK)) for terms in regions
        )

    def has_answer(self, query_id: int, terms: np.ndarray) -> bool:
        """Return whether ``terms`` contains the exact answer to the query's benchmark item."""
        answer = self._answers[query_id]
        if len(terms) < len(answer):
            return False
        windows = np.lib.stride_tricks.sliding_window_view(terms, len(answer))
        return bool((windows == answer).all(axis=1).any())

    def _terms(self, words: Words) -> np.ndarray:
        indices = pc.index_in(words.hashes(), self._words).fill_null(
            OTHER_WORD - FIRST_TERM
        )
        return (indices.to_numpy() + FIRST_TERM).astype(self.dtype)

    def _split(self, words: Words) -> Sequence[np.ndarray]:
        return np.split(self._terms(words), words.firsts[1:])


def _lcs_lengths(match_masks: Iterable[np.ndarray]) -> np.ndarray:
    """Compute LCS lengths from bitmasks of each term's query positions (Crochemore et al., 2001)."""
    unmatched = np.uint64(2**64 - 1)
    for mask in match_masks:
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched).astype(np.int64)


def _tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase and tokenize texts, treating punctuation and symbols as separators."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return Words(normalized, _PUNCTUATION_TO_SPACE)
