"""N-gram keys and compact packet encoding for vocabularies of any size.

N-grams are stored as arrays with one row per position and one column per n-gram. The last row is
the predicted token; a trigram (u, v, w) is stored as rows v, u, w. A frequent word's token is its
vocabulary ID. A rare word's token holds a 42-bit hash of the word in the high bits and a short
code in the low bits: the ``IS_RARE`` flag plus the ID of its language's rare-word placeholder.
"""

from functools import reduce

import numpy as np

from vecferry.llm import arrays

CODE_BITS = 21
IS_RARE = 1 << CODE_BITS - 1

_CODE_MASK = 2**CODE_BITS - 1


def token_indices(tokens: np.ndarray) -> np.ndarray:
    """Return each token's vocabulary index. Rare words map to their placeholder's index."""
    return tokens & IS_RARE - 1


def last_bigram(trigrams: np.ndarray) -> np.ndarray:
    """Return the trailing bigram (v, w) of each trigram."""
    return trigrams[::2]


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's key: its bit-packed codes, or a negative hash if it has a rare word."""
    keys = _pack_codes(ngrams)
    rare_indices = np.flatnonzero((ngrams >= IS_RARE).any(axis=0))
    rare_ngrams = ngrams.take(rare_indices, axis=1).view(np.uint64)
    hashes = reduce(lambda acc, tokens: arrays.splitmix64(acc + tokens), rare_ngrams, 0)
    keys[rare_indices] = (hashes | 1 << 63).view(np.int64)
    return keys


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams sorted by key, and each input n-gram's index into them."""
    keys, inverse = np.unique(ngram_keys(ngrams), return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), inverse


def count_ngrams(
    ngrams: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``distinct`` n-grams and their counts, or their summed ``weights`` if given."""
    unique_ngrams, inverse = distinct(ngrams)
    return unique_ngrams, np.bincount(inverse, weights).astype(np.int64)


def compress_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each n-gram's codes into one integer and return the rare-word hashes separately."""
    return _pack_codes(ngrams), ngrams[ngrams >= IS_RARE] >> CODE_BITS


def decompress_ngrams(codes: np.ndarray, hashes: np.ndarray, order: int) -> np.ndarray:
    """Reconstruct n-grams from the output of ``compress_ngrams``."""
    ngrams = codes >> CODE_BITS * np.arange(order)[::-1, None]
    ngrams &= _CODE_MASK
    ngrams[ngrams >= IS_RARE] |= hashes << CODE_BITS
    return ngrams


def _pack_codes(ngrams: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, tokens: acc << CODE_BITS | tokens & _CODE_MASK, ngrams, 0)
