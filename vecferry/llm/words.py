"""Tokenize text on ASCII whitespace, using Spark columns or arrays within tasks."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vecferry.llm.arrays import GOLDEN_RATIO, concat_ranges, splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = 0x20
# Hashing is vectorized in 8-byte blocks up to this length. Rare longer words are hashed one by one.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


class Words:
    """A tokenized batch of texts, with words stored as byte ranges in a single buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``firsts[t]``. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        texts = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(texts, empty, space).buffers()
        self._offsets = offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        self.data = b"".join([data[: offsets[-1]], b" " * 8])
        if translation_table:
            self.data = self.data.translate(translation_table)
        codes = np.frombuffer(self.data, np.uint8)
        self._in_word = (codes != _SPACE) & ((codes < 0x09) | (codes > 0x0D))
        word_bounds = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        text_bounds = np.searchsorted(self.starts, offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks and runs."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hasher = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            )
            hashes[word_idx] = int.from_bytes(hasher.digest(), "little")
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by a space, and their offsets plus the end offset."""
        codes = np.frombuffer(self.data, np.uint8).copy()
        codes[self.ends] = _SPACE
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        return codes[keep_mask].tobytes(), np.append(
            0, np.cumsum(self.ends - self.starts + 1)
        )

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts as bytes, removing the masked words and their trailing whitespace."""
        text_ends = self._offsets[1:] - 1
        removed_indices = np.flatnonzero(remove_mask)
        text_indices = np.searchsorted(text_ends, self.starts[removed_indices])
        next_starts = np.append(self.starts[1:], len(self.data))[removed_indices]
        lengths = (
            np.minimum(next_starts, text_ends[text_indices])
            - self.starts[removed_indices]
        )
        keep_mask = np.ones(self._offsets[-1], bool)
        keep_mask[text_ends] = keep_mask[
            concat_ranges(self.starts[removed_indices], lengths)
        ] = False
        sizes = (
            np.diff(self._offsets)
            - 1
            - np.bincount(text_indices, lengths, len(text_ends))
        )
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
        data = np.frombuffer(self.data, np.uint8, len(keep_mask))[keep_mask]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
