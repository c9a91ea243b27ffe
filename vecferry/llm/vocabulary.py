"""Build the language model vocabulary and encode texts as token trigrams.

Each language has its own tokens, so one n-gram table can store all models without mixing them.
Only frequent words get compact token ids. All other words are represented by their hash, so the
vocabulary size affects shuffle size but not counts or probabilities.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.llm import arrays
from vecferry.llm.ngrams import CODE_BITS, IS_RARE
from vecferry.llm.words import Words
from vecferry.runtime.frames import collect_metadata
from vecferry.runtime.scratch import materialize, scratch_scope

BLOCK_BYTES = 4 << 20

# Token ids start with three special tokens per language, followed by words in descending frequency.
START, END, RARE, N_MARKS = 0, 1, 2, 3


class Vocabulary(NamedTuple):
    """Hashes of ``languages`` and frequent ``words``, plus language and frequency by token id."""

    languages: np.ndarray
    words: np.ndarray
    language_of: np.ndarray
    frequency: np.ndarray


class TrigramEncoder:
    """Encodes blocks of ``language`` and ``text`` as trigrams, one per word and per end token."""

    def __init__(self, vocabulary: Vocabulary):
        self._languages = pd.Index(vocabulary.languages)
        self._words = pd.Index(vocabulary.words)

    def trigrams(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigrams and their source row indices, skipping rows in unknown languages."""
        language_idx = self._languages.get_indexer(block["language"].to_numpy())
        rows = np.flatnonzero(language_idx >= 0)
        keys, counts = _word_keys(block.take(rows))
        special_offsets = N_MARKS * language_idx[rows]
        word_idx = self._words.get_indexer(keys)
        first_word_id = N_MARKS * len(self._languages)
        rare_ids = (
            keys & 2**63 - 2**CODE_BITS
            | IS_RARE
            | np.repeat(special_offsets + RARE, counts)
        )
        word_ids = np.where(word_idx < 0, rare_ids, first_word_id + word_idx)

        ends = np.cumsum(counts + 3) - 1
        tokens = np.repeat(special_offsets + START, counts + 3)
        tokens[arrays.concat_ranges(ends - counts, counts)] = word_ids
        tokens[ends] = special_offsets + END
        target_idx = arrays.concat_ranges(ends - counts, counts + 1)
        trigrams = np.stack([tokens[target_idx - lag] for lag in (1, 2, 0)])
        return trigrams, np.repeat(rows, counts + 1)


def language_key() -> Column:
    """Return a hash of ``lang``, treating null as a separate language."""
    return F.xxhash64("lang").alias("language")


@scratch_scope()
def build_vocabulary(texts: DataFrame, max_words: int) -> Vocabulary:
    """Build a vocabulary of the most frequent words from ``language`` and ``text`` columns.

    Keeps at most ``max_words`` words and excludes those that occur only once.
    """
    counts = texts.mapInArrow(_count_words, "language long, word long, n long")
    counts = materialize(counts.groupBy("language", "word").agg(F.sum("n").alias("n")))
    is_word = F.col("word").isNotNull()
    # Safe to collect: one row per distinct count, so fewer than sqrt(2 * total words) rows.
    histogram = (
        counts.where(is_word)
        .groupBy("n")
        .count()
        .toArrow()
        .sort_by([("n", "descending")])
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_words
    is_frequent = F.col("n") > int(
        histogram["n"].to_numpy()[exceeds_limit].max(initial=1)
    )

    top_words = counts.where(is_word & is_frequent).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    by_language = counts.groupBy("language").agg(
        F.sum(F.when(~is_word, F.col("n"))).alias("n_texts"),
        F.sum(F.when(is_word & ~is_frequent, F.col("n")).otherwise(0)).alias("n_rare"),
    )
    totals = np.array(
        sorted(collect_metadata(by_language, "languages")), np.int64
    ).reshape(-1, 3)
    languages, n_texts, n_rare = totals.T.copy()
    if N_MARKS * len(languages) + len(top_words) > IS_RARE:
        raise ValueError(f"at most {IS_RARE} tokens can have short numbers")

    token_languages = np.append(
        np.repeat(languages, N_MARKS), top_words["language"].to_numpy()
    )
    return Vocabulary(
        languages,
        top_words["word"].to_numpy(),
        np.searchsorted(languages, token_languages).astype(
            np.min_scalar_type(len(languages))
        ),
        np.append(np.c_[n_texts, n_texts, n_rare], top_words["n"].to_numpy()).astype(
            np.float32
        ),
    )


def _word_keys(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-specific hash of each ASCII-lowercased word, and the word count per row."""
    words = Words(pc.ascii_lower(block["text"]))
    languages = np.repeat(block["language"].to_numpy(), words.counts)
    return words.hashes().view(np.int64) ^ languages, words.counts


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and word. Rows with a null word hold the number of texts."""
    for block in arrays.split_batches(batches, "text", 2 * BLOCK_BYTES):
        for language in block["language"].unique():
            texts = block.filter(pc.equal(block["language"], language))
            words, counts = arrays.sum_by_key(_word_keys(texts)[0])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(words) + 1),
                    "word": pa.concat_arrays(
                        [pa.array(words), pa.nulls(1, pa.int64())]
                    ),
                    "n": np.append(counts, len(texts)),
                }
            )
