"""Document-level text quality signals, computed as Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.llm.words import WORD_PATTERN, split_words

_WINDOW_WORDS = 3


def text_signals(docs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and the counts below for each ``text``, treating null as empty.

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: characters from ``#*$%&|<>``
    - ``n_capitals``: uppercase letters
    - ``n_non_letters``: non-letter characters in words
    - ``n_lines``: lines that contain a word
    - ``n_dup_lines``: such lines that duplicate an earlier one
    - ``n_repeat_words``: words in any three-word window that occurs more than once in the text
    """
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("chars"),
        "n_symbols": _count_chars("[#*$%&|<>]"),
        "n_capitals": _count_chars(r"\p{Lu}"),
        "n_non_letters": _count_chars(r"[^\p{L}\p{M}]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
    }
    # Put each array in its own column, or Spark would recompute it for every element.
    return (
        docs.select(
            *keep_columns, split_words("text").alias("words"), lines.alias("lines")
        )
        .withColumns(
            {
                "chars": F.array_join("words", ""),
                "windows": _window_hashes(F.col("words")),
            }
        )
        .withColumn("ordered", _sort_windows_if_repeated(F.col("windows")))
        .withColumn("repeat_starts", _repeat_starts(F.col("ordered")))
        .select(
            *keep_columns,
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _count_chars(char_class: str) -> Column:
    return F.length("chars") - F.length(F.regexp_replace("chars", f"{char_class}+", ""))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of words."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + k] for k in range(1, _WINDOW_WORDS))
        ),
    )


def _sort_windows_if_repeated(windows: Column) -> Column:
    """Return ``(window, start)`` structs sorted by hash, or null if there are no duplicates."""
    starts = F.sequence(F.lit(0), F.size(windows) - 1)
    sorted_windows = F.sort_array(
        F.arrays_zip(windows.alias("window"), starts.alias("start"))
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), sorted_windows)


def _repeat_starts(sorted_windows: Column) -> Column:
    def has_duplicate(entry: Column, i: Column) -> Column:
        previous = F.get(sorted_windows, i - 1)
        following = F.get(sorted_windows, i + 1)
        return (previous.window == entry.window) | (following.window == entry.window)

    return F.sort_array(F.filter(sorted_windows, has_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.coalesce(
        F.aggregate(increments, F.lit(0), lambda total, n: total + n), F.lit(0)
    )
