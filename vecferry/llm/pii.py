"""Detect PII with regex patterns, plus a character-level tagger for formats the patterns miss.

The tagger processes every character of every text in overlapping windows, decoded in batches.
The windows' spans are then merged per text. The scan is a single pass with no shuffle.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vecferry.llm import arrays
from vecferry.llm.pii_augmentation import shift_span, insert_synthetic_value
from vecferry.llm.pii_patterns import KINDS, PATTERNS, is_valid, find_pattern_spans
from vecferry.llm.spans import SPAN_TYPE, Span, find_and_redact, filter_matching_texts
from vecferry.llm.tagger import OUTSIDE, Tagger, decode, train

# Each window predicts spans for its core and uses a margin on either side as context.
CORE_CHARS, MARGIN_CHARS = 448, 32

_WINDOWS_PER_BATCH = 1024
_BLOCK_BYTES = 8 << 20
_EXCERPT_CHARS, _EXCERPTS_PER_ROW = 160, 5
_EXAMPLE_CHARS, _N_EXAMPLES = 64, 12_000

# The tagger's character classes, one per entry. Unlisted characters map to _NON_ASCII or _OTHER.
_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
)
_CHAR_CLASSES += tuple("@.-+()[]_%,:/=")
_NON_ASCII = len(_CHAR_CLASSES)
_OTHER = len(_CHAR_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next((i for i, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars), _OTHER)
    for code in range(128)
) + bytes([_NON_ASCII] * 128)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BLANK = b"\0"
_EXCERPT_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


def scan_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan each row's ``text`` for PII and return ``doc_id``, ``spans`` and ``redacted`` text.

    All pattern spans are retained. Tagger spans are added if they pass validation for their kind
    and do not overlap a pattern span of the same kind.

    Each row is scanned independently and in full, so duplicate rows and null ids are preserved.
    Null or empty text has no spans and is returned unchanged. Empty input returns an empty result.
    """
    detections = detect_personal_data("text", tagger)
    return docs.select("doc_id", detections.alias("found")).select("doc_id", "found.*")


def detect_personal_data(text: Column | str, tagger: Tagger) -> Column:
    """Return a struct column with the PII ``spans`` and the ``redacted`` text."""
    return find_and_redact(text, partial(_find_pii_spans, tagger))


def fit_tagger(
    docs: DataFrame,
    spans: str | None = None,
    *,
    max_rows: int = 2000,
    steps: int = 400,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on short excerpts from at most ``max_rows`` rows of ``doc_id`` and ``text``.

    ``spans`` names a column of labelled spans with ``kind``, ``start`` and ``end``. If it is
    omitted, or null for a row, the regex patterns supply the labels. Excerpts are augmented with
    synthetic values, so training works even on empty or all-null input. Training is deterministic.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_keys = docs.select(sample_key.alias("draw")).orderBy("draw").limit(max_rows)
    sample = docs.where(sample_key <= F.lit(sampled_keys.agg(F.max("draw")).first()[0]))
    labels = F.col(spans) if spans else F.lit(None).cast("array<string>")
    excerpts = (
        sample.select(F.make_valid_utf8("text").alias("text"), labels.alias("labels"))
        .mapInArrow(_sample_excerpts, from_arrow_schema(_EXCERPT_SCHEMA))
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_rows * _EXCERPTS_PER_ROW)
    )
    labelled = [
        (row.text, [Span(*span) for span in row.spans]) for row in excerpts
    ] or [("", [])]
    rng = Random(seed)
    examples = [
        _make_training_example(*rng.choice(labelled), rng) for _ in range(_N_EXAMPLES)
    ]
    chars, tags = (np.stack(columns, axis=1) for columns in zip(*examples))
    return train(chars, tags, _OTHER + 1, len(KINDS) + 1, steps=steps, seed=seed)


def predict_spans(tagger: Tagger, texts: pa.Array) -> dict[int, list[Span]]:
    """Return the tagger's unvalidated spans, keyed by the index of each text."""
    spans_by_row = defaultdict(list)
    for start, end in arrays.block_bounds(texts, _BLOCK_BYTES):
        for row, span in _window_spans(tagger, texts[start:end]):
            spans_by_row[start + row].append(span)
    return {row: _merge_overlapping_spans(spans) for row, spans in spans_by_row.items()}


def _find_pii_spans(tagger: Tagger, texts: pa.Array) -> dict[int, list[Span]]:
    matching = filter_matching_texts(texts, PATTERNS.values())
    spans_by_row = defaultdict(
        list, {row: list(find_pattern_spans(text)) for row, text in matching}
    )
    for row, spans in predict_spans(tagger, texts).items():
        text = texts[row].as_py()
        covered = {
            (span.kind, i)
            for span in spans_by_row[row]
            for i in range(span.start, span.end)
        }
        spans_by_row[row] += [
            span
            for span in spans
            if covered.isdisjoint((span.kind, i) for i in range(span.start, span.end))
            and is_valid(span.kind, text[span.start : span.end])
        ]
    return spans_by_row


def _window_spans(tagger: Tagger, texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield ``(row, span)`` for each predicted span that overlaps its window's core."""
    classes = [
        _classify_chars(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_windows = np.array([-(-len(chars) // CORE_CHARS) for chars in classes])
    margin = _BLANK * MARGIN_CHARS
    sizes = n_windows * CORE_CHARS + MARGIN_CHARS
    padded = margin + b"".join(
        chars.ljust(size, _BLANK) for chars, size in zip(classes, sizes)
    )
    rows = np.repeat(np.arange(len(classes)), n_windows)
    offsets = arrays.concat_ranges(0, n_windows) * CORE_CHARS
    starts = (np.cumsum(sizes) - sizes)[rows] + offsets

    for first in range(0, len(starts), _WINDOWS_PER_BATCH):
        views = np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(padded, np.uint8), CORE_CHARS + 2 * MARGIN_CHARS
        )
        tags = decode(
            tagger, views[starts[first : first + _WINDOWS_PER_BATCH]].T.copy()
        )
        for window in np.flatnonzero(tags.any(axis=0)):
            row = int(rows[first + window])
            shift = int(offsets[first + window]) - MARGIN_CHARS
            for start, length in zip(
                *(part.tolist() for part in arrays.find_runs(tags[:, window]))
            ):
                tag = tags[start, window]
                end = min(start + length, len(classes[row]) - shift)
                overlaps_core = max(start, MARGIN_CHARS) < min(
                    end, MARGIN_CHARS + CORE_CHARS
                )
                if tag != OUTSIDE and overlaps_core:
                    yield row, Span(
                        KINDS[tag - 1], max(start + shift, 0), end + shift, False
                    )


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans from different windows, keeping the kind of the longer span."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            previous = merged.pop()
            longer = max(previous, span, key=lambda span: span.end - span.start)
            span = longer._replace(
                start=previous.start, end=max(previous.end, span.end)
            )
        merged.append(span)
    return merged


def _classify_chars(utf8: bytes) -> bytes:
    """Map each code point to its character class."""
    return utf8.translate(_BYTE_TO_CLASS, _CONTINUATION_BYTES)


def _sample_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sample one excerpt at a random position in each text, plus a few around its spans."""
    for batch in arrays.split_batches(batches, "text", _BLOCK_BYTES):
        excerpts = []
        for row in batch.to_pylist():
            text, labels = row["text"] or "", row["labels"]
            labelled = (
                Span(s["kind"], s["start"], s["end"], False) for s in labels or () if s
            )
            spans = list(find_pattern_spans(text) if labels is None else labelled)
            spans = [span for span in spans if span.kind in KINDS and None not in span]
            rng = Random(text)
            sampled_spans = rng.sample(spans, min(len(spans), _EXCERPTS_PER_ROW - 1))
            for midpoint in (
                rng.randint(0, len(text)),
                *(span.start for span in sampled_spans),
            ):
                start = max(midpoint - _EXCERPT_CHARS // 2, 0)
                end = start + _EXCERPT_CHARS
                overlapping = [
                    shift_span(s, -start)
                    for s in spans
                    if s.start < end and s.end > start
                ]
                excerpts.append((text[start:end], overlapping))
        yield pa.RecordBatch.from_struct_array(
            pa.array(excerpts, pa.struct(_EXCERPT_SCHEMA))
        )


def _make_training_example(
    text: str, spans: list[Span], rng: Random
) -> tuple[np.ndarray, np.ndarray]:
    """Return character classes and tags around a labelled span, synthetic value or random offset."""
    if spans and rng.random() < 0.5:
        midpoint = sum(rng.choice(spans)[1:3]) // 2
    elif rng.random() < 0.9:
        text, spans, midpoint = insert_synthetic_value(text, spans, rng)
    else:
        midpoint = rng.randint(0, len(text))
    chars = np.frombuffer(_classify_chars(text.encode()), np.uint8)
    tags = np.full(len(chars), OUTSIDE, np.uint8)
    for span in spans:
        tags[max(span.start, 0) : span.end] = KINDS.index(span.kind) + 1
    start = (
        min(max(midpoint, 0), len(text)) + _EXAMPLE_CHARS // 2 + rng.randint(-12, 12)
    )
    window = slice(start, start + _EXAMPLE_CHARS)
    padding = np.zeros(_EXAMPLE_CHARS, np.uint8)
    return tuple(
        np.concatenate([padding, values, padding])[window] for values in (chars, tags)
    )
