"""Span, redaction and reporting helpers shared by the secret and PII scanners."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_pattern", pa.bool_()),
    ]
)
_FINDINGS_TYPE = pa.struct([("spans", pa.list_(SPAN_TYPE)), ("redacted", pa.string())])


class Span(NamedTuple):
    """A code point range ``[start, end)`` in a text. ``by_pattern`` marks plain pattern matches."""

    kind: str
    start: int
    end: int
    by_pattern: bool


SpanFinder = Callable[[pa.Array], dict[int, list[Span]]]


def find_and_redact(text: Column | str, find_spans: SpanFinder) -> Column:
    """Return a struct of the text's ``spans``, sorted by start, and its ``redacted`` form.

    ``find_spans`` takes an array of texts and returns the spans of matching texts, keyed by row
    index. Only those texts are sent back from the Python worker. A null text has no spans and
    stays null.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row, spans in find_spans(texts).items():
            if spans:
                spans = sorted(
                    spans, key=lambda span: (span.start, -span.end, span.kind)
                )
                results[row] = (spans, redact(texts[row].as_py(), spans))
        return pa.array(results, _FINDINGS_TYPE)

    findings = scan(F.make_valid_utf8(F.coalesce(text, F.lit(""))))
    return F.struct(
        findings.spans.alias("spans"),
        F.coalesce(findings.redacted, text).alias("redacted"),
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder.

    ``spans`` must be sorted by start. Overlapping spans share the first one's placeholder.
    """
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def filter_matching_texts(
    texts: pa.Array, patterns: Iterable[str]
) -> Iterator[tuple[int, str]]:
    """Yield ``(row, text)`` for texts that match any pattern, in one linear-time regex pass."""
    matches = pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in patterns)
    )
    for row in np.flatnonzero(matches.to_numpy(zero_copy_only=False)).tolist():
        yield row, texts[row].as_py()


def summarize_spans(
    scanned: DataFrame, kinds: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Summarize each row of ``doc_id`` and ``spans`` without exposing the matched text.

    ``n_<kind>`` and ``base_sha256`` cover pattern matches only, while ``spans`` lists every span
    as ``kind:start:end``. ``order_by`` gives the order of the sort keys "start" and "rank", where
    rank is the position of a span's kind in ``kinds``. Unlisted kinds rank last.
    """

    def to_sort_key(span: Column) -> Column:
        rank = F.nullifzero(F.array_position(F.lit(list(kinds)), span.kind))
        keys = {"start": span.start, "rank": F.coalesce(rank, F.lit(len(kinds) + 1))}
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            *(keys[key].alias(key) for key in order_by), span.end, label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_key)).getField("label"), ","
        )

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return scanned.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
