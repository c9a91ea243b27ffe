"""Detect secrets with regex patterns and structural validation of keys and tokens.

Most long base64 or hex strings are harmless: hashes, images, certificates. Each candidate is
therefore decoded and reported only if it parses as a private key or a signed token.
The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vecferry.llm.key_formats import (
    decode_base64,
    decode_hex,
    is_signed_token,
    detect_private_key,
)
from vecferry.llm.spans import Span, find_and_redact, filter_matching_texts

# Maps each secret kind to its regex and the minimum length of the last capture group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}


class _Encoding(NamedTuple):
    """A regex for encoded data that may span multiple lines, with its decoder and bits per digit."""

    run: str
    decode: Callable[[str], bytes]
    bits_per_digit: int


# Line breaks may be escaped, e.g. in a key embedded in a JSON file.
_LINE_BREAK = r"(?:[\r\n]|\\[rn])+[ \t]*"
_SEPARATOR = re.compile(f"{_LINE_BREAK}|:")
_ENCODINGS = (
    _Encoding(
        rf"[A-Za-z0-9+/_-]{{40,}}(?:{_LINE_BREAK}[A-Za-z0-9+/_-]+)*", decode_base64, 6
    ),
    _Encoding(rf"[0-9a-fA-F]{{32,}}(?:{_LINE_BREAK}[0-9a-fA-F]+)*", decode_hex, 4),
    _Encoding(
        rf"(?:[0-9a-fA-F]{{2}}:(?:{_LINE_BREAK})?){{31,}}[0-9a-fA-F]{{2}}",
        decode_hex,
        4,
    ),
)
_TOKEN = r"(e[wy][A-Za-z0-9_-]{10,})\.[A-Za-z0-9_-]*\.([A-Za-z0-9_-]{40,})"
_WHOLE_TOKEN = re.compile(f"(?<![A-Za-z0-9_-]){_TOKEN}")
# Matches a PEM footer followed by too few bytes to hold another secret.
_LAST_FOOTER = re.compile(
    rb"-----END [A-Z0-9 ]{1,40}-----\r?\n?(?=.{0,15}\Z)", re.DOTALL
)
_PADDING = re.compile("={0,2}")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan each row's ``text`` for secrets and return ``doc_id``, ``spans`` and ``redacted`` text.

    Each row is scanned independently and in full, so duplicate rows and null ids are preserved.
    Null or empty text has no spans and is returned unchanged. Empty input returns an empty result.
    """
    return docs.select("doc_id", detect_secrets("text").alias("found")).select(
        "doc_id", "found.*"
    )


def detect_secrets(text: Column | str) -> Column:
    """Return a struct column with the secret ``spans`` and the ``redacted`` text."""
    return find_and_redact(text, _find_secret_spans)


def _find_secret_spans(texts: pa.Array) -> dict[int, list[Span]]:
    prefilters = [
        *(pattern for pattern, _ in PATTERNS.values()),
        *(e.run for e in _ENCODINGS),
        _TOKEN,
    ]
    return {
        row: [*_find_pattern_spans(text), *_find_validated_spans(text)]
        for row, text in filter_matching_texts(texts, prefilters)
    }


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(), True)


def _find_validated_spans(text: str) -> Iterator[Span]:
    # Replace escaped line breaks so their "r" or "n" is not read as the first encoded digit.
    text = re.sub(r"\\[rn]", "\r\n", text)
    for token in _WHOLE_TOKEN.finditer(text):
        if is_signed_token(*token.groups()):
            yield Span("signed_token", *token.span(), False)
    for encoding in _ENCODINGS:
        pattern, position = re.compile(encoding.run), 0
        while match := pattern.search(text, position):
            position = match.end()
            if span := _find_encoded_secret(match, encoding):
                position = span.end
                yield span


def _find_encoded_secret(match: re.Match, encoding: _Encoding) -> Span | None:
    """Return a span if the match decodes to a private key or to text containing a key or token."""
    data = encoding.decode(_SEPARATOR.sub("", match[0]))
    if key := detect_private_key(data):
        kind, size = key
    elif nested_span := next(_find_validated_spans(data.decode("latin-1")), None):
        footer = _LAST_FOOTER.search(data)
        kind = nested_span.kind
        size = footer.end() if footer else len(data)
    else:
        return None
    end = match.start() + _digit_end_offset(
        match[0], -(-size * 8 // encoding.bits_per_digit)
    )
    return Span(kind, match.start(), _PADDING.match(match.string, end).end(), False)


def _digit_end_offset(encoded: str, n_digits: int) -> int:
    """Return the end offset of the first ``n_digits`` digits, accounting for separators.

    The match itself can extend past the secret into unrelated text on the next line.
    """
    end = n_digits
    for separator in _SEPARATOR.finditer(encoded):
        if separator.start() >= end:
            break
        end += len(separator[0])
    return end
