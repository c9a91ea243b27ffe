"""Augment training text with labelled synthetic PII and hard negatives.

Labelled text has few spans, and regex-derived labels cover only the formats the patterns match.
Synthetic values teach the tagger other formats, as well as similar-looking values that are not PII.
"""

import re
import string
from random import Random

from vecferry.llm.pii_patterns import luhn_remainder
from vecferry.llm.spans import Span

# Formats by PII kind (None for negatives): 9 is a digit, B a byte, W a word and H a hex string.
_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.W@W.W.W",
        "W.99@W9.W.W",
        "W_W99@W-W.W",
        "W [at] W [dot] W",
        "W.W(at)W.W",
        "W (at) W.W",
        "W[at]W[dot]W",
    ),
    "ip": ("B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B", "B.B.B[.]B"),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "9-999-999-9999",
        "9999/9999999",
    ),
    None: (
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99:99",
        "9.9",
        "9.99.9",
        "9,999,999.99",
        "(9999)",
        "9999-9999",
        "99",
        "9999999999",
        "+99%",
        "@W",
        "W.W",
        "www.W.W/W",
        "[W] (W)",
        "W=H",
        '"HH"',
    ),
}


def insert_synthetic_value(
    text: str, spans: list[Span], rng: Random
) -> tuple[str, list[Span], int]:
    """Insert a synthetic value between words; return the new text, spans and the value's midpoint."""
    kind = rng.choice([*_TEMPLATES, None])
    value = generate_value(kind, rng)
    boundaries = [0, *(space.end() for space in re.finditer(r"\s", text))]
    pos = rng.choice(
        [b for b in boundaries if not any(s.start < b < s.end for s in spans)] or [0]
    )
    insertion = value + rng.choice([" ", " ", " ", "\n", ". ", ", "])
    spans = [
        shift_span(span, len(insertion)) if span.start >= pos else span
        for span in spans
    ]
    if kind:
        spans.append(Span(kind, pos, pos + len(value), False))
    return text[:pos] + insertion + text[pos:], spans, pos + len(value) // 2


def generate_value(kind: str | None, rng: Random) -> str:
    """Generate a random value of the given kind from one of its templates."""
    generators = {
        "9": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
        "H": lambda: rng.randbytes(rng.randint(4, 10)).hex(),
    }
    value = re.sub(
        "[9BWH]", lambda match: generators[match[0]](), rng.choice(_TEMPLATES[kind])
    )
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
        )
    return value


def shift_span(span: Span, offset: int) -> Span:
    return span._replace(start=span.start + offset, end=span.end + offset)
