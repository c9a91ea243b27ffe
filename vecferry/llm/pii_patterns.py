"""Regex patterns for common PII formats, and validation that applies to any format."""

import re
from collections.abc import Iterator

from vecferry.llm.spans import Span

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

# A pattern that fails at the start of one of these runs fails at every position in it. Consuming
# the whole run keeps the search linear.
_LEADING_RUNS = {"email": "|[A-Za-z0-9._%+-]+", "ip": "|[0-9]+"}
_ADDRESS = re.compile(
    r"[^\s@]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+"
)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(f"({pattern}){_LEADING_RUNS.get(kind, '')}", text):
            if match[1] and is_valid(kind, match[1]):
                yield Span(kind, *match.span(), True)


def is_valid(kind: str, value: str) -> bool:
    """Check whether a value is plausible for its PII kind, regardless of separator style."""
    if kind == "email":
        return _ADDRESS.fullmatch(value) is not None
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    if kind == "ip":
        return len(groups) == 4 and all(
            int(group.lstrip("0")[:4] or 0) <= 255 for group in groups
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 9 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10
