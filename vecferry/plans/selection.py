"""Parse and resolve the selection of collections for a run.

A selection is a comma-separated list of tokens:

===========  ====================================
``*``        every collection
``db.*``     every collection in one database
``db.name``  one collection
``name``     one collection in database "default"
===========  ====================================

Tokens are trimmed, and trailing commas and dots are ignored. Matching is case-sensitive, with no
prefix matching. A skip list holds exact ``db.name`` entries, each of which cancels one selection
of that collection. ``plans.requests`` applies the same rules to a whole table of requests.
"""

import logging
import re
from collections import Counter
from collections.abc import Iterable

from vecferry.catalog import DEFAULT_DB, Name
from vecferry.errors import SelectionError
from vecferry.functions.sql_text import in_collections, any_of, literal
from vecferry.sources.base import Source

log = logging.getLogger(__name__)

WILDCARD = "*"

# Characters to trim: the space and all ASCII control characters below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# Matches a database-qualified token, capturing the database and collection names.
QUALIFIED_TOKEN = r"([^.]*)\.([^.]+)\.*"

Selection = str | Iterable[Name]


def select_from_store(
    store: Source, include: Selection = WILDCARD, skip: str = ""
) -> list[Name]:
    """Run ``select_collections`` on a store, pushing the selection down as a catalog filter."""
    include = include if isinstance(include, str) else list(include)
    patterns = _parse_patterns(include) if isinstance(include, str) else include
    if None in patterns:
        return select_collections(store.collections(), include, skip)
    databases = (literal(p.db_name) for p in patterns if p.collection_name == WILDCARD)
    condition = any_of(
        [in_collections(patterns), *(f"db_name = {db_name}" for db_name in databases)]
    )
    return select_collections(store.candidates(condition), include, skip)


def select_collections(
    available: Iterable[Name], include: Selection = WILDCARD, skip: str = ""
) -> list[Name]:
    """Return the selected collection names, deduplicated and in token order.

    ``include`` may also be a list of names. Raises ``SelectionError`` for malformed tokens and
    for names that are not available, and warns about skip entries that have no effect.
    """
    available = sorted(available)
    include_counts = Counter(
        _expand_selection(include, available) if isinstance(include, str) else include
    )
    skip_counts = Counter(skip.strip(TRIM_CHARS).split(","))
    selected = [
        name for name, count in include_counts.items() if count > skip_counts[str(name)]
    ]

    if unknown := sorted(set(selected) - set(available)):
        raise SelectionError(
            f"the source has no collection {', '.join(map(str, unknown))}"
        )
    excluded = {str(name) for name in include_counts.keys() - selected}
    for entry in sorted(skip_counts.keys() - excluded - {""}):
        log.warning("Skip entry %r leaves no collection out", entry)
    return selected


def _expand_selection(include: str, available: list[Name]) -> list[Name]:
    return [
        name
        for pattern in _parse_patterns(include)
        for name in _matches(pattern, available)
    ]


def _parse_patterns(include: str) -> list[Name | None]:
    """Parse a selection into name patterns, where None matches every collection."""
    trimmed = include.strip(TRIM_CHARS)
    if not trimmed:
        raise SelectionError("the selection is blank")
    normalized = trimmed.rstrip(",")
    tokens = (
        [part.strip(TRIM_CHARS) for part in normalized.split(",")] if normalized else []
    )
    return [None if token == WILDCARD else _parse_token(token) for token in tokens]


def _parse_token(token: str) -> Name:
    match = re.fullmatch(
        QUALIFIED_TOKEN, token if "." in token else f"{DEFAULT_DB}.{token}"
    )
    if not match:
        raise SelectionError(
            f"malformed token {token!r}: expected *, db.*, db.name or name"
        )
    return Name(*match.groups())


def _matches(pattern: Name | None, available: list[Name]) -> list[Name]:
    if pattern is None:
        return available
    if pattern.collection_name == WILDCARD:
        return [name for name in available if name.db_name == pattern.db_name]
    return [pattern]
