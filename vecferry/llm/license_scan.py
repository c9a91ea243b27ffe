"""Detect licence notices in text by sentence-level pattern matching.

Each document is split into sentences, which are normalised and mapped to known sentence IDs.
Ordered rules then match the ID sequence to licences, which distinguishes notices with mostly
identical wording, such as the BSD family. The scan uses only row-level Spark expressions and
needs no shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.llm import license_rules

# Notices are line-wrapped, so a newline ends a sentence only before a blank line, a numbered
# clause or a notice's opening keyword. "v. 2.0" and "Inc. nor" are not sentence boundaries.
_SENTENCE_END = (
    r"(?<=[.!?])(?<!\b(?:v|Inc|Ltd|Co)\.)\s"
    r"|\n(?=[^\p{L}\p{N}\n]{0,20}+(?:\n|\d[.)] |SPDX-|Copyright |Licen[sc]e(?:d |:)|Released "
    r"|Distributed |All rights |Redistributions |Neither ))"
)
_PROSE, _UNKNOWN = "prose", "unknown"


def scan_licenses(
    docs: DataFrame,
    sentences: Sequence[tuple[str, str]] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = license_rules.LICENSE_RULES,
) -> DataFrame:
    """Detect the licences declared in each (``doc_id``, ``text``) row.

    Returns ``doc_id``; ``licenses``, deduplicated and in order of appearance; ``terms``, the most
    restrictive category or "none"; and ``sentence_ids``, the supporting matches, with "unknown"
    for unrecognised legal sentences. "All rights reserved" applies only if no licence is found.

    Each row is scanned independently and in full, so duplicate rows and null IDs are preserved.
    Null or empty text has no licences. Empty input returns an empty DataFrame.
    """
    classified = F.transform(
        F.filter(
            F.split("text", _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
        ),
        lambda sentence: _identify_license(sentence, sentences),
    )
    empty_array = F.array().cast("array<string>")
    sentence_ids = F.col("ids")
    return (
        docs.select(
            "doc_id",
            F.when(_has_legal_terms("text"), classified)
            .otherwise(empty_array)
            .alias("ids"),
        )
        .withColumn(
            "granted",
            F.when(
                F.size(sentence_ids) > 0, _apply_rules(rules, sentence_ids)
            ).otherwise(empty_array),
        )
        .withColumn(
            "licenses", _with_rights_reserved_fallback(F.col("granted"), sentence_ids)
        )
        .select(
            "doc_id",
            "licenses",
            _strictest_terms(F.col("licenses")).alias("terms"),
            F.array_remove(sentence_ids, _PROSE).alias("sentence_ids"),
        )
    )


def _has_legal_terms(text: Column | str) -> Column:
    def has_stem(lowercase_text: Column) -> Column:
        return reduce(or_, map(lowercase_text.contains, license_rules.LEGAL_STEMS))

    return _evaluate_once(F.lower(text), has_stem)


def _identify_license(
    sentence: Column, sentence_patterns: Sequence[tuple[str, str]]
) -> Column:
    def find_first_match(text: Column) -> Column:
        matched_ids = (
            F.regexp_replace(
                F.regexp_substr(text, F.lit(pattern)), f"^(?:{pattern})$", id_template
            )
            for id_template, pattern in sentence_patterns
        )
        return F.coalesce(*matched_ids, F.lit(_UNKNOWN))

    normalized = F.lower(sentence)
    for pattern, replacement in license_rules.NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.when(
        _has_legal_terms(sentence), _evaluate_once(F.trim(normalized), find_first_match)
    ).otherwise(_PROSE)


def _apply_rules(rules: Sequence[tuple[str, str]], sentence_ids: Column) -> Column:
    """Replace the sentence IDs each rule matches with ``<licence>``, then extract the names."""
    rewrites = F.lit(
        [[rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>"] for name, pattern in rules]
    )
    collapsed_ids = F.filter(
        sentence_ids,
        lambda x, i: (x != _PROSE) | ~F.get(sentence_ids, i - 1).eqNullSafe(x),
    )
    rewritten = F.aggregate(
        rewrites,
        F.array_join(collapsed_ids, " "),
        lambda acc, rewrite: F.regexp_replace(acc, rewrite[0], rewrite[1]),
    )
    return F.array_distinct(F.regexp_extract_all(rewritten, F.lit("<([^>]+)>")))


def _with_rights_reserved_fallback(licenses: Column, sentence_ids: Column) -> Column:
    is_reserved = (F.size(licenses) == 0) & F.array_contains(sentence_ids, "reserved")
    return F.when(is_reserved, F.lit([license_rules.ALL_RIGHTS_RESERVED])).otherwise(
        licenses
    )


def _strictest_terms(licenses: Column) -> Column:
    names = F.array_join(licenses, " ")
    matches = (
        F.when(names.rlike(pattern), category)
        for category, pattern in license_rules.LICENSE_CATEGORIES
    )
    return F.coalesce(*matches, F.lit("none"))


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
