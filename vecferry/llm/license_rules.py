"""Sentence patterns, matching rules and licence categories used by the licence scanner."""

# A sentence is treated as legal text if its lower-case form contains one of these stems.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "warrant",
    "liable",
    "distribut",
    "released",
    "available",
    "advertising",
    "endorse",
    "domain",
)

# Regex replacements, applied in order, that normalise spelling variants. They expect lower-case
# text and produce words separated by single spaces: "(GPLv2.0)" becomes "gpl 2 0".
NORMALIZATION_RULES = (
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"licenc", "licens"),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"gplv?(?=\d)", "gpl "),
    (r"(?:lesser|library) general public license", "lgpl"),
    (r"affero general public license", "agpl"),
    (r"general public license", "gpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons attribution", "cc by"),
    (r"non ?commercial(?= (?:share|no|\d))", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
)

_LICENSED_UNDER_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|modify it|provided) under"
    r"|governed by|subject to|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an| a)? "
)
_GNU_PATTERN = _LICENSED_UNDER_PATTERN + r"(?:gnu )?([al]?gpl)\b"
_GNU_VERSION_PATTERN = _GNU_PATTERN + r"(?: [a-z]+){0,12} ([123])(?: ([01]))?\b"

# (sentence ID, regex) pairs, matched against normalised sentences. The first match determines
# the ID; backreferences such as $1 insert the captured version or variant.
SENTENCE_PATTERNS = (
    (
        "denial",
        r"\b(?:not|never|no longer|isn t)(?: be| been)? " + _LICENSED_UNDER_PATTERN,
    ),
    (
        "mit_or_apache",
        _LICENSED_UNDER_PATTERN
        + r"(?:mit(?: license)? or (?:the )?apache|apache 2 0 or mit)\b",
    ),
    (
        "apache:$1.$2",
        _LICENSED_UNDER_PATTERN
        + r"apache(?: software)?(?: license)? ([12])(?: ([01]))?\b",
    ),
    (
        "apache_compliance",
        r"you may not use this file except in compliance with the license",
    ),
    ("$1:$2.$3+", _GNU_VERSION_PATTERN + r"(?: [a-z]+){0,9} later"),
    ("$1:$2.$3", _GNU_VERSION_PATTERN),
    ("$1", _GNU_PATTERN),
    (
        "gnu_no_warranty",
        r"is distributed in the hope that it will be useful but without any",
    ),
    ("mpl:$1.$2", _LICENSED_UNDER_PATTERN + r"mpl ([12])(?: ([01]))?\b"),
    ("epl:$1.$2", _LICENSED_UNDER_PATTERN + r"epl ([12])(?: (0))?\b"),
    ("cc0", _LICENSED_UNDER_PATTERN + r"(?:creative commons )?(?:cc0|zero)\b"),
    (
        "cc:$1:$2:$3.$4",
        _LICENSED_UNDER_PATTERN
        + r"cc by(?: (nc))?(?: (sa|nd))?(?: license)?(?: (\d) (\d))?\b",
    ),
    ("mit", _LICENSED_UNDER_PATTERN + r"mit\b"),
    ("isc", _LICENSED_UNDER_PATTERN + r"isc\b"),
    (
        "bsd:$1$2",
        _LICENSED_UNDER_PATTERN + r"(?:bsd ([234]) clause|([234]) clause bsd)\b",
    ),
    ("bsd", _LICENSED_UNDER_PATTERN + r"bsd\b"),
    ("boost", _LICENSED_UNDER_PATTERN + r"(?:boost software license|bsl 1 0)\b"),
    (
        "unlicense",
        _LICENSED_UNDER_PATTERN
        + r"unlicense\b|free and unencumbered software released into the public",
    ),
    (
        "mit_grant",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_notice",
        r"copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "isc_grant",
        r"permission to use copy modify and (?:or )?distribute .{0,80}provided that",
    ),
    (
        "free_grant",
        r"permission to use copy modify and (?:or )?distribute this software for any",
    ),
    ("bsd_grant", r"redistribution and use in source and binary forms with or without"),
    (
        "bsd_source",
        r"redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd_binary",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd_advertising",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd_endorsement",
        r"be used to endorse or promote products derived from this software",
    ),
    ("as_is", r"software is provided (?:by .{0,120})?as is"),
    ("no_liability", r"in no event shall .{0,120}be liable"),
    (
        "public_domain",
        r"(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    ("reserved", r"all rights reserved"),
    ("copyright", r"^copyright (?:c )?\d{4}"),
    ("other_grant", r"licensed under|spdx license identifier"),
)

_GNU_VERSIONS = {
    "gpl": ("1.0", "2.0", "3.0"),
    "lgpl": ("2.0", "2.1", "3.0"),
    "agpl": ("3.0",),
}
_VERSIONS = {
    "Apache": ("1.0", "1.1", "2.0"),
    "MPL": ("1.0", "1.1", "2.0"),
    "EPL": ("1.0", "2.0"),
}
_CC_TERMS = [
    (nc_term, derivative_term)
    for nc_term in ("", "nc")
    for derivative_term in ("", "sa", "nd")
]


def _versioned_id_pattern(family: str, version: str) -> str:
    """Build the regex for a versioned sentence ID, making a trailing zero optional."""
    return (
        f"{family.lower()}:" + version.replace(".", r"\.") + "?" * version.endswith("0")
    )


# (licence, regex over a document's sentence IDs) pairs, using SPDX names where available.
# Rules apply in order and consume the IDs they match, so longer notices must come first.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        "bsd_grant bsd_source bsd_binary bsd_advertising(?: prose)? bsd_endorsement",
    ),
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary"),
    ("BSD-$1-Clause", r"bsd:(\d)"),
    ("BSD", "bsd"),
    ("MIT OR Apache-2.0", "mit_or_apache"),
    ("MIT", "mit_grant mit_notice|mit"),
    ("MIT-0", "mit_grant as_is"),
    ("ISC", "isc_grant as_is|isc"),
    ("0BSD", "free_grant as_is"),
    *(
        (f"{name}-{v}", _versioned_id_pattern(name, v))
        for name, versions in _VERSIONS.items()
        for v in versions
    ),
    *(
        (
            f"{name.upper()}-{version}-{spdx_suffix}",
            _versioned_id_pattern(name, version) + pattern_suffix,
        )
        for name, versions in _GNU_VERSIONS.items()
        for version in versions
        for spdx_suffix, pattern_suffix in (("or-later", r"\+"), ("only", ""))
    ),
    *((name.upper(), name) for name in _GNU_VERSIONS),
    *(
        (
            "-".join(
                filter(None, ("CC-BY", nc_term, derivative_term, version))
            ).upper(),
            f"cc:{nc_term}:{derivative_term}:{version_pattern}",
        )
        for nc_term, derivative_term in _CC_TERMS
        for version, version_pattern in (("$1", r"(\d\.\d)"), ("", r"\."))
    ),
    ("CC0-1.0", "cc0"),
    ("BSL-1.0", "boost"),
    ("Unlicense", "unlicense"),
    ("Public-Domain", "public_domain"),
    ("Unknown", r"\w+_grant|\w+:\S+"),
)

# Fallback label for documents that reserve all rights and grant no licence.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# (category, regex over licence names) pairs, ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    ("restricted", f"{ALL_RIGHTS_RESERVED}|-NC|-ND"),
    ("unknown", "Unknown"),
    ("copyleft", "GPL|MPL|EPL|-SA"),
    ("permissive", "."),
)
