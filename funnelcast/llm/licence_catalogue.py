"""Sentence patterns and matching rules used by the licence scanner.

Sentences are matched in normalised form: lower case, "licence" spelled "license", and runs of non-alphanumeric
characters collapsed to single spaces. The patterns come from the public licence texts and their standard notices.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)
(
    PUBLIC_DOMAIN,
    PERMISSIVE,
    WEAK_COPYLEFT,
    COPYLEFT,
    NO_DERIVATIVES,
    NON_COMMERCIAL,
    PROPRIETARY,
) = CATEGORIES

# Prefilter for licensing sentences. Every match of GRANT_PATTERN and SENTENCE_PATTERNS must contain one of these.
KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "©",
    "reserved",
    "permi",
    "distribut",
    "warrant",
    "liable",
    "domain",
    "commons",
    "advertis",
    "endorse",
    "reproduc",
    "copied",
    "software",
    "under",
    "subject",
    "governed",
    "later",
)


class LicenceRule(NamedTuple):
    """A licence, named by its SPDX identifier if it has one, and the ordered sentence ids that identify it.

    Any sentence id except the last can be marked as optional with a trailing ``?``.
    """

    licence: str
    category: str
    sentences: str


class _NamedLicence(NamedTuple):
    category: str
    pattern: str


def _build_version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    return rf" ?(?:version |v ?)?{major}{'(?: 0)?(?! 1 )' if minor == '0' else ' ' + minor}"


def _build_gnu_licences() -> dict[str, _NamedLicence]:
    publisher = "(?: license| [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
    families = {
        "AGPL": (COPYLEFT, "(?:affero general public license|agpl)", ["3.0"]),
        "LGPL": (
            WEAK_COPYLEFT,
            "(?:(?:lesser|library) general public license|lgpl)",
            ["2.1", "2.0", "3.0"],
        ),
        "GPL": (COPYLEFT, "(?:general public license|gpl)", ["2.0", "3.0"]),
    }
    licences = {}
    for family, (category, name, versions) in families.items():
        for version in versions:
            licences[f"{family}-{version}"] = _NamedLicence(
                category, f"(?:gnu )?{name}{publisher}{_build_version_pattern(version)}"
            )
        licences[family] = _NamedLicence(category, f"(?:gnu )?{name}")
    return licences


def _build_creative_commons_licences() -> dict[str, _NamedLicence]:
    terms = {
        "BY": "(?:cc|creative commons) (?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "SA": "(?:sa|share ?alike)",
        "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    }
    variants = {
        "BY-NC-SA": NON_COMMERCIAL,
        "BY-NC-ND": NON_COMMERCIAL,
        "BY-NC": NON_COMMERCIAL,
        "BY-ND": NO_DERIVATIVES,
        "BY-SA": COPYLEFT,
        "BY": PERMISSIVE,
    }
    licences = {}
    for variant, category in variants.items():
        name = " ".join(terms[term] for term in variant.split("-"))
        for version in ("3.0", "4.0"):
            licences[f"CC-{variant}-{version}"] = _NamedLicence(
                category, f"{name}(?: license)?{_build_version_pattern(version)}"
            )
        licences[f"CC-{variant}"] = _NamedLicence(category, name)
    return licences


# Patterns for licence names as they appear in notices. At any position in a sentence, the first match takes precedence.
NAMED_LICENCES = {
    "MIT": _NamedLicence(PERMISSIVE, "mit"),
    "ISC": _NamedLicence(PERMISSIVE, "isc"),
    "Apache-2.0": _NamedLicence(
        PERMISSIVE, f"apache(?: software)?(?: license)?{_build_version_pattern('2.0')}"
    ),
    "Apache": _NamedLicence(PERMISSIVE, "apache(?: software)? license"),
    "BSD-3-Clause": _NamedLicence(
        PERMISSIVE, "(?:bsd 3 clause|(?:3 clause|new|revised|modified) bsd)"
    ),
    "BSD-2-Clause": _NamedLicence(
        PERMISSIVE, "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    "BSD": _NamedLicence(PERMISSIVE, "bsd"),
    "BSL-1.0": _NamedLicence(PERMISSIVE, "(?:boost software license|bsl 1 0)"),
    "Zlib": _NamedLicence(PERMISSIVE, "zlib"),
    "MPL-2.0": _NamedLicence(
        WEAK_COPYLEFT, f"(?:mozilla public license|mpl){_build_version_pattern('2.0')}"
    ),
    "EPL-2.0": _NamedLicence(
        WEAK_COPYLEFT, f"(?:eclipse public license|epl){_build_version_pattern('2.0')}"
    ),
    "EPL-1.0": _NamedLicence(
        WEAK_COPYLEFT, f"(?:eclipse public license|epl){_build_version_pattern('1.0')}"
    ),
    "CC0-1.0": _NamedLicence(PUBLIC_DOMAIN, "(?:cc0|creative commons (?:cc0|zero))"),
    "Unlicense": _NamedLicence(PUBLIC_DOMAIN, "unlicense"),
    **_build_gnu_licences(),
    **_build_creative_commons_licences(),
}

# Matches the phrase before a licence name that marks a grant, as opposed to a mention or a negation.
GRANT_PATTERN = (
    "(?:(?<!not |never |no longer |not be )"
    "(?:licensed|released|distributed|published|available|provided|modify it|this file to you) under"
    "|subject to|governed by|spdx license identifier|^ license)"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?"
)

# Fallback id for unrecognised sentences that mention a licence or copyright.
UNKNOWN = "unknown"

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c|copyright|\d{4})",
    "rights-reserved": "all rights reserved",
    "or-later": "or (?:at your option )?(?:any )?later",
    "no-copying": "(?:no part of this .{1,60} may|may not) be (?:reproduced|copied)",
    "public-domain": "(?<!not )(?:released|placed|dedicated) (?:into|in|to) the public domain",
    "as-is": "software is provided (?:by .{1,80} )?as is",
    "no-liability": "in no event (?:shall|will) .{1,120} liable",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice (?:.{1,40} )?shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-address": "www apache org licenses license 2 0",
    "unlicense-grant": "anyone is free to copy modify publish use compile sell or distribute this software",
}

# Rules are applied in order. Each consumes the sentences it matches, so more specific rules come first.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause", PERMISSIVE, "bsd-grant bsd-source bsd-binary bsd-endorsement"
    ),
    LicenceRule("BSD-2-Clause", PERMISSIVE, "bsd-grant bsd-source bsd-binary"),
    LicenceRule("MIT", PERMISSIVE, "mit-grant mit-notice"),
    LicenceRule("MIT-0", PERMISSIVE, "mit-grant as-is"),
    LicenceRule("ISC", PERMISSIVE, "isc-grant"),
    LicenceRule("Zlib", PERMISSIVE, "as-is no-liability? zlib-grant"),
    LicenceRule("Unlicense", PUBLIC_DOMAIN, "public-domain unlicense-grant"),
    LicenceRule(
        "Apache-2.0",
        PERMISSIVE,
        "under:Apache-2.0? under:Apache? apache-compliance unknown? apache-address",
    ),
    *(
        LicenceRule(f"{licence}-or-later", spec.category, f"under:{licence} or-later")
        for licence, spec in _build_gnu_licences().items()
        if "-" in licence
    ),
    *(
        LicenceRule(licence, spec.category, f"under:{licence}")
        for licence, spec in NAMED_LICENCES.items()
    ),
    LicenceRule("public-domain", PUBLIC_DOMAIN, "public-domain"),
    LicenceRule("all-rights-reserved", PROPRIETARY, "rights-reserved"),
    LicenceRule("all-rights-reserved", PROPRIETARY, "no-copying"),
)
