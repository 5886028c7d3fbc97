"""Sentence patterns for licence notices, and the sequence rules that identify each licence."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
USAGES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")
# Maximum number of unknown sentences allowed between consecutive sentences of a rule.
MAX_GAP = 2
UNKNOWN_SENTENCE = "?"


@dataclass(frozen=True)
class SentencePattern:
    """A named Java regex, matched against a normalised sentence at word boundaries.

    Every match must contain one of the space-separated ``keywords``. They act as a prefilter that lets most texts
    skip sentence splitting and regex matching.
    """

    name: str
    keywords: str
    pattern: str


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects a licence when the space-separated pattern names in ``sentences`` occur in order.

    A name ending in ``?`` is optional. A ``fallback`` rule applies only if no earlier rule has matched.
    """

    license: str
    usage: str
    sentences: str
    fallback: bool = False

    def sequence_pattern(self) -> str:
        """Return the rule as a regex over a text's sentence names, each encoded as ``<name>``."""
        first, *rest = self.sentences.split()
        gap = f"(?:<[{UNKNOWN_SENTENCE}]>){{0,{MAX_GAP}}}"
        return f"<{first}>" + "".join(
            f"(?:{gap}<{name.rstrip('?')}>){'?' * name.endswith('?')}" for name in rest
        )


# Phrases that grant a licence, as opposed to merely mentioning one.
GRANTED_UNDER = r"(?:licensed|released|distributed|published|available|provided|modify it)(?: to you)? under"
# The normalised form of a negated grant.
NEGATED_GRANT = "not under"
_ARTICLES = r"(?: the terms of)?(?: either(?: of)?| both)?(?: the| an?)?"
_GRANT = rf"(?:{GRANTED_UNDER}{_ARTICLES}|spdx license identifier|^license)"
_DEDICATION = (
    r"(?<!not )(?:is|placed|released|dedicated) (?:in|into|to) the public domain"
)
_GNU = r"(?:gnu )?"
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)?(?: version)? "
)
# Disambiguates licences from institutions with the same name.
_AS_LICENSE = r"(?= (?:licenses?|and|or|with|x11|expat|style|terms|open source|software license)\b)"
_CC = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"

# Licence names in one-sentence notices, as (identifier, usage, regex for the normalised name).
_NAMED_LICENSES = (
    (
        "AGPL-3.0",
        "copyleft",
        _GNU + r"(?:affero general public license|agpl)" + _VERSION + "3",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        _GNU + r"(?:lesser general public license|lgpl)" + _VERSION + "3",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        _GNU + r"(?:lesser general public license|lgpl)" + _VERSION + r"2\.1",
    ),
    ("GPL-3.0", "copyleft", _GNU + r"(?:general public license|gpl)" + _VERSION + "3"),
    ("GPL-2.0", "copyleft", _GNU + r"(?:general public license|gpl)" + _VERSION + "2"),
    (
        "GPL",
        "copyleft",
        _GNU + r"(?:general public license|gpl)(?!" + _VERSION + "[23])",
    ),
    ("MPL-2.0", "copyleft", r"(?:mozilla public license|mpl)" + _VERSION + "2"),
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)?" + _VERSION + "2"),
    ("MIT", "permissive", "mit" + _AS_LICENSE),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", "permissive", "isc" + _AS_LICENSE),
    ("CC-BY-NC-ND", "restricted", _CC + _NC + _ND),
    ("CC-BY-NC-SA", "restricted", _CC + _NC + _SA),
    ("CC-BY-NC", "restricted", _CC + _NC + rf"(?!{_ND}\b|{_SA}\b)"),
    ("CC-BY-ND", "restricted", _CC + _ND),
    ("CC-BY-SA", "copyleft", _CC + _SA),
    ("CC-BY", "permissive", _CC + rf"(?!{_NC}\b|{_ND}\b|{_SA}\b)"),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons (?:zero|cc0))"),
    ("Unlicense", "public_domain", r"unlicense"),
)

# A grant can list several licences, so a name may be preceded by other licence names and these connecting words.
_BETWEEN_NAMES = r"licenses?|version|[\d.]+|only|any|later|international|at your option|with \w+ exception|and|or|under"
_ANY_NAME = "|".join(pattern for *_, pattern in _NAMED_LICENSES)
_LICENSE_LIST = (
    rf"(?: (?>{_ANY_NAME})[\d.]*+(?: (?:{_BETWEEN_NAMES}|the|an?)\b){{0,16}}+){{0,8}}?"
)

# Patterns for the opening words of sentences in the standard licence texts.
SENTENCES = (
    *(
        SentencePattern(
            f"under_{name}", "under license", f"{_GRANT}{_LICENSE_LIST} {pattern}"
        )
        for name, _, pattern in _NAMED_LICENSES
    ),
    SentencePattern("grant_denied", "under", NEGATED_GRANT),
    SentencePattern(
        "mit_grant",
        "permission",
        r"permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "mit_notice",
        "copyright",
        r"the above copyright notice and this permission notice shall be",
    ),
    SentencePattern(
        "isc_grant",
        "permission",
        r"permission to use copy modify and(?: or)? distribute this software for",
    ),
    SentencePattern(
        "bsd_grant",
        "redistribution",
        r"redistribution and use in source and binary forms with or without",
    ),
    SentencePattern(
        "bsd_source",
        "redistribution",
        r"redistributions of source code must retain the",
    ),
    SentencePattern(
        "bsd_binary",
        "redistribution",
        r"redistributions in binary form must reproduce the",
    ),
    SentencePattern(
        "bsd_advertising",
        "software",
        r"all advertising materials mentioning features or use of this",
    ),
    SentencePattern(
        "bsd_endorsement",
        "software",
        r"be used to endorse or promote products derived from this",
    ),
    SentencePattern(
        "as_is", "software", r"software is provided (?:by .{1,120} )?as is"
    ),
    SentencePattern(
        "mpl_terms",
        "license",
        r"is subject to the terms of the mozilla public license version 2\.0",
    ),
    SentencePattern(
        "unencumbered",
        "software",
        r"this is free and unencumbered software released into the public",
    ),
    SentencePattern("public_domain", "domain", _DEDICATION),
    SentencePattern("rights_reserved", "reserved", r"all rights reserved"),
)

# Rules run in order and consume the sentences they match, so a longer rule must precede any rule it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is?"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_terms"),
    LicenseRule("Unlicense", "public_domain", "unencumbered public_domain?"),
    *(LicenseRule(name, usage, f"under_{name}") for name, usage, _ in _NAMED_LICENSES),
    LicenseRule("Public-Domain", "public_domain", "public_domain", fallback=True),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved", fallback=True),
)
