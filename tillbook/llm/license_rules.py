"""Sentence patterns and sequence rules used by the licence scanner.

Sentence patterns are regular expressions without capturing groups. They match normalised text,
which is lowercase words and digits separated by single spaces: "GPL-2.0" becomes "gpl 2 0", "v3"
becomes "version 3", "licence" becomes "license", and a tag such as "License: X" becomes
"under x license". Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a licence.

    IDs are space-separated. A trailing ``?`` marks an ID as optional.
    """

    license: str
    sequence: str


UNKNOWN = "unknown"

# Keyword prefilter: a lowercased sentence that contains none of these terms is skipped.
LEGAL_TERMS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "advertising materials",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

_GRANT_VERB_PATTERN = (
    "(?:licensed|released|distributed|available|published|provided|offered|covered)"
)
_TERMS_OF_PATTERN = "(?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"

# Suffix required after ambiguous names such as "MIT" to avoid false positives.
_LICENSE_SUFFIX_PATTERN = "(?: license|$|(?= or ))"

# GNU licence family -> (name pattern, published versions).
_GNU_LICENSES = {
    "AGPL": ("(?:affero general public license(?: agpl)?|agpl)", ("3.0",)),
    "LGPL": (
        "(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
        ("3.0", "2.1", "2.0"),
    ),
    "GPL": ("(?:general public license(?: gpl)?|gpl)", ("3.0", "2.0", "1.0")),
}
_PUBLISHED_BY_FSF_PATTERN = (
    "(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_OR_LATER_PATTERN = "(?: of the license)? or (?:at your option )?(?:any )?later"

# Creative Commons conditions, their valid combinations (longest first), and versions.
_CC_CONDITION_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
}
_CC_VARIANTS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")
_CC_PREFIX_PATTERN = "(?:cc|creative commons|creativecommons org licenses)"


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"(?: version)? {major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def _build_gnu_patterns() -> dict[str, str]:
    patterns = {}
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        for version in versions:
            pattern = f"(?:gnu )?{name_pattern}{_PUBLISHED_BY_FSF_PATTERN}{_build_version_pattern(version)}"
            patterns[f"{family}-{version}-or-later"] = pattern + _OR_LATER_PATTERN
            patterns[f"{family}-{version}-only"] = pattern
        patterns[family] = f"(?:gnu )?{name_pattern}"
    return patterns


def _build_cc_patterns() -> dict[str, str]:
    patterns = {"CC0-1.0": "(?:cc0|creative commons (?:cc0|zero))"}
    for variant in _CC_VARIANTS:
        pattern = " ".join(
            [
                _CC_PREFIX_PATTERN,
                *(_CC_CONDITION_PATTERNS[part] for part in variant.split("-")),
            ]
        )
        for version in _CC_VERSIONS:
            patterns[f"CC-{variant}-{version}"] = (
                f"{pattern}(?: license)?{_build_version_pattern(version)}"
            )
        patterns[f"CC-{variant}"] = pattern
    return patterns


# Licence names as they appear after a grant prefix such as "under the". The first match wins.
LICENSE_NAME_PATTERNS = {
    "Apache-2.0": f"apache(?: software)?(?: license)?{_build_version_pattern('2.0')}",
    "MPL-2.0": f"(?:mozilla public license|mpl){_build_version_pattern('2.0')}",
    "MPL-1.1": f"(?:mozilla public license|mpl){_build_version_pattern('1.1')}",
    "EPL-2.0": f"(?:eclipse public license|epl){_build_version_pattern('2.0')}",
    "EPL-1.0": f"(?:eclipse public license|epl){_build_version_pattern('1.0')}",
    "BSL-1.0": f"(?:boost software license|bsl{_build_version_pattern('1.0')})",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "MIT": f"mit{_LICENSE_SUFFIX_PATTERN}",
    "ISC": f"isc{_LICENSE_SUFFIX_PATTERN}",
    "Unlicense": "unlicense",
    **_build_gnu_patterns(),
    **_build_cc_patterns(),
}

# A grant is this prefix followed by a licence name. Its sentence ID is "under:" plus that name.
GRANT_PREFIX_PATTERN = f"(?:under|governed by|subject to) {_TERMS_OF_PATTERN}"

# Sentence ID -> distinguishing phrase, for all other known sentences.
SENTENCE_PATTERNS = {
    "denial": f"(?:not|never|no longer|isn t) (?:be )?{_GRANT_VERB_PATTERN} under {_TERMS_OF_PATTERN}[a-z0-9]+",
    "reserved": "all rights reserved",
    "public_domain": "(?:released|placed|dedicated|work is) (?:in|into|to) the public domain",
    "unencumbered": "this is free and unencumbered software",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_notice": "this permission notice appear in all copies",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
}

# Rules are applied in order and consume the sentences they match, so a longer rule must come
# before any rule that matches a subset of its sentences.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "mit_grant mit_notice mit_as_is?"),
    LicenseRule("MIT-0", "mit_grant mit_as_is"),
    LicenseRule("ISC", "isc_grant isc_notice isc_as_is?"),
    LicenseRule("0BSD", "isc_grant isc_as_is"),
    LicenseRule("Unlicense", "unencumbered public_domain"),
    LicenseRule("public-domain", "public_domain"),
)
