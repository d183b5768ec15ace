"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are Java regular expressions over normalised text: lower case, "license" for "licence",
and one space for every run of non-alphanumeric characters. ``…`` is a wildcard for a name or a clause.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "unknown",
    "reserved",
)


class Rule(NamedTuple):
    """A licence and the ordered sentence ids that identify it; ``?`` marks an optional sentence."""

    license: str
    category: str
    sentences: str


class Rulebook(NamedTuple):
    """Prefilter keywords, sentence patterns and rules for licence detection.

    Every known sentence contains one of the ``cues`` keywords, so text without any is skipped.
    """

    cues: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[Rule]


def _version_pattern(version: str) -> str:
    return f"(?: version | v |v| v| ){version}"


def _gnu_pattern(name: str, abbreviation: str, version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    version_suffix = "(?: of the license)?(?: only| or(?: at your option)?(?: any)? later(?: version)?)?"
    title = f"(?:gnu )?(?:{name} public license(?: {abbreviation})?|{abbreviation})"
    return f"{title}{publisher}{_version_pattern(version)}{version_suffix}"


def _creative_commons_pattern(abbreviation: str, name: str) -> str:
    edition = r"(?: \d \d)?(?: international| unported| generic)?(?: public)?"
    return f"(?:cc {abbreviation}|creative commons {name}){edition}(?:(?: license)? cc {abbreviation}{edition})?"


# Maps each SPDX identifier to its category and a pattern that matches the licence name in prose.
_LICENSE_DEFINITIONS = {
    "CC0-1.0": (
        "public-domain",
        "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?",
    ),
    "Unlicense": ("public-domain", "unlicense"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?(?: license)?{_version_pattern('2(?: 0)?')}",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    "CC-BY": ("permissive", _creative_commons_pattern("by", "attribution")),
    "MPL-2.0": (
        "weak-copyleft",
        f"(?:mozilla public license|mpl){_version_pattern('2(?: 0)?')}",
    ),
    "LGPL-2.1": ("weak-copyleft", _gnu_pattern("lesser general", "lgpl", "2 1")),
    "LGPL-3.0": ("weak-copyleft", _gnu_pattern("lesser general", "lgpl", "3(?: 0)?")),
    "GPL-2.0": ("copyleft", _gnu_pattern("general", "gpl", "2(?: 0)?")),
    "GPL-3.0": ("copyleft", _gnu_pattern("general", "gpl", "3(?: 0)?")),
    "AGPL-3.0": ("copyleft", _gnu_pattern("affero general", "agpl", "3(?: 0)?")),
    "CC-BY-SA": (
        "copyleft",
        _creative_commons_pattern("by sa", "attribution share ?alike"),
    ),
    "CC-BY-ND": (
        "no-derivatives",
        _creative_commons_pattern("by nd", "attribution no ?deriv(?:ative)?s"),
    ),
    "CC-BY-NC": (
        "non-commercial",
        _creative_commons_pattern("by nc", "attribution non ?commercial"),
    ),
    "CC-BY-NC-SA": (
        "non-commercial",
        _creative_commons_pattern(
            "by nc sa", "attribution non ?commercial share ?alike"
        ),
    ),
    "CC-BY-NC-ND": (
        "non-commercial",
        _creative_commons_pattern(
            "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"
        ),
    ),
}

_SUBJECT = (
    r"(?:(?:this|these|the|all|its|our)(?: \w+){0,6} (?:is|are)(?: hereby)? |it is )?"
)
_GRANT = "(?:licensed|released|distributed|published|provided|(?:made )?available)"
_FREE_SOFTWARE = "you can redistribute it and or modify it"
_LICENSED_UNDER = (
    f"(?:{_SUBJECT}{_GRANT}|{_FREE_SOFTWARE}) under(?: the terms of)?(?: the| an?)?"
)
_DECLARATION = f"(?:{_LICENSED_UNDER}|spdx license identifier|license)"
_LICENSE_SUFFIX = "(?: license)?(?: the license)?"
_UNKNOWN_LICENSE_LOOKAHEAD = f"(?!{_DECLARATION} (?:{'|'.join(name for _, name in _LICENSE_DEFINITIONS.values())}){_LICENSE_SUFFIX}$)"

_SENTENCE_PATTERNS = {
    **{
        f"under-{license}": f"{_DECLARATION} {name}{_LICENSE_SUFFIX}"
        for license, (_, name) in _LICENSE_DEFINITIONS.items()
    },
    "under-unknown": f"{_UNKNOWN_LICENSE_LOOKAHEAD}(?:{_SUBJECT}licensed under .+|{_LICENSED_UNDER} .*license.*)",
    "copyright": r"copyright(?: c)? \d{4}.*",
    "rights-reserved": r"(?:(?:copyright|c|\d{4}) .*?)?all rights reserved",
    "public-domain": (
        f"{_SUBJECT}(?:(?:released|placed|dedicated) )?(?:in|into|to) the public domain"
    ),
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "unlicense-freedoms": "anyone is free to copy modify publish use compile sell or distribute …",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this"
        " software … without restriction … subject to the following conditions"
    ),
    "mit-notice": "the above copyright notice and this permission notice …",
    "mit-warranty": "the software is provided as is without warranty of any kind …",
    "isc-grant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or"
        " without fee is hereby granted …"
    ),
    "isc-warranty": "the software is provided as is and … disclaims all warranties …",
    "bsd-grant": "redistribution and use in source and binary forms … conditions are met",
    "bsd-source": r"(?:\d )?redistributions of source code must retain the above copyright …",
    "bsd-binary": r"(?:\d )?redistributions in binary form must reproduce the above copyright …",
    "bsd-advertising": r"(?:\d )?all advertising materials mentioning features or use of …",
    "bsd-endorsement": r"(?:\d )?(?:neither )?the names? of … to endorse or promote … permission",
    "bsd-warranty": (
        "this software is provided by … as is and any express(?:ed)? or implied warranties …"
    ),
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at(?: …)?",
    "apache-warranty": "unless required by applicable law or agreed to in writing software …",
    "gnu-free": r"(?:\w+ ){1,4}is free software",
    "gnu-warranty": "… is distributed in the hope that it will be useful but without any warranty",
    "gnu-implied": "without even the implied warranty of merchantability or fitness …",
    "gnu-details": "see the gnu(?: lesser| affero)? general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu … license along with …",
    "mpl-terms": (
        "this source code form is subject to the terms of the mozilla public license v 2 0"
    ),
    "mpl-copy": "if a copy of the mpl was not distributed with this file …",
}

_GNU_NOTICE = "gnu-free? under-{} gnu-warranty? gnu-implied? gnu-details? gnu-copy?"
_NOTICES = {
    "Apache-2.0": "under-{} apache-compliance? apache-copy? apache-warranty?",
    **{license: _GNU_NOTICE for license in _LICENSE_DEFINITIONS if "GPL" in license},
}

_RULES = (
    *(
        Rule(license, category, _NOTICES.get(license, "under-{}").format(license))
        for license, (category, _) in _LICENSE_DEFINITIONS.items()
    ),
    Rule("Public-Domain", "public-domain", "public-domain"),
    Rule("Unlicense", "public-domain", "unlicense-release unlicense-freedoms"),
    Rule("MIT", "permissive", "mit-grant mit-notice mit-warranty?"),
    Rule("ISC", "permissive", "isc-grant isc-warranty?"),
    Rule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-warranty"),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement bsd-warranty?",
    ),
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement bsd-warranty?",
    ),
    Rule("MPL-2.0", "weak-copyleft", "mpl-terms mpl-copy?"),
    Rule("Unknown", "unknown", "under-unknown"),
    Rule("All-Rights-Reserved", "reserved", "copyright? rights-reserved"),
)

_PREFILTER_KEYWORDS = (
    "licen right distribut permission warrant domain software advertising".split()
)

RULEBOOK = Rulebook(_PREFILTER_KEYWORDS, _SENTENCE_PATTERNS, _RULES)
