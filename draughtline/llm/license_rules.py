"""Sentence patterns for licence notices, and the rules that map sequences of them to licences.

Sentence patterns are regular expressions over normalised text: lowercase, American spelling, and single spaces in
place of all punctuation, so that "Version 2.0" becomes "version 2 0". Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

PROPRIETARY = "proprietary"
NON_COMMERCIAL = "non_commercial"
NO_DERIVATIVES = "no_derivatives"
UNKNOWN = "unknown"
COPYLEFT = "copyleft"
PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public_domain"

# Ordered from most to least restrictive.
CATEGORIES = (
    PROPRIETARY,
    NON_COMMERCIAL,
    NO_DERIVATIVES,
    UNKNOWN,
    COPYLEFT,
    PERMISSIVE,
    PUBLIC_DOMAIN,
)

# Pattern kinds. A clause matches anywhere, a claim only if not negated, and a title only after a non-negated grant.
CLAUSE, CLAIM, TITLE = "clause", "claim", "title"

# Built-in names emitted by the scanner: for a grant or tag covering the whole work, and for an unrecognised SPDX id.
OWN_GRANT = "own_grant"
UNLISTED_ID = "unlisted_id"


@dataclass(frozen=True)
class SentencePattern:
    """A named sentence regex. ``cue`` is a word fragment in every match, used as a prefilter to skip most texts."""

    name: str
    cue: str
    pattern: str
    kind: str = CLAUSE


@dataclass(frozen=True)
class LicenseRule:
    """A rule that identifies a licence by a sequence of sentence names, with no other known sentence in between.

    ``name?`` is optional, and ``...`` is a wildcard for any sentences. The rule doesn't apply within a contiguous run
    of known sentences that contains one listed in ``unless_beside``. A ``fallback`` rule applies only if no other rule
    finds a licence in the document.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False
    unless_beside: str = ""


# The grant phrase that precedes a licence title, and the sentence prefixes that refer to the whole work.
GRANT_PATTERN = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|offered|used|modify it|modify this document"
    r"|but|instead)(?: to you)? under|subject to|governed by)(?: either)?(?: the terms(?: and conditions)? of)?"
    r"(?: either)?(?: the| an?)?"
)
WHOLE_WORK_PATTERN = (
    r"^(?:you (?:can|may)(?: \w+){0,5}? |(?:it |(?:(?:the contents of |use of )?this|the) "
    r"(?:source )?(?:file|work|software|code|program|library|project|package|document|text|article|form)(?: form)? )?"
    r"(?:is |are |has been )?(?:free software you can redistribute it and or |hereby |dual |made )?)"
)

# Matches a negation and its scope, before punctuation is stripped. The scope ends with the clause: at a delimiter or
# contrastive conjunction, at a comma or "and" followed by a new verb, or at a line that starts a new notice.
NEGATION_PATTERN = (
    r"(?:\b(?:not(?! only)|never|cannot|no(?![ -]?deriv)|none|nothing|neither|nor)|n['’]t)\b\W*"
    r"(?:(?![;:)]|\b(?:but|instead|although|though|whereas|yet)\b"
    r"|(?:,|\band\b)(?:\W+\w+){0,3}?\W+(?:is|are|was|were|has|have|may|can)\b"
    r"|\n\W*(?:licensed|released|this|copyright)\b)[\s\S]){0,200}+"
)


def _version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    return (
        f"{major}(?: 0)?(?! [1-9]\\b)"
        if minor == "0"
        else f"{major} {minor.replace('.', ' ')}"
    )


def _versioned_title_pattern(name_pattern: str, version: str) -> str:
    separator = "(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| ?)"
    return f"(?:{name_pattern}{separator}{_version_pattern(version)}|version {_version_pattern(version)} of the {name_pattern})"


def _ambiguous_name_pattern(name: str) -> str:
    """Build a pattern that matches a name like MIT only before "license" or at the end of a grant or list item."""
    terminator = r"$| (?:or|and|with|by|see|unless|mit|isc|bsd|apache)\b| [^\p{L}\p{N}]"
    return f"{name}(?: style)?(?= licenses?\\b)|(?<!\\b(?:to|by|at|from) ){name}(?={terminator})"


_OR_LATER_PATTERN = (
    "(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?"
)
_NC = " non ?commercial"
_ND = " no ?deriv(?:ative)?s?(?: works)?"
_SA = " share ?alike"

# Versioned licences as (category, versions, {cue: name pattern}). Longer names must precede the names they contain.
_LICENSE_FAMILIES = {
    "AGPL": (
        COPYLEFT,
        "3.0",
        {"affero": "affero general public license(?: agpl)?", "agpl": "agpl"},
    ),
    "LGPL": (
        COPYLEFT,
        "2.0 2.1 3.0",
        {
            "general": "(?:lesser|library) general public license(?: lgpl)?",
            "lgpl": "lgpl",
        },
    ),
    "GPL": (
        COPYLEFT,
        "1.0 2.0 3.0",
        {"general": "general public license(?: gpl)?", "gpl": "gpl"},
    ),
    "GFDL": (
        COPYLEFT,
        "1.1 1.2 1.3",
        {"documentation": "free documentation license", "fdl": "g?fdl"},
    ),
    "MPL": (COPYLEFT, "1.1 2.0", {"mozilla": "mozilla public", "mpl": "mpl"}),
    "EPL": (COPYLEFT, "1.0 2.0", {"eclipse": "eclipse public", "epl": "epl"}),
    "EUPL": (COPYLEFT, "1.1 1.2", {"union": "european union public", "eupl": "eupl"}),
    "CDDL": (
        COPYLEFT,
        "1.0 1.1",
        {"development": "common development and distribution", "cddl": "cddl"},
    ),
    "ODbL": (COPYLEFT, "1.0", {"database": "open database license", "odbl": "odbl"}),
    "BUSL": (PROPRIETARY, "1.1", {"business": "business source", "busl": "busl"}),
    "SSPL": (PROPRIETARY, "1.0", {"server": "server side public", "sspl": "sspl"}),
    "Elastic": (PROPRIETARY, "2.0", {"elastic": r"elastic(?= license| \d)"}),
    "PolyForm-Noncommercial": (NON_COMMERCIAL, "1.0.0", {"polyform": "polyform" + _NC}),
    "BSL": (PERMISSIVE, "1.0", {"boost": "boost software", "bsl": "bsl(?= 1 0)"}),
    "Apache": (
        PERMISSIVE,
        "1.1 2.0",
        {"apache": r"apache(?: software)?(?= licenses?| ?v? ?\d)"},
    ),
    "Artistic": (
        COPYLEFT,
        "1.0 2.0",
        {"artistic": r"(?:perl )?artistic(?= license| \d)"},
    ),
    "CC-BY-NC-ND": (
        NON_COMMERCIAL,
        "2.0 2.5 3.0 4.0",
        {"commons": f"creative commons attribution{_NC}{_ND}"},
    ),
    "CC-BY-NC-SA": (
        NON_COMMERCIAL,
        "2.0 2.5 3.0 4.0",
        {"commons": f"creative commons attribution{_NC}{_SA}"},
    ),
    "CC-BY-NC": (
        NON_COMMERCIAL,
        "2.0 2.5 3.0 4.0",
        {"commons": f"creative commons attribution{_NC}"},
    ),
    "CC-BY-ND": (
        NO_DERIVATIVES,
        "2.0 2.5 3.0 4.0",
        {"commons": f"creative commons attribution{_ND}"},
    ),
    "CC-BY-SA": (
        COPYLEFT,
        "2.0 2.5 3.0 4.0",
        {"commons": f"creative commons attribution{_SA}"},
    ),
    "CC-BY": (
        PERMISSIVE,
        "2.0 2.5 3.0 4.0",
        {"commons": "creative commons attribution"},
    ),
}
_GNU_FAMILIES = ("AGPL", "LGPL", "GPL", "GFDL")

# Unversioned licences as (category, cue, title pattern). Ambiguous names come last.
_STANDALONE_LICENSES = {
    "BSD-4-Clause": (PERMISSIVE, "bsd", "bsd 4 clause|(?:4 clause|original) bsd"),
    "BSD-3-Clause": (
        PERMISSIVE,
        "bsd",
        "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    "BSD-2-Clause": (PERMISSIVE, "bsd", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "0BSD": (PERMISSIVE, "bsd", "0bsd"),
    "MIT-0": (PERMISSIVE, "mit", "mit 0"),
    "Zlib": (PERMISSIVE, "zlib", "zlib"),
    "WTFPL": (PERMISSIVE, "wtfpl", "wtfpl"),
    "CC0-1.0": (PUBLIC_DOMAIN, "cc0", "(?:creative commons )?cc0(?: 1 0)?"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense", "unlicense"),
    "LicenseRef-Proprietary": (PROPRIETARY, "proprietary", "proprietary"),
    "BSD": (PERMISSIVE, "bsd", _ambiguous_name_pattern("bsd")),
    "ISC": (PERMISSIVE, "isc", _ambiguous_name_pattern("isc")),
    "MIT": (PERMISSIVE, "mit", _ambiguous_name_pattern("mit")),
}


def _build_title_patterns() -> list[tuple[str, SentencePattern]]:
    """Return (category, title pattern) pairs in match order. Each pattern consumes the text it matches."""
    titles = []
    for family, (category, versions, name_patterns) in _LICENSE_FAMILIES.items():
        if family.startswith("CC-"):
            name_patterns = {
                **name_patterns,
                "by": f"(?:cc|creative commons(?: cc)?){family[2:].lower().replace('-', ' ')}",
            }
        for cue, name_pattern in name_patterns.items():
            name_pattern = (
                f"(?:gnu )?{name_pattern}" if family in _GNU_FAMILIES else name_pattern
            )
            suffix_patterns = (
                {"-or-later": _OR_LATER_PATTERN, "": ""}
                if family in _GNU_FAMILIES
                else {"": ""}
            )
            patterns = {
                f"{family}-{version}{suffix}": _versioned_title_pattern(
                    name_pattern, version
                )
                + suffix_pattern
                for version in versions.split()
                for suffix, suffix_pattern in suffix_patterns.items()
            }
            patterns[family] = name_pattern
            titles += [
                (category, SentencePattern(name, cue, pattern, TITLE))
                for name, pattern in patterns.items()
            ]
    return titles + [
        (category, SentencePattern(name, *title, TITLE))
        for name, (category, *title) in _STANDALONE_LICENSES.items()
    ]


def _build_gnu_heading_patterns() -> list[SentencePattern]:
    """Build patterns for the headings of the full GNU licence texts."""
    headings = []
    for family in _GNU_FAMILIES:
        _, versions, name_patterns = _LICENSE_FAMILIES[family]
        cue, full_name = next(iter(name_patterns.items()))
        for version in versions.split():
            pattern = f"^gnu {full_name} version {_version_pattern(version)}"
            headings.append(
                SentencePattern(f"{family}-{version}_heading", cue, pattern)
            )
    return headings


_TITLES = _build_title_patterns()
_HEADINGS = _build_gnu_heading_patterns()
_PUBLIC_DOMAIN_PATTERN = (
    "(?:(?<= )in|released into|placed in|placed into|dedicated to) the public domain"
)

# Key phrases from the clauses of licences that are included in full, plus generic rights statements.
SENTENCE_PATTERNS = (
    *(sentence for _, sentence in _TITLES),
    *_HEADINGS,
    SentencePattern(
        "verbatim",
        "verbatim",
        "everyone is permitted to copy and distribute verbatim copies",
    ),
    SentencePattern("end_of_terms", "conditions", "end of terms and conditions"),
    SentencePattern(
        "mit_grant",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    SentencePattern(
        "mit_notice",
        "notice",
        "the above copyright notice and this permission notice shall be included",
    ),
    SentencePattern(
        "isc_grant",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    SentencePattern(
        "bsd_grant",
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    SentencePattern(
        "bsd_source", "redistribution", "redistributions of source code must retain"
    ),
    SentencePattern(
        "bsd_binary", "redistribution", "redistributions in binary form must reproduce"
    ),
    SentencePattern(
        "bsd_advertising",
        "advertising",
        "all advertising materials mentioning features or use",
    ),
    SentencePattern(
        "bsd_endorsement",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    SentencePattern("artistic_heading", "artistic", "^the artistic license$"),
    SentencePattern(
        "artistic_intent", "artistic", "maintains some semblance of artistic control"
    ),
    SentencePattern("commons_heading", "commons", "^creative commons legal code$"),
    SentencePattern("cc0_heading", "cc0", "^cc0 1 0 universal$"),
    SentencePattern(
        "mpl_portions", "portions", "portions created by(?: \\w+){0,9} are copyright"
    ),
    SentencePattern(
        "unlicense", "unencumbered", "this is free and unencumbered software"
    ),
    SentencePattern(
        "dedication", "domain", WHOLE_WORK_PATTERN + _PUBLIC_DOMAIN_PATTERN, CLAIM
    ),
    SentencePattern("copyright", "copyright", r"^(?:portions )?copyright (?:c|\d{4})"),
    SentencePattern("rights_reserved", "reserved", "all rights reserved"),
    SentencePattern("some_grant", "licens", "licensed under", CLAIM),
)

# Rules are applied in this order. A sentence consumed by one rule is not available to later rules.
RULES = (
    LicenseRule("MPL-1.1", COPYLEFT, "MPL-1.1 mpl_portions rights_reserved"),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved",
        PROPRIETARY,
        "rights_reserved",
        unless_beside=f"{OWN_GRANT} mit_grant isc_grant bsd_grant",
    ),
    *(
        LicenseRule(
            heading.name.removesuffix("_heading"),
            COPYLEFT,
            f"{heading.name} copyright? verbatim{body}",
        )
        for heading in _HEADINGS
        for body in (" ... end_of_terms", "")
    ),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant"),
    LicenseRule("Artistic-1.0", COPYLEFT, "artistic_heading artistic_intent"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "commons_heading cc0_heading"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    *dict.fromkeys(
        LicenseRule(title.name, category, title.name) for category, title in _TITLES
    ),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, "dedication"),
    LicenseRule("LicenseRef-Unknown", UNKNOWN, UNLISTED_ID),
    *(
        LicenseRule("LicenseRef-Unknown", UNKNOWN, name, fallback=True)
        for name in ("some_grant", "mit_grant", "bsd_grant")
    ),
)
