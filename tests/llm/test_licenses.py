"""Tests for license detection, covering common notices and likely false positives."""

import random
import re
from pathlib import Path

import pytest

from draughtline.llm import queries
from draughtline.llm.license_rules import (
    CATEGORIES,
    PERMISSIVE,
    SENTENCE_PATTERNS,
    LicenseRule,
    SentencePattern,
)
from draughtline.llm.licenses import scan_licenses
from tests.llm.support import by_id, documents, generate_text, stored

# Synthetic notices built from abbreviated license clauses.
BSD_GRANT = " * Redistribution and use in source\n * and binary forms are permitted provided that:\n"
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain this notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce this notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it.

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# You can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the
# License, or (at your option) any later version."""

CASES = {
    f"Copyright 2020 Somebody. All rights reserved.\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_ENDORSEMENT_CLAUSE}": [
        "BSD-3-Clause"
    ],
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["LicenseRef-Unknown"],
    MIT: ["MIT"],
    GPL.format("", "2"): ["GPL-2.0-or-later"],
    GPL.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    "Released under the GPLv3.": ["GPL-3.0"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. More text.": [
        "MPL-2.0"
    ],
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": ["Apache-2.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": [
        "CC-BY-SA-3.0"
    ],
    "Available under CC BY-NC-ND.": ["CC-BY-NC-ND"],
    "Licensed under CC BY 4.0": ["CC-BY-4.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Licensed under our own terms.": ["LicenseRef-Unknown"],
    "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    f"{generate_text(0, 30_000)}\nReleased under the MIT License.\nReleased under the MIT License.": [
        "MIT"
    ],
    "This is not licensed under the Apache License 2.0.": [],
    "The Apache helicopter was studied at MIT. All rights. Reserved seats are available under mitigation.": [],
    "": [],
    None: [],
}


def test_detects_licenses_in_common_notices(spark):
    rows = by_id(scan_licenses(documents(spark, list(CASES))))
    assert {row["text"]: row["licenses"] for row in rows} == CASES
    assert all((row["license"] is None) == (row["licenses"] == []) for row in rows)
    assert rows[1]["license_sentences"] == ["bsd_grant", "bsd_source", "bsd_binary"]


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SPDX_TAG = "SPDX-License-Identifier:"

# Each value lists the primary license (used for filtering), then all detected licenses if there are several.
EDGE_CASES = {
    "Copyright 2020 Acme. All rights reserved. The cover painting is in the public domain.": [
        ALL_RIGHTS_RESERVED
    ],
    "All rights reserved. The cover photo is licensed under CC BY 4.0.": [
        ALL_RIGHTS_RESERVED,
        ALL_RIGHTS_RESERVED,
        "CC-BY-4.0",
    ],
    "All rights reserved. We quote a tool here. Released under the MIT License.": [
        ALL_RIGHTS_RESERVED,
        ALL_RIGHTS_RESERVED,
        "MIT",
    ],
    "All rights reserved. Available under request.": [ALL_RIGHTS_RESERVED],
    "Copyright (c) Acme, Inc. All rights reserved.\nLicensed under the MIT License.": [
        "MIT"
    ],
    f"/* {SPDX_TAG} ISC */\n/* Copyright 2020 Acme. All rights reserved. */": ["ISC"],
    "This work is hereby dedicated to the public domain.": ["LicenseRef-Public-Domain"],
    "This work is not in the public domain. In the public domain, things differ.": [],
    "This code isn't released under the MIT License.": [],
    "This code is not\nreleased under the MIT License. It is not, however, available under CC0.": [],
    "No part of this book may be copied, stored or distributed under the ISC license.": [],
    "It is no longer licensed under the MIT license but under the AGPLv3.": [
        "AGPL-3.0"
    ],
    "Released under the GPL v2, not the MIT license.": ["GPL-2.0"],
    "If not stated otherwise, content is licensed under CC BY-ND 4.0.": [
        "CC-BY-ND-4.0"
    ],
    "It comes with no warranty and is released under the MIT License; do not remove this.": [
        "MIT"
    ],
    "Do not edit\nLicensed under a Creative Commons Attribution-No Derivatives 3.0 license": [
        "CC-BY-ND-3.0"
    ],
    "Students are subject to MIT rules on housing. The lab is governed by MIT.": [],
    "It was published under MIT supervision. Driving license: MIT": [],
    "Licensed under the MIT or GPL-3.0 licenses.": ["MIT", "MIT", "GPL-3.0"],
    "Licensed under the MIT and GPL-3.0 licenses.": ["GPL-3.0", "MIT", "GPL-3.0"],
    "Released under CC BY-NC for data and GPL or MIT licenses for code.": [
        "CC-BY-NC",
        "CC-BY-NC",
        "GPL",
        "MIT",
    ],
    "Released under the GNU General Public License.": ["GPL"],
    "Released under version 3 of the GNU Lesser General Public License.": ["LGPL-3.0"],
    "Name: tool\nLicense: MIT\nAuthor: Somebody": ["MIT"],
    '{\n  "license": "Apache-2.0",\n  "private": false\n}': ["Apache-2.0"],
    "License: Proprietary": ["LicenseRef-Proprietary"],
    f"# {SPDX_TAG} Unlicense": ["Unlicense"],
    f"// {SPDX_TAG} BUSL-1.1\npragma solidity": ["BUSL-1.1"],
    f"{SPDX_TAG} GPL-2.0+ WITH Linux-syscall-note": ["GPL-2.0-or-later"],
    f"{SPDX_TAG} MIT AND LicenseRef-Acme": [
        "LicenseRef-Unknown",
        "MIT",
        "LicenseRef-Unknown",
    ],
    f"{SPDX_TAG} BUSL-1.1) OR (MIT": ["BUSL-1.1", "BUSL-1.1", "MIT"],
    f"{SPDX_TAG} {'MIT OR ' * 5000}GPL-3.0-only": ["MIT", "MIT", "GPL-3.0"],
}


def test_handles_negations_reserved_rights_lists_metadata_fields_and_spdx_tags(spark):
    rows = by_id(scan_licenses(documents(spark, list(EDGE_CASES))))
    expected = {
        text[:90]: ([*licenses, None][0], licenses[1:] or licenses)
        for text, licenses in EDGE_CASES.items()
    }
    assert {
        row["text"][:90]: (row["license"], row["licenses"]) for row in rows
    } == expected


def test_identifies_full_license_texts(spark):
    spdx_ids = {
        "GPL-1": "GPL-1.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-3": "LGPL-3.0",
    }
    spdx_ids |= {
        "LGPL-2.1": "LGPL-2.1",
        "Artistic": "Artistic-1.0",
        "BSD": "BSD-3-Clause",
    }
    spdx_ids |= {
        name: name
        for name in (
            "GFDL-1.2",
            "GFDL-1.3",
            "MPL-1.1",
            "MPL-2.0",
            "Apache-2.0",
            "CC0-1.0",
        )
    }
    files = [
        file
        for name in spdx_ids
        if (file := Path("/usr/share/common-licenses", name)).exists()
    ]
    if not files:
        pytest.skip("this system keeps no copies of the common licences")
    rows = by_id(scan_licenses(documents(spark, [file.read_text() for file in files])))
    assert [row["license"] for row in rows] == [spdx_ids[file.name] for file in files]


PERMISSIVENESS_RANK = {
    "BUSL-1.1": 0,
    "CC-BY-NC-4.0": 1,
    "GPL-3.0": 4,
    "MPL-2.0": 4,
    "MIT": 5,
    "ISC": 5,
    "CC0-1.0": 6,
    ALL_RIGHTS_RESERVED: 0,
}


def reference_license_choice(tokens):
    """Resolve an SPDX expression to one license by recursive descent, consuming `tokens` in place."""
    alternatives = [[]]
    while tokens and (token := tokens.pop(0)) != ")":
        if token == "OR":
            alternatives.append([])
        elif token != "AND":
            alternatives[-1].append(
                reference_license_choice(tokens) if token == "(" else token
            )
    return max(
        (min(and_terms, key=PERMISSIVENESS_RANK.get) for and_terms in alternatives),
        key=PERMISSIVENESS_RANK.get,
    )


def plain_scan(lines):
    """Return the expected primary license and license list for a notice with one sentence per line."""
    license_pattern = "|".join(map(re.escape, PERMISSIVENESS_RANK))
    matches_by_line = [
        (
            []
            if re.search("not|n't|never|rules", line)
            else re.findall(license_pattern, line)
        )
        for line in lines
    ]
    applies_to_document = [
        bool(matches) and not line.startswith("The font")
        for line, matches in zip(lines, matches_by_line, strict=True)
    ]
    is_notice_line = [
        bool(matches) or "reserved" in line
        for line, matches in zip(lines, matches_by_line, strict=True)
    ]
    notice_ids = [is_notice_line[: i + 1].count(False) for i in range(len(lines))]
    candidates, detected = [], []
    for line, matches, notice_id in zip(
        lines, matches_by_line, notice_ids, strict=True
    ):
        if "reserved" in line and (notice_id, True) not in zip(
            notice_ids, applies_to_document, strict=True
        ):
            candidates = [*candidates, ALL_RIGHTS_RESERVED]
            detected = [*detected, ALL_RIGHTS_RESERVED]
        elif matches:
            tokens = re.findall(
                rf"{license_pattern}|[()]|OR|AND", line.replace(" or ", " OR ")
            )
            candidates = [*candidates, reference_license_choice(tokens)]
            detected = detected + matches
    return min(candidates, key=PERMISSIVENESS_RANK.get, default=None), list(
        dict.fromkeys(detected)
    )


def test_random_notices_match_reference_implementation(spark):
    rng = random.Random(0)

    def choose_license():
        return rng.choice(list(PERMISSIVENESS_RANK)[:-1])

    def generate_expression(depth):
        terms = [
            (
                f"({generate_expression(depth - 1)})"
                if depth and rng.random() < 0.4
                else choose_license()
            )
            for _ in range(3)
        ]
        return (
            "".join(
                f"{term} {rng.choice(['AND', 'OR'])} "
                for term in terms[: rng.randrange(3)]
            )
            + terms[2]
        )

    def generate_line():
        subject = rng.choice(["This file", "It", "The font"])
        verb = rng.choice(["is"] * 5 + ["isn't", "was never"])
        license_names = choose_license() + rng.choice(
            ["", "", f" or {choose_license()}", f" and {choose_license()}"]
        )
        grant = f"{subject} {verb} {rng.choice(['released', 'distributed'])} under the {license_names} license."
        other_lines = [
            "All rights reserved.",
            "Something else happens.",
            "Guests are subject to MIT rules.",
        ]
        return rng.choice(
            [grant, grant, f"// {SPDX_TAG} {generate_expression(2)}", *other_lines]
        )

    notices = [[generate_line() for _ in range(rng.randint(1, 5))] for _ in range(600)]
    rows = by_id(
        scan_licenses(documents(spark, ["\n".join(lines) for lines in notices]))
    )
    assert [(row["license"], row["licenses"]) for row in rows] == [
        *map(plain_scan, notices)
    ]
    assert all(
        row["license_category"] == CATEGORIES[PERMISSIVENESS_RANK[row["license"]]]
        for row in rows
        if row["license"]
    )


def test_primary_license_is_most_restrictive_and_ties_resolve_to_first(spark):
    texts = [
        f"{MIT} Pictures are licensed under CC BY-NC 4.0.",
        f"{MIT}\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}",
    ]
    rows = by_id(scan_licenses(documents(spark, texts)))
    assert [
        (row["license"], row["license_category"], row["licenses"]) for row in rows
    ] == [
        ("CC-BY-NC-4.0", "non_commercial", ["MIT", "CC-BY-NC-4.0"]),
        ("MIT", "permissive", ["MIT", "BSD-2-Clause"]),
    ]


def test_supports_custom_sentence_patterns_and_rules(spark):
    patterns = [
        SentencePattern(word, word, f"please {word}")
        for word in ("share", "credit", "enjoy")
    ]
    docs = documents(
        spark, ["Please share. Thanks. Please enjoy!", "Please enjoy. Please share."]
    )
    rows = by_id(
        scan_licenses(
            docs, patterns, [LicenseRule("Friendly", PERMISSIVE, "share credit? enjoy")]
        )
    )
    assert [row["licenses"] for row in rows] == [["Friendly"], []]


def test_every_pattern_contains_its_cue():
    assert [
        sentence
        for sentence in SENTENCE_PATTERNS
        if sentence.cue not in sentence.pattern
    ] == []


def test_query_detects_license_notices(spark, sample_folder):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    rows = by_id(queries.document_licenses(spark, sample_folder))
    assert {row["license"] for row in rows} >= set(license_by_notice.values())
    for row, doc in zip(rows, stored(sample_folder, "documents"), strict=True):
        expected = {
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in doc["text"]
        }
        if expected or not any(word in doc["text"] for word in ("under", "reserved")):
            assert set(row["licenses"]) == expected
