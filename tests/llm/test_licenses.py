"""Test license detection on realistic notices. Copyright holders and projects are fictional."""

import pyarrow.parquet as pq
import pytest

from repotide.llm import queries
from repotide.llm.license_rules import CATEGORIES, RULEBOOK
from repotide.llm.licenses import scan_licenses
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

MIT = """MIT License
Copyright (c) 2021 Jo Example
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""

GPL = """# Widget is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# Widget is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""

APACHE = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */"""

GRANT = (
    "Copyright 2020 Example Inc. All rights reserved.\nRedistribution and use in source and binary"
    " forms, with or without modification, are permitted provided that the following conditions are"
    " met:\n"
)
SOURCE = "1. Redistributions of source code must retain the above copyright notice.\n"
BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT = (
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission.\n"
)
WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE'
    " DISCLAIMED.\n"
)

CASES = {
    MIT: "MIT",
    " ".join(MIT.splitlines()[2:]): "MIT",
    GPL: "GPL-3.0",
    GPL.replace("\n", "\r\n").replace("version 3", "version 2"): "GPL-2.0",
    GPL.replace("GNU General", "GNU Lesser General"): "LGPL-3.0",
    APACHE: "Apache-2.0",
    GRANT + SOURCE + BINARY + WARRANTY: "BSD-2-Clause",
    GRANT + SOURCE + BINARY + ENDORSEMENT + WARRANTY: "BSD-3-Clause",
    GRANT + BINARY + SOURCE + WARRANTY: "All-Rights-Reserved",
    GRANT + SOURCE + "Other talk. " * 4 + BINARY + WARRANTY: "All-Rights-Reserved",
    "This Source Code Form is subject to the terms of the Mozilla Public\n"
    "License, v. 2.0.": "MPL-2.0",
    "// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;": "AGPL-3.0",
    "no full stop here\nLICENCED UNDER CC BY-NC-SA 4.0\nnor here": "CC-BY-NC-SA",
    "This work is licensed under a Creative Commons Attribution 4.0 International"
    " License.": "CC-BY",
    "Released under the MIT License. Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Released under the MIT License. Released under the ISC License.": "ISC",
    "© 2024 Example, all rights reserved": "All-Rights-Reserved",
    "Released under the MIT License. The fonts are provided under the Example Licence.": "Unknown",
    "This is not licensed under the MIT License.": None,
    "We argued about whether to be released under the MIT License or not.": None,
    "They lost their driving licence, and all rights with it.": None,
    " ".join(generate_words(0, 100_000)) + "\nReleased under the MIT License.": "MIT",
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [*enumerate(CASES), (0, MIT), (None, MIT)]
    return scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()


def test_detects_expected_license_for_each_notice(scanned):
    assert len(scanned) == len(CASES) + 2 and all(row.row == "mine" for row in scanned)
    assert [row.license for row in scanned] == [CASES[row.text] for row in scanned]


def test_reports_matched_sentences(scanned):
    rows_by_text = {row.text: row for row in scanned}
    assert [sentence.id for sentence in rows_by_text[GPL].license_sentences] == [
        "gnu-free",
        "under-GPL-3.0",
        "gnu-warranty",
        "gnu-implied",
        "gnu-details",
    ]
    assert rows_by_text[GPL].license_matches == [(0, 2, "GPL-3.0", "copyleft")]
    assert (
        rows_by_text[None].license_matches == rows_by_text[None].license_sentences == []
    )


def test_rules_use_known_sentences_and_categories():
    for rule in RULEBOOK.rules:
        assert {
            step.rstrip("?") for step in rule.sentences.split()
        } <= RULEBOOK.sentences.keys()
        assert rule.category in CATEGORIES


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_licenses_in_sample(spark, sample):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            " ".join(
                name for notice, name in license_by_notice.items() if notice in text
            ),
        )
        for doc_id, text in rows_of(
            pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text"
        )
    ]
    assert any(licenses for _, licenses in expected)
    assert (
        rows_of(queries.license_scan(spark, sample), "doc_id", "all_licenses")
        == expected
    )
