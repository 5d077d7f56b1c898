import random
import textwrap
from collections import Counter
from difflib import SequenceMatcher

import pytest

from hearthbook.llm.license_templates import TEMPLATES
from hearthbook.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows

SCANNER = LicenseScanner()
MIT, BSD_3 = (
    max((template for name, template in TEMPLATES if name == license_id), key=len)
    for license_id in ("MIT", "BSD-3-Clause")
)


def scan(text):
    return SCANNER.scan([text.encode()])[0]


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_template_in_wrapped_comment_matches_only_its_own_license(number):
    rng, (name, template) = random.Random(number), TEMPLATES[number]
    result = scan(
        f"{random_text(rng, 50)}\n{textwrap.indent(textwrap.fill(template.upper(), 40), ' * ')}\n{random_text(rng, 50)}"
    )
    assert result["licenses"] == [name]
    assert [
        (match["differences"], match["saved_bytes"] > 0) for match in result["findings"]
    ] == [([], True)]


def test_compression_ranks_correct_template_first():
    words = "".join(char if char.isalnum() else " " for char in BSD_3.lower()).split()
    top_indices = SCANNER.savings(words).argsort()[::-1][:2]
    assert [TEMPLATES[index][0] for index in top_indices] == [
        "BSD-3-Clause",
        "BSD-2-Clause",
    ]


@pytest.mark.parametrize(
    ("before", "expected"),
    [
        ("", ["GPL-2.0"]),
        ("SPDX-License-Identifier: GPL-2.0", ["GPL-2.0", "GPL-2.0"]),
        ("All rights reserved.", ["LicenseRef-All-Rights-Reserved", "GPL-2.0"]),
    ],
)
def test_detects_short_notice_when_long_templates_have_higher_compression_savings(
    before, expected
):
    result = scan(
        f"{before}\nThis program is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License version 2 as published by the Free Software Foundation."
    )
    assert [match["license"] for match in result["findings"]] == expected
    assert result["licenses"] == sorted(set(expected))


@pytest.mark.parametrize(
    "around", ["", "It was filed under the old rules, in 2.0 or 4.0 copies."]
)
@pytest.mark.parametrize(
    ("notice", "name", "similarity"),
    [
        ("Licensed under the Apache License 2.0", "Apache-2.0", 12 / 13),
        (
            "licensed under a Creative Commons Attribution License 4.0",
            "CC-BY-4.0",
            10 / 11,
        ),
        (
            "Once under the Apache License, Version 1.1, and now under the Apache License 2.0",
            "Apache-2.0",
            12 / 13,
        ),
    ],
)
def test_fuzzy_match_extends_past_last_exact_phrase(around, notice, name, similarity):
    result = scan(f"{around} {notice}. {around}")
    assert result["licenses"] == [name]
    assert [match["similarity"] for match in result["findings"]] == [
        pytest.approx(similarity)
    ]


@pytest.mark.parametrize("min_similarity", [0.6, 0.8, 0.9])
def test_detects_every_notice_meeting_min_similarity(min_similarity):
    # Synthetic templates, with deliberate word insertions, deletions and substitutions.
    rng = random.Random(0)
    for length in (4, 5, 7, 12, 40):
        template_words = [f"word{index}" for index in range(length)]
        scanner = LicenseScanner(
            [("Made-Up", " ".join(template_words))], min_similarity
        )
        for _ in range(60):
            notice = list(template_words)
            for _ in range(rng.randint(1, 1 + length // 4)):
                position = rng.randint(2, len(notice) - 2)
                notice[
                    position : min(position + rng.randint(0, 1), len(notice) - 2)
                ] = ["other"] * rng.randint(0, 1)
            result = scanner.scan(
                [
                    f"{random_text(rng, 30)} {' '.join(notice)} {random_text(rng, 30)}".encode()
                ]
            )[0]
            if SequenceMatcher(None, template_words, notice).ratio() >= min_similarity:
                assert result["licenses"] == ["Made-Up"], notice


def test_differences_are_reported_and_only_material_ones_block_confirmation():
    # Both notices are deliberately altered; the company is fictional.
    holder_result = scan(BSD_3.replace("the copyright holder", "Example Ltd"))
    assert holder_result["licenses"] == ["BSD-3-Clause"]
    assert holder_result["findings"][0]["differences"] == [
        "the copyright holder -> example ltd"
    ]
    negated_result = scan(MIT.replace("hereby granted", "hereby not granted"))
    assert negated_result["licenses"] == []
    assert [
        (match["license"], match["differences"]) for match in negated_result["findings"]
    ] == [("MIT", ["-> not"])]


@pytest.mark.parametrize(
    "text",
    [
        "She lost her license under the terms of the new law, and all rights of appeal.",
        "Licensed under the Apache License, Version 1.1.",
        "This is under the GNU General Public License, version 1.",
        "Shared as CC BY-NC 3.0.",
    ],
)
def test_unrelated_text_and_unsupported_versions_are_not_confirmed(text):
    assert scan(text)["licenses"] == []


def test_detects_adjacent_and_repeated_notices_with_byte_offsets():
    text = f"É. All rights reserved. Released under the MIT License or CC BY-SA 4.0. {BSD_3 * 12}"
    findings = scan(text)["findings"]
    expected = [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
        "CC-BY-SA-4.0",
        *["BSD-3-Clause"] * 12,
    ]
    assert [match["license"] for match in findings] == expected
    assert (
        text.encode()[findings[0]["start"] : findings[0]["end"]]
        == b"All rights reserved"
    )


def test_matches_do_not_cross_document_boundaries():
    assert [
        result["findings"] for result in SCANNER.scan([b"under the MIT", b"License"])
    ] == [[], []]


def test_custom_templates_edge_case_rows_and_empty_input(spark):
    rng = random.Random(0)
    rows = [
        *edge_case_rows(rng),
        (1, f"{random_text(rng, 50_000)} For staff use only!"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)),
        [("Staff", "for staff use only")],
    )
    actual = Counter(
        (doc_id, tuple(names))
        for doc_id, names in sorted_rows(scanned_df, "doc_id", "licenses")
    )
    assert actual == Counter((doc_id, ("Staff",) * (doc_id == 1)) for doc_id, _ in rows)
    assert scan_licenses(documents(spark, [])).isEmpty()
