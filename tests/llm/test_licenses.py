"""Test the license scan against a brute-force search with every rule."""

import random
import re
from re import _parser

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    get_executed_plan,
    generate_text,
)
from tillhouse.llm.license_rules import RULES, parse_rules
from tillhouse.llm.licenses import WORD, scan_licenses

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Copyright (c) 2021 Someone. All rights\nreserved.": ["copyright", "reserved"],
    "under the GNU Lesser General Public License": ["lgpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This is not licensed under the GPL.": [],
    "ACC BY and cc bye are no licenses, nor is LİCENSE mit": [],
}


def example(parsed_pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    text = ""
    for opcode, value in parsed_pattern:
        if opcode.name == "LITERAL":
            text += chr(value)
        elif opcode.name == "RANGE":
            text += chr(rng.randint(*value))
        elif opcode.name == "CATEGORY":
            text += "7" if value.name == "CATEGORY_DIGIT" else "x"
        elif opcode.name == "IN":
            text += example([rng.choice(value)], rng)
        elif opcode.name == "BRANCH":
            text += example(rng.choice(value[1]), rng)
        elif opcode.name == "MAX_REPEAT":
            n_repeats = rng.randint(value[0], min(value[1], value[0] + 1))
            text += "".join(example(value[2], rng) for _ in range(n_repeats))
    return text


def reference_scan(text: str | None) -> tuple[int, list[tuple]]:
    """Match every rule against the full text and resolve overlapping detections pairwise."""
    words = re.findall(WORD, (text or "").encode().lower().decode())
    normalized = f" {' '.join(words)} "
    detections = sorted(
        (
            first_word := normalized.count(" ", 0, match.start()),
            first_word + match[1].count(" "),
            rank,
        )
        for rank, rule in enumerate(RULES)
        for match in re.finditer(f" (?=({rule.pattern}) )", normalized)
    )
    outermost = [
        a
        for a in detections
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (b[:2] != a[:2] or b[2] < a[2])
            for b in detections
        )
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(
            b[0] <= a[1] and a[0] <= b[1] and (b[2], b[0]) < (a[2], a[0])
            for b in outermost
        )
    ]
    return len(words), [(*hit, hit not in unsuppressed) for hit in detections]


def test_every_rule_match_contains_a_keyword():
    assert len(RULES) >= 200
    rng = random.Random(0)
    for rule in RULES:
        for _ in range(60):
            text = example(_parser.parse(rule.pattern), rng)
            assert re.fullmatch(rule.pattern, text)
            assert set(rule.keywords) & set(text.split(" ")), (rule, text)


def test_keyword_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(1)
    phrases = [example(_parser.parse(rule.pattern), rng) for rule in RULES]
    mixed_texts = [
        ", ".join(phrases[i::40]).title() + " " + generate_text(i, 20)
        for i in range(40)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *NOTICES, *mixed_texts]),
        (None, "cc by"),
        (None, "cc by"),
    ]
    scanned_df = scan_licenses(documents(spark, rows).selectExpr("*", "'old' AS score"))
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scanned_df))

    results = collect(scanned_df)
    assert len(results) == len(rows)
    for row in results:
        fields = "first_word", "last_word", "rank", "suppressed"
        detections = [
            tuple(hit[field] for field in fields) for hit in row["detections"]
        ]
        assert (row["n_words"], detections) == reference_scan(row["text"])
        assert row["licenses"] == NOTICES.get(row["text"], row["licenses"]), row["text"]
        assert (0 < row["score"] <= 1) if row["licenses"] else row["score"] == 0


def test_resolves_nested_matches_by_length_and_overlaps_by_priority(spark):
    rules = parse_rules(
        "inner ; b ; b \n left ; a ; a b c \n right ; d ; c d \n twin ; z ; z z", 1.0
    )
    (row,) = collect(scan_licenses(documents(spark, [(1, "a b c d, z z z")]), rules))
    unsuppressed = [
        (hit["label"], hit["first_word"])
        for hit in row["detections"]
        if not hit["suppressed"]
    ]
    assert unsuppressed == [("left", 0), ("twin", 4)]


def test_detects_all_notices_in_very_long_text(spark):
    scanned_df = scan_licenses(
        documents(spark, [(1, "CC BY " * 40_000 + "MIT License")])
    )
    row = scanned_df.selectExpr("size(detections) AS n", "licenses").first()
    assert (row.n, row.licenses) == (40_001, ["cc-by", "mit"])
