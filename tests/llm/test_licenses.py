"""Test the license scan against a reference that runs every signature on every text and compares all matches."""

import random
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from halfstar.llm.license_rules import MAX_MATCH_LENGTH, SIGNATURES, build_signatures
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.queries import license_labels
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    read_stored_rows,
)
from tests.support import get_dataset_dir, get_physical_plan

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
    "GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception": [
        "classpath-exception",
        "gpl-2.0-or-later",
    ],
    "Released under the MIT License.": ["mit"],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Ich komme mit. Alle Rechte vorbehalten.": ["reserved"],
    "A driving license, an apache helicopter, and acc by night": [],
}


def reference_license_scan(doc_id, text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    base_matches = [
        (position, label)
        for phrase, label in BASE_PHRASES.items()
        for position in range(len(words))
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    normalized_text = "".join(f" {word}" for word in words)
    matches = []
    for priority, rule in enumerate(SIGNATURES):
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized_text):
            matches.append(
                (
                    set(
                        range(
                            *(
                                normalized_text.count(" ", 0, offset)
                                for offset in match.span()
                            )
                        )
                    ),
                    priority,
                    rule,
                )
            )
    retained_rules = [
        rule
        for span, priority, rule in matches
        if rule.base
        or not any(
            span < other_span
            or span & other_span
            and not other_span < span
            and other_priority < priority
            for other_span, other_priority, _ in matches
        )
    ]
    positions = [position for position, _ in base_matches]
    labels = [
        sorted({label for _, label in base_matches}),
        sorted({rule.label for rule in retained_rules}),
    ]
    score = max((rule.confidence for rule in retained_rules), default=0.0)
    return (
        doc_id,
        len(words),
        len(base_matches),
        min(positions, default=None),
        max(positions, default=None),
        *labels,
        score,
    )


@settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in SIGNATURES:
        words = data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        assert len(words) <= MAX_MATCH_LENGTH and all(
            set(alternatives) & set(words) for alternatives in rule.keywords
        ), rule


def test_detects_hand_labelled_notices(spark):
    scanned = (
        scan_licenses(documents(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in scanned] == list(NOTICES.values())
    assert list(map(tuple, scanned[1].detections)) == [(0, 8, "lgpl-2.1")]


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = build_signatures(
        1.0,
        ("inner", "b", "b"),
        ("left", "a", "a b c"),
        ("right", "d", "c d"),
        ("same", "a", "a b c"),
    )
    (row,) = scan_licenses(documents(spark, [(1, "A b, c d; b c d")]), rules).collect()
    assert list(map(tuple, row.detections)) == [
        (0, 3, "left"),
        (4, 5, "inner"),
        (5, 7, "right"),
    ]


def test_edge_case_rows_and_random_notices_match_reference(spark):
    rng = random.Random(0)
    parts = [
        *NOTICES,
        *BASE_PHRASES,
        "cc",
        "_BY_",
        "é",
        "\n",
        " ",
        " ",
        "-",
        "bsd 3 clause clear",
    ]
    rows = (
        edge_case_documents()
        + [(n % 50, "".join(rng.choices(parts, k=8))) for n in range(80)]
        + [(None, "cc by")] * 3
    )
    scanned = scan_licenses(documents(spark, rows)).drop("detections")
    assert to_multiset(scanned) == to_multiset(
        reference_license_scan(*row) for row in rows
    )


def test_handles_document_with_many_matches(spark):
    (row,) = scan_licenses(documents(spark, [(1, "CC-BY " * 20_000)])).collect()
    assert (row.n_base, row.first_word, row.last_word) == (20_000, 0, 39_998)


def test_typical_documents_match_reference_without_python_udfs(spark):
    data_dir = get_dataset_dir("sf0.01")
    scanned = license_labels(spark, data_dir)
    expected = (reference_license_scan(*row) for row in read_stored_rows(data_dir))
    assert to_multiset(scanned) == to_multiset(
        (*row[:5], ",".join(row[5]), ",".join(row[6]), row[7]) for row in expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
