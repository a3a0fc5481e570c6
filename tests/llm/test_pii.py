"""Tests for regex-based PII detection and context-based identifier discovery. All personal data here is synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.pii import BootstrapConfig, find_personal_data, redact, with_pii_spans
from halfstar.llm.pii_mentions import (
    BASE_KINDS,
    CONTEXT_SHAPES,
    find_base_entities,
    mentions,
)
from halfstar.llm.queries import personal_data
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import NO_BROADCAST, get_dataset_dir, session_settings, table

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "0",
    "25",
    "256",
    "1.1",
    "b.c",
    "4111 1111 ",
    "1111",
    "+1 555",
]


def passes_luhn(digits):
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (
        sum(
            doubled[digit] if position % 2 else digit
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_entities(text):
    patterns = dict(
        email=r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        ip=r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        card=r"[0-9]([\x20-]?[0-9])+",
        phone=r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind != "phone" or 9 <= len(digits) <= 15:
                yield kind, *match.span()


def make_two_step_context_chain():
    """Build rows where email addresses support one context pattern, and the codes it matches support a second."""
    rows = [f"w{n}x reach me at user{n}@example.com" for n in range(12)]
    rows += [f"reach me at ID-10000{n}" for n in range(4)] + [
        f"member number: ID-10000{n}" for n in range(4)
    ]
    rows += ["member number: ZZ-999999", "so ID-100000 it is"] + [
        f"part no 55500{n}" for n in range(9)
    ]
    return list(enumerate(rows + ["part no user0@example.com"] * 50))


def make_context_chain(steps):
    """Build rows where each context is trusted only after the code it shares with the previous one is discovered."""
    rows = ["step0 first@example.com"] + [
        f"step{'x' * n}0 user{k}@example.com" for n in range(steps) for k in range(4)
    ]
    rows += [
        f"step{'x' * n}0 ID-10000{k}"
        for n in range(steps)
        for k in (n - 1, n)
        if k >= 0
    ]
    return list(enumerate(rows))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_entities_match_reference_regexes(text):
    assert list(find_base_entities(text)) == list(reference_entities(text))


def test_long_repetitive_inputs_scan_in_linear_time():
    for text in (
        "1" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 250_000,
        "a-" * 250_000 + "@",
        "9" * 5_000 + ".1.1.1",
    ):
        assert all(kind not in BASE_KINDS for kind, _, _ in mentions(text))


def test_typical_documents_match_reference(spark):
    def summarize(doc_id, text):
        entities = list(reference_entities(text))
        serialized = ",".join(":".join(map(str, span)) for span in entities)
        counts = [sum(span[0] == kind for span in entities) for kind in BASE_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = {
        row[0]: summarize(*row) for row in read_stored_rows(get_dataset_dir("sf0.01"))
    }
    actual = personal_data(spark, get_dataset_dir("sf0.01")).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        row[:6] for row in expected.values()
    )
    assert all(row.spans.startswith(expected[row.doc_id][6]) for row in actual)


def test_discovers_identifiers_over_successive_generations(spark):
    rows = make_two_step_context_chain()
    with session_settings(spark, NO_BROADCAST):
        findings = find_personal_data(
            documents(spark, rows), BootstrapConfig(min_confidence=0.45)
        )
        spans = findings.mentions.where("kind = 'identifier'").collect()
    values = sorted(
        (rows[row.doc_id][1][row.start : row.end], row.generation) for row in spans
    )
    assert values == sorted(
        [(f"ID-10000{n}", 1) for n in (0, 0, 0, 1, 1, 2, 2, 3, 3)] + [("ZZ-999999", 2)]
    )
    trusted_patterns = {row.pattern for row in findings.patterns.collect()}
    assert {
        "reach me at <>",
        "member number : <>",
    } <= trusted_patterns and "part no <>" not in trusted_patterns


def make_labelled_corpus(n_texts):
    """Return (rows, identifiers), with emails, identifiers and non-PII codes inserted with and without context cues."""
    rng = random.Random(5)
    texts = []
    identifiers = [f"kx{n * 7919 + 10_000}" for n in range(n_texts // 20)]
    non_pii_codes = ["1990s", "mp3", "5pm", "covid19", "h264", "win32api"]
    for n in range(n_texts):
        words = generate_text(n, 30).split()
        cue = rng.choice(["reach me at", "my login is"])
        value = rng.choices(
            [f"user{n}@example.com", rng.choice(identifiers), "5pm", "home"],
            [80, 16, 1, 3],
        )[0]
        for phrase in (
            f"the other{n}@example.com",
            f"the {rng.choice(non_pii_codes)}",
            f"{cue} {value}",
        ):
            words.insert(rng.randrange(len(words)), phrase)
        texts.append(" ".join(words + [rng.choice(identifiers)] * (n % 15 == 0)))
    return list(enumerate(texts)), identifiers


def reference_bootstrap(rows, config):
    """Map each known value to the generation that discovered it. Assumes all tokens are space-delimited."""
    words_by_pattern = defaultdict(list)
    contexts = defaultdict(set)
    for words in (text.split() for _, text in rows):
        for index, word in enumerate(words):
            valid_shapes = [
                (left, right)
                for left, right in CONTEXT_SHAPES
                if left <= index < len(words) - right
            ]
            patterns = tuple(
                (
                    *words[index - left : index],
                    None,
                    *words[index + 1 : index + 1 + right],
                )
                for left, right in valid_shapes
            )
            contexts[word].add(patterns)
            for pattern in patterns:
                words_by_pattern[pattern].append(word)
    known = {word: (1, 0) for word in contexts if "@" in word}
    for generation in range(1, len(contexts)):
        trusted_patterns = {}
        for pattern, words in words_by_pattern.items():
            codes = [word for word in words if not word.isalpha()]
            support_scores = [known[code][0] for code in set(codes) if code in known]
            mean_confidence = sum(
                known[word][0] for word in words if word in known
            ) / len(words)
            confidence = min(
                sum(support_scores) / (len(set(codes)) + 1), mean_confidence
            )
            if (
                confidence >= config.min_confidence
                and len(support_scores) >= config.min_support
            ):
                trusted_patterns[pattern] = confidence
        for word in [
            word for word in contexts if not word.isalpha() and word not in known
        ]:
            context_scores = [
                max(
                    (trusted_patterns.get(pattern, 0) for pattern in patterns),
                    default=0,
                )
                for patterns in contexts[word]
            ]
            if sum(map(bool, context_scores)) >= config.min_share * len(context_scores):
                known[word] = max(context_scores), generation
    return {word: generation for word, (_, generation) in known.items()}


def test_discovery_matches_reference_bootstrap(spark):
    rng = random.Random(2)
    rows = []
    config = BootstrapConfig(min_confidence=0.27)
    values = [f"u{n}@example.com" for n in range(14)] + [f"code{n}x" for n in range(40)]
    for n in range(400):
        step = rng.randrange(14)
        token = rng.choice([*values[3 * step : 3 * step + 14], "word"])
        rows.append(
            (n, f"{rng.choice('xy')} {'c' * (step + 1)} {token} {rng.choice('pq')}")
        )
    spans = find_personal_data(documents(spark, rows), config).mentions.collect()
    expected = reference_bootstrap(rows, config)
    assert {
        rows[row.doc_id][1][row.start : row.end]: row.generation for row in spans
    } == expected
    assert max(expected.values()) >= 2 and len(expected) < len(values)


def test_detects_identifiers_without_false_positives(spark):
    rows, identifiers = make_labelled_corpus(1_000)
    findings = find_personal_data(documents(spark, rows))
    spans = findings.mentions.where("kind = 'identifier'").collect()
    detected = Counter(rows[row.doc_id][1][row.start : row.end] for row in spans)
    expected = Counter(
        word for _, text in rows for word in text.split() if word in identifiers
    )
    assert detected <= expected and detected.total() >= 0.95 * expected.total()
    assert not {"the <>", "is <>", ". <>"} & {
        row.pattern for row in findings.patterns.collect()
    }


def test_short_code_is_redacted_only_in_trusted_context(spark):
    texts = [f"reach me at user{n}@example.com" for n in range(12)] + [
        "reach me at 5pm",
        "we close by 5pm",
    ]
    docs = documents(spark, list(enumerate(texts)))
    redacted = (
        redact(docs, find_personal_data(docs)).where("doc_id >= 12").orderBy("doc_id")
    )
    assert [row.text for row in redacted.collect()] == [
        "reach me at [IDENTIFIER]",
        "we close by 5pm",
    ]


def test_discovery_reaches_end_of_long_context_chain(spark):
    rows = make_context_chain(5)
    spans = (
        find_personal_data(documents(spark, rows))
        .mentions.where("kind = 'identifier'")
        .collect()
    )
    values = {
        (rows[row.doc_id][1][row.start : row.end], row.generation) for row in spans
    }
    assert values == {(f"ID-10000{n}", n + 1) for n in range(5)}


def test_discovery_raises_when_generation_limit_is_exceeded(spark):
    with pytest.raises(RuntimeError, match="still being discovered"):
        find_personal_data(
            documents(spark, make_context_chain(2)), BootstrapConfig(generations=1)
        )


def test_accepts_known_identifiers_as_seeds(spark):
    seeds = table(spark, [(f"55500{n}",) for n in range(7)], "value string")
    findings = find_personal_data(
        documents(spark, make_two_step_context_chain()[22:31]), seeds=seeds
    )
    assert (
        sorted(row.generation for row in findings.mentions.collect())
        == [0] * 7 + [1] * 2
    )


def test_redacts_short_and_long_identifiers_in_trusted_context(spark):
    values = [f"user{n}@example.com" for n in range(12)] + [
        "customer_account_12345678",
        "AB-12345",
        "jdoe_77",
        "5",
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [f"reach me at {value}" for value in values] + ["ask jdoe_77", "an mp3"]
            )
        ),
    )
    texts = [
        row.text
        for row in redact(docs, find_personal_data(docs)).orderBy("doc_id").collect()
    ]
    assert texts[12:] == ["reach me at [IDENTIFIER]"] * 3 + [
        "reach me at 5",
        "ask [IDENTIFIER]",
        "an mp3",
    ]


def test_accepts_any_token_as_seed(spark):
    values = ["customer_account_12345678", "AB-12345", "jdoe_77", "4821", "j.doe"]
    docs = documents(
        spark, [(n, f"see {value.upper()}, page 48") for n, value in enumerate(values)]
    )
    findings = find_personal_data(
        docs, seeds=table(spark, [(value,) for value in values], "value string")
    )
    assert [row.text for row in redact(docs, findings).collect()] == [
        "see [IDENTIFIER], page 48"
    ] * len(values)


def test_redacts_edge_case_rows(spark):
    raw_text = (
        "😀 a@b.co, 10.0.0.1@x.org or +1 555 010 9999.1.2.3; card 4111-1111-1111-1111"
    )
    redacted_text = "😀 [EMAIL], [EMAIL] or [PHONE]; card [CARD]"
    docs = documents(
        spark,
        edge_case_documents()
        + [(1, raw_text), (1, raw_text), (None, raw_text), (1, "nothing")],
    )
    findings = find_personal_data(docs)
    expected = documents(
        spark,
        edge_case_documents()
        + [
            (1, redacted_text),
            (1, redacted_text),
            (None, redacted_text),
            (1, "nothing"),
        ],
    )
    assert to_multiset(redact(docs, findings)) == to_multiset(expected)
    for row in with_pii_spans(docs, findings).collect():
        assert list(map(tuple, row.spans)) == (
            list(reference_entities(raw_text)) if row.text == raw_text else []
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert with_pii_spans(docs, find_personal_data(docs)).collect() == []
