"""Tests that document text is not shuffled unnecessarily, even when findings and schedules are too large to broadcast."""

import pytest

from halfstar.llm.mixing import (
    SINGLE_EPOCH_QUOTA,
    SourceLayout,
    MixtureTargets,
    mix_sources,
    mix_documents,
)
from halfstar.llm.pii import find_personal_data, redact
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.substrings import remove_repeats
from halfstar.runtime.session import BROADCAST_SETTING
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import sum_plan_metric, session_settings

N_DOCUMENTS, WORDS = 2_000, 60
TEXT_BYTES = N_DOCUMENTS * WORDS * 65


def make_incompressible_corpus(spark):
    """Build a corpus where 5% of documents duplicate the previous one and another 5% contain a synthetic email address."""
    words_expr = f"transform(sequence(1, {WORDS}), n -> sha2(concat(id - int(id % 20 = 1), ' ', n), 256))"
    text_expr = f"translate(array_join({words_expr}, ' '), '0123456789', 'ghijklmnop') || if(id % 20 = 5, ' a@example.com', '')"
    return spark.range(N_DOCUMENTS).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "string(least(id % 9, 5)) AS source"
    )


def shuffled_bytes(df):
    return sum_plan_metric(df, "Exchange", "shuffleBytesWritten")


def redacted(docs):
    return redact(docs, find_personal_data(docs))


@pytest.mark.parametrize("operator", [drop_near_duplicates, redacted])
def test_documents_without_findings_are_not_shuffled(spark, operator):
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        assert (
            0
            < shuffled_bytes(operator(make_incompressible_corpus(spark)))
            < 0.15 * TEXT_BYTES
        )


@pytest.mark.parametrize("operator", [drop_near_duplicates, redacted, remove_repeats])
def test_edge_case_results_match_with_and_without_broadcast(spark, operator):
    # The email address is synthetic test data.
    pii_text = generate_text(7) + " Write to ann@example.com today."
    docs = documents(
        spark,
        [
            *edge_case_documents(),
            (1, pii_text),
            (1, pii_text),
            (None, pii_text),
            (2, pii_text),
            (3, generate_text(8)),
        ],
    )
    expected = operator(docs)
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        actual = operator(docs)
    assert actual.dtypes == expected.dtypes and to_multiset(actual) == to_multiset(
        expected
    )


def test_mixing_shuffles_text_once_when_schedule_is_not_broadcast(spark):
    with session_settings(spark, {BROADCAST_SETTING: "10000"}):
        mixed_df = mix_documents(make_incompressible_corpus(spark), SINGLE_EPOCH_QUOTA)
        assert 0.5 * TEXT_BYTES < shuffled_bytes(mixed_df) < 1.1 * TEXT_BYTES


@pytest.mark.parametrize(
    "targets",
    [SINGLE_EPOCH_QUOTA, MixtureTargets({"web": 2, None: 1}, others=1, size=150_000)],
)
def test_mixed_documents_follow_schedule_with_ties_duplicates_and_epochs(
    spark, targets
):
    sources = ["web", "web", "web", "books", "code", None]
    rows = [
        (n if n % 7 else None, f"{n:04}" + "x" * (n % 11), sources[n % 6])
        for n in range(6_000)
    ]
    docs = documents(
        spark, rows + rows[:20] * 3, "doc_id long, text string, source string"
    )
    layout = SourceLayout(block_size=200)
    expected_rows = (
        mix_sources(docs, targets, layout)
        .where("start = 0")
        .orderBy("slot", "offset")
        .collect()
    )
    with session_settings(
        spark, {BROADCAST_SETTING: "100000", "spark.sql.shuffle.partitions": "33"}
    ):
        mixed_df = mix_documents(docs, targets, layout)
        assert mixed_df.dtypes == docs.dtypes and [
            row[:3] for row in mixed_df.collect()
        ] == [row[:3] for row in expected_rows]
