"""Quality filtering by weak supervision: a label model combines heuristic rule votes into a probability.

Requiring every rule to pass lets the least accurate rule discard good text. Here one negative vote can be outweighed,
and each rule is weighted by its accuracy as estimated from the corpus. Per-document work uses only built-in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from halfstar.functions.columns import double_sql, double_array_sql, aliased_exprs
from halfstar.llm.corpus import DocumentFields, unpack_row, pack_row
from halfstar.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from halfstar.llm.text_signals import with_text_signals
from halfstar.runtime.materialize import collect_bounded, stage


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that votes good if the SQL ``measure`` is within ``usual`` and bad if outside ``tolerated``.

    The measure is an expression over the text signals. The rule abstains when it is null or falls between the two
    ranges. Both ranges are inclusive.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        measure = expr(self.measure)
        vote = when(measure.between(*self.usual), GOOD).when(
            ~measure.between(*self.tolerated), BAD
        )
        return vote.otherwise(ABSTAIN).cast("byte")


UNLIMITED = float("inf")
RULES = (
    QualityRule("length", "n_words", (100, UNLIMITED), (50, UNLIMITED)),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.5)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.4)
    ),
    QualityRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, 1),
        (0.6, 1),
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    QualityRule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.75, 1)),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.5)),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.05),
        (0, 0.2),
    ),
    QualityRule(
        "function_words", "try_divide(n_short_words, n_words)", (0.15, 0.7), (0.05, 0.9)
    ),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", (0, 0.01), (0, 0.1)),
    QualityRule(
        "sentence_ends", "try_divide(n_closed_lines, n_lines)", (0.9, 1), (0.2, 1)
    ),
)
# Hard filter applied regardless of the votes: the text is too short to train on, or mostly repetition.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityAssessment:
    """Per-document quality results and the label model that produced them."""

    verdicts: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    fields: DocumentFields = DocumentFields(),
) -> QualityAssessment:
    """Apply the rules to each full text, estimate their accuracies from all votes, and score each document.

    ``verdicts`` has one row per input row: ``doc_id``, ``text_hash``, the signals, ``votes`` (1, 0 or -1 per rule),
    ``p_good``, ``base_failed``, and ``kept``, which is true if the base filter passes and ``p_good >= threshold``.

    Null or empty text has no words and fails the base filter. Null ids are passed through, duplicate rows each
    contribute votes and get the same result, empty input returns no rows, and other columns are ignored. Even a very
    long text is held in memory as an array of words, which is sorted once.
    """
    return _assess_signals(fields.select(docs), rules, threshold)


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged. Rows are staged with their signals to avoid a shuffle."""
    return unpack_row(
        _assess_signals(
            fields.select(docs, pack_row(docs)), rules, threshold
        ).verdicts.where("kept")
    )


def _assess_signals(
    texts: DataFrame, rules: Sequence[QualityRule], threshold: float
) -> QualityAssessment:
    with_votes = stage(with_text_signals(texts)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    vote_counts = collect_bounded(
        with_votes.groupBy("votes").count(), 3 ** len(rules), "combinations of votes"
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in vote_counts}, len(rules)
    )
    scored = with_votes.select(
        "*",
        *aliased_exprs(
            p_good=_posterior_sql(model), base_failed=BASE_FAILURE_CONDITION
        ),
    )
    return QualityAssessment(
        scored.withColumn("kept", ~col("base_failed") & (col("p_good") >= threshold)),
        model,
    )


def _posterior_sql(model: LabelModel) -> str:
    terms = [
        f"{double_array_sql(weights[vote] for vote in (BAD, ABSTAIN, GOOD))}[votes[{rule_index}] + 1]"
        for rule_index, weights in enumerate(model.evidence())
    ]
    return f"1 / (1 + exp(-({' + '.join([double_sql(model.prior_log_odds), *terms])})))"
