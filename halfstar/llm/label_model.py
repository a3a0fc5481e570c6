"""Estimate each labeling rule's accuracy from the agreement between rules alone, by expectation-maximisation.

This is the two-class model of Dawid and Skene (1979). Its only input is the count of each vote pattern,
a table of at most 3 ** n_rules rows regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: a rule rarely flags good text, but it detects only the kind of bad text that it was written for.
# Each prior has the weight of PRIOR_PSEUDOCOUNT documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.97
PRIOR_ACCURACY_ON_BAD = 0.3
PRIOR_PSEUDOCOUNT = 10
TOLERANCE = 1e-7
MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio of each vote, per rule. A rule no better than chance gets zero weight."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad


def fit_label_model(
    pattern_counts: Mapping[Sequence[int], int],
    n_rules: int,
    max_iterations: int = MAX_ITERATIONS,
) -> LabelModel:
    """Fit the model to the document count of each vote pattern. An empty input returns the prior.

    Raises ``RuntimeError`` if the model does not converge within ``max_iterations``.
    """
    model = LabelModel(
        PRIOR_GOOD_SHARE,
        (PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    sorted_counts = sorted(pattern_counts.items())
    for _ in range(max_iterations):
        model, previous_model = _run_em_step(model, sorted_counts), model
        if math.dist(model.parameters(), previous_model.parameters()) < TOLERANCE:
            return model
    raise RuntimeError(
        f"the rule accuracies did not settle in {max_iterations} iterations"
    )


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[Sequence[int], int]]
) -> LabelModel:
    """Compute the expected vote counts per class from each pattern's posterior, and re-estimate the parameters."""
    vote_weights = model.evidence()
    counts_on_good, counts_on_bad = (
        [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in vote_weights]
        for _ in range(2)
    )
    n_good = n_bad = 0.0
    for votes, count in pattern_counts:
        log_odds = model.prior_log_odds + sum(
            weights[vote] for weights, vote in zip(vote_weights, votes)
        )
        expected_good = count * (1 + math.tanh(log_odds / 2)) / 2
        n_good = n_good + expected_good
        n_bad = n_bad + count - expected_good
        for rule, vote in enumerate(votes):
            counts_on_good[rule][vote] += expected_good
            counts_on_bad[rule][vote] += count - expected_good
    return LabelModel(
        _share(n_good, n_bad, PRIOR_GOOD_SHARE),
        tuple(
            _share(counts[GOOD], counts[BAD], PRIOR_ACCURACY_ON_GOOD)
            for counts in counts_on_good
        ),
        tuple(
            _share(counts[BAD], counts[GOOD], PRIOR_ACCURACY_ON_BAD)
            for counts in counts_on_bad
        ),
    )


def _share(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * PRIOR_PSEUDOCOUNT) / (
        successes + failures + PRIOR_PSEUDOCOUNT
    )
