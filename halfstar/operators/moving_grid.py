"""Grid search for the best penalty that expands the grid while the optimum lies on its boundary."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

# Scores from different passes are compared at this precision, so that floating-point summation order cannot break a tie.
TIE_DECIMALS = 12

PenaltyScores = Mapping[float, float | None]


def best_penalty(scores: PenaltyScores) -> float | None:
    """Return the penalty with the lowest score (the smallest penalty on ties), or None if none has a score."""
    candidates = [
        (round(score, TIE_DECIMALS), penalty)
        for penalty, score in scores.items()
        if score is not None
    ]
    return min(candidates)[1] if candidates else None


@dataclass(frozen=True)
class SlidingGrid:
    """A penalty grid that initially spans ``reach`` steps on each side of ``centre``, bounded by ``lowest`` and ``highest``."""

    centre: float = 3.75
    reach: int = 4
    step: float = 0.25
    lowest: float = 0.0
    highest: float = 20.0

    def __post_init__(self) -> None:
        if not 0 <= self.lowest <= self.centre <= self.highest:
            raise ValueError(
                "the centre must lie between the limits, which may not be negative"
            )
        if self.step <= 0 or self.reach < 1:
            raise ValueError("a grid needs at least one positive step each way")

    def search(
        self,
        evaluate: Callable[[Sequence[float]], PenaltyScores],
        batch_size: int,
        cached_scores: PenaltyScores | None = None,
    ) -> PenaltyScores:
        """Return the score of every penalty in the final grid, in ascending penalty order.

        Each ``evaluate`` call costs one pass over the data, however many penalties it scores, so each batch is padded to
        ``batch_size`` with the penalties likely to be needed next. Neither this prefetching nor ``cached_scores``
        changes the result: the grid still expands one step at a time.
        """
        centre, step, lowest, highest = (
            Fraction(str(x))
            for x in (self.centre, self.step, self.lowest, self.highest)
        )
        max_steps_below = (centre - lowest) // step
        max_steps_above = (highest - centre) // step
        first_index = max(-self.reach, -max_steps_below)
        last_index = min(self.reach, max_steps_above)
        cached_scores = dict(cached_scores or {})

        def get_penalties(start: int, end: int) -> list[float]:
            return [
                float(centre + index * step)
                for index in range(
                    max(start, -max_steps_below), min(end, max_steps_above) + 1
                )
            ]

        current_best = self.centre
        while True:
            grid = get_penalties(first_index, last_index)
            if unscored := [
                penalty for penalty in grid if penalty not in cached_scores
            ]:
                prefetch_candidates = set(
                    get_penalties(first_index - batch_size, last_index + batch_size)
                ).difference(cached_scores, unscored)
                nearest = sorted(
                    prefetch_candidates,
                    key=lambda penalty: (abs(penalty - current_best), penalty),
                )
                cached_scores |= evaluate(
                    sorted(unscored + nearest[: max(batch_size - len(unscored), 0)])
                )
            scores = {penalty: cached_scores[penalty] for penalty in grid}
            current_best = best_penalty(scores)
            if current_best == grid[0] and first_index > -max_steps_below:
                first_index -= 1
            elif current_best == grid[-1] and last_index < max_steps_above:
                last_index += 1
            else:
                return scores
