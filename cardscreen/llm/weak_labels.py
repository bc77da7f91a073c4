"""Weak supervision: votes of fallible labelers turned into one probability.

A vote is 1 (yes), -1 (no) or 0 (abstain). How often each labeler says yes when
the hidden answer is yes, and when it is no, is estimated by expectation
maximisation over the distinct combinations of votes. Their number is bounded by
3 to the number of labelers, so the fit costs the same however many rows voted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reliability:
    """``prior``: share of yes answers. ``yes``: chance of a yes vote given yes, and given no."""

    prior: float
    yes: tuple[tuple[float, float], ...]

    def weights(self) -> tuple[float, list[tuple[float, float]]]:
        """Log odds: of the prior, and of a yes and a no vote of each labeler."""
        return (math.log(self.prior / (1 - self.prior)),
                [(math.log(t / f), math.log((1 - t) / (1 - f))) for t, f in self.yes])


def fit(patterns: Sequence[tuple[Sequence[int], int]], start: Reliability,
        certainty: float = 20.0, most: float = 0.97, rounds: int = 100) -> Reliability:
    """Estimate reliabilities from (votes, rows with these votes), starting from a belief.

    The belief counts as much as ``certainty`` rows for each answer, so a few
    rows cannot turn it over. No labeler is taken for worse than chance, nor for right
    on more than ``most`` of the rows whose answer is yes, so none has a veto.
    """
    now = start
    for _ in range(rounds):
        bias, weights = now.weights()
        total = yes_rows = 0.0
        seen = [[0.0] * 4 for _ in weights]  # yes votes and votes, given yes and given no
        for votes, n in patterns:
            odds = bias + sum(w[0] if v > 0 else w[1] for v, w in zip(votes, weights) if v)
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            total, yes_rows = total + n, yes_rows + p * n
            for s, v in zip(seen, votes):
                if v:
                    s[0] += p * n * (v > 0)
                    s[1] += p * n
                    s[2] += (1 - p) * n * (v > 0)
                    s[3] += (1 - p) * n
        rates = []
        for s, (t, f) in zip(seen, start.yes):
            t = (s[0] + certainty * t) / (s[1] + certainty)
            f = (s[2] + certainty * f) / (s[3] + certainty)
            t = min(max(t, 0.5), most)
            rates.append((t, max(min(f, t - 1e-6), 1e-6)))
        prior = (yes_rows + certainty * start.prior) / (total + certainty)
        new = Reliability(min(max(prior, 1e-3), 1 - 1e-3), tuple(rates))
        done = all(abs(a - b) < 1e-6 for x, y in zip(new.yes, now.yes) for a, b in zip(x, y))
        now = new
        if done:
            break
    return now


def vote_patterns(votes: DataFrame, labelers: Sequence[str]) -> list[tuple[tuple[int, ...], int]]:
    """The distinct vote combinations with their number of rows."""
    counted = votes.groupBy(*labelers).agg(F.count("*").alias("rows_voted")).collect()
    return sorted((tuple(r[c] for c in labelers), r["rows_voted"]) for r in counted)


def probability(labelers: Sequence[str], reliability: Reliability) -> Column:
    """The probability of yes given the labelers' vote columns."""
    bias, weights = reliability.weights()
    odds = F.lit(bias)
    for name, (yes, no) in zip(labelers, weights):
        odds += F.when(F.col(name) > 0, yes).when(F.col(name) < 0, no).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))
