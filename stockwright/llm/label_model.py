"""A label model that estimates each labeling rule's accuracy from agreement between rules alone.

This is the Dawid and Skene (1979) model with abstentions: votes are conditionally independent given
a document's true class, and each rule has separate accuracies on good and bad documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: most documents are good, a rule rarely flags a good document, and each rule detects only
# some kinds of bad document. They also determine which latent class is good and which is bad.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_GOOD = 0.995
_PRIOR_ACCURACY_BAD = 0.25
_PRIOR_DOCUMENTS = 10

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the vote's log-likelihood ratio in favor of the document being good."""
        acc_good = self.accuracy_on_good[rule_index]
        acc_bad = self.accuracy_on_bad[rule_index]
        ratios = {
            GOOD: acc_good / (1 - acc_bad),
            ABSTAIN: 1,
            BAD: (1 - acc_good) / acc_bad,
        }
        return math.log(ratios[vote])

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(
            self.evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-self.prior_log_odds - evidence))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    rules: int,
    prior_weight: float = 0.05,
) -> LabelModel:
    """Fit the model by expectation-maximization from document counts per vote pattern.

    `prior_weight` sets the prior's strength as a fraction of the document count. This deliberately
    shrinks estimates a few points toward the prior: real rules are not independent, and without
    it a few correlated rules can collapse the bad class onto the one kind of text they detect.
    """
    counts = sorted(pattern_counts.items())
    pseudo_count = _PRIOR_DOCUMENTS + prior_weight * sum(pattern_counts.values())

    def smooth_rate(successes: float, total: float, prior: float) -> float:
        return (successes + pseudo_count * prior) / (total + pseudo_count)

    def estimate_accuracies(
        weights: list[float], label: int, prior: float
    ) -> tuple[float, ...]:
        tallies = [{GOOD: 0.0, ABSTAIN: 0.0, BAD: 0.0} for _ in range(rules)]
        for (votes, _), weight in zip(counts, weights):
            for tally, vote in zip(tallies, votes):
                tally[vote] += weight
        return tuple(
            smooth_rate(tally[label], tally[GOOD] + tally[BAD], prior)
            for tally in tallies
        )

    model = LabelModel(
        _PRIOR_GOOD_FRACTION,
        (_PRIOR_ACCURACY_GOOD,) * rules,
        (_PRIOR_ACCURACY_BAD,) * rules,
    )
    prev_posteriors = [math.inf] * len(counts)
    for _ in range(_MAX_ITERATIONS):
        posteriors = [model.posterior(votes) for votes, _ in counts]
        if all(
            abs(curr - prev) < _TOLERANCE
            for curr, prev in zip(posteriors, prev_posteriors)
        ):
            return model
        good_weights = [
            count * posterior for (_, count), posterior in zip(counts, posteriors)
        ]
        bad_weights = [
            count - weight for (_, count), weight in zip(counts, good_weights)
        ]
        model = LabelModel(
            smooth_rate(
                sum(good_weights),
                sum(good_weights) + sum(bad_weights),
                _PRIOR_GOOD_FRACTION,
            ),
            estimate_accuracies(good_weights, GOOD, _PRIOR_ACCURACY_GOOD),
            estimate_accuracies(bad_weights, BAD, _PRIOR_ACCURACY_BAD),
        )
        prev_posteriors = posteriors
    raise ArithmeticError(
        f"the rules' accuracies did not settle in {_MAX_ITERATIONS} steps"
    )
