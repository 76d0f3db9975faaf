"""Aggregate heuristic votes without ground truth labels, using the Dawid-Skene model (1979)."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Counts per vote pattern are collected to the driver, and n labellers can produce up to 3^n patterns.
MAX_LABELLERS = 10

# Priors, each weighted by a pseudo-count of a few documents. They identify which class is the good one and prevent
# a corpus with no bad documents from being split into two classes anyway.
_PRIOR_DOCUMENTS = 4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4


def vote(is_good: Column, is_bad: Column) -> Column:
    """Return a labeller's vote, abstaining when neither condition is true (for example, on null input)."""
    return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def vote_by_threshold(metric: Column, good_below: float, bad_above: float) -> Column:
    """Vote by thresholding a metric for which lower values are better."""
    return vote(metric < good_below, metric > bad_above)


@dataclass(frozen=True)
class LabellerAccuracy:
    """A labeller's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, label: int) -> float:
        """Return a vote's log-likelihood ratio of good to bad, or 0 for an abstention or worse-than-chance labeller."""
        if label == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        return math.log(
            self.on_good / (1 - self.on_bad)
            if label == GOOD
            else (1 - self.on_good) / self.on_bad
        )


@dataclass(frozen=True)
class LabelModel:
    """The class prior and per-labeller accuracies. Assumes votes are conditionally independent given the true class."""

    good_share: float
    accuracies: Mapping[str, LabellerAccuracy]

    @classmethod
    def fit(
        cls, votes: DataFrame, max_iterations: int = 200, tolerance: float = 1e-9
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over all rows. `votes` has one column per labeller."""
        if len(votes.columns) > MAX_LABELLERS:
            raise ValueError(f"At most {MAX_LABELLERS} labellers are supported")
        counts = {
            tuple(row[:-1]): row[-1]
            for row in sorted(votes.groupBy(*votes.columns).count().collect())
        }
        posteriors = {pattern: 0.3 ** pattern.count(BAD) for pattern in counts}
        for _ in range(max_iterations):
            model = cls._most_likely(votes.columns, counts, posteriors)
            previous_posteriors, posteriors = posteriors, {
                pattern: model._belief(pattern) for pattern in counts
            }
            if all(
                abs(posteriors[pattern] - previous_posteriors[pattern]) < tolerance
                for pattern in counts
            ):
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given a struct of its votes."""
        log_odds = lit(self._prior_log_odds)
        for name, accuracy in self.accuracies.items():
            log_odds += lit(
                [accuracy.evidence(label) for label in (BAD, ABSTAIN, GOOD)]
            )[votes[name] - BAD]
        return 1 / (1 + exp(-log_odds))

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _belief(self, pattern: tuple[int, ...]) -> float:
        log_odds = self._prior_log_odds + sum(
            map(LabellerAccuracy.evidence, self.accuracies.values(), pattern)
        )
        return 1 / (1 + math.exp(-log_odds))

    @classmethod
    def _most_likely(
        cls, labeller_names: list[str], counts: dict, posteriors: dict
    ) -> "LabelModel":
        good_counts = {
            pattern: count * posteriors[pattern] for pattern, count in counts.items()
        }
        bad_counts = {
            pattern: count - good_counts[pattern] for pattern, count in counts.items()
        }

        def smooth_ratio(numerator: float, denominator: float, prior: float) -> float:
            return (numerator + _PRIOR_DOCUMENTS * prior) / (
                denominator + _PRIOR_DOCUMENTS
            )

        def estimate_accuracy(
            labeller_index: int, class_counts: dict, true_label: int, prior: float
        ) -> float:
            correct_votes = sum(
                weight
                for pattern, weight in class_counts.items()
                if pattern[labeller_index] == true_label
            )
            total_votes = sum(
                weight
                for pattern, weight in class_counts.items()
                if pattern[labeller_index] != ABSTAIN
            )
            return smooth_ratio(correct_votes, total_votes, prior)

        accuracies = {
            name: LabellerAccuracy(
                estimate_accuracy(index, good_counts, GOOD, _PRIOR_ON_GOOD),
                estimate_accuracy(index, bad_counts, BAD, _PRIOR_ON_BAD),
            )
            for index, name in enumerate(labeller_names)
        }
        return cls(
            smooth_ratio(
                sum(good_counts.values()), sum(counts.values()), _PRIOR_GOOD_SHARE
            ),
            accuracies,
        )
