"""A generative label model for weakly supervised toxicity classification, fitted by expectation maximisation (EM).

The class of a text (clean or toxic) is latent. Given the class, each labelling function (LF) fires at a rate that may
also depend on one parent LF. These dependencies form the maximum mutual information tree (Chow and Liu, 1968) and are
learned jointly with the rates, so correlated LFs are not double-counted. Fitting only requires the count of each vote
pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartwheel.llm.learning import probability

# Prior LF firing rates on clean and toxic texts, weighted as two pseudo-observations.
_PRIOR_FIRING_RATES = np.array([0.01, 0.3])
_PRIOR_PSEUDOCOUNT = 2.0
# The tree only approximates the true dependencies, so a large unlabelled set would bias the classes towards other
# sources of LF agreement (Nigam et al., 2000). Its total weight is capped at half the labelled count or this value,
# whichever is larger.
_MIN_UNLABELLED_WEIGHT = 1000
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-6
NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. `rates` is indexed by class (0 clean, 1 toxic), LF, and the parent LF's vote.

    `accuracies` holds each LF's precision (the fraction of its positive votes that are on toxic texts), and
    `correlations` holds the residual correlations between LFs after conditioning on the class.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        firing_rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, firing_rates, 1 - firing_rates)
        ).sum(axis=2)
        return probability(
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def fit_label_model(
    votes: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray
) -> LabelModel:
    """Fit the model to the distinct vote patterns in `votes`.

    `unlabelled` holds the number of unlabelled texts per pattern. The two rows of `labelled` hold the clean and toxic
    counts per pattern, and may be all zeros.
    """
    if labelled.any() and unlabelled.any():
        unlabelled = unlabelled * min(
            1, max(labelled.sum() / 2, _MIN_UNLABELLED_WEIGHT) / unlabelled.sum()
        )
    toxic_probs = 1 - 0.5 ** votes.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        model = _maximize_likelihood(
            votes, labelled + unlabelled * np.stack([1 - toxic_probs, toxic_probs])
        )
        toxic_probs, previous_probs = model.posterior(votes), toxic_probs
        if np.abs(toxic_probs - previous_probs).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return model


def _maximize_likelihood(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Run the M-step, given the expected number of texts per class and vote pattern."""
    totals = expected_counts.sum(axis=1)
    positives = expected_counts @ votes
    cooccurrences = np.stack(
        [(votes.T * class_counts) @ votes for class_counts in expected_counts]
    )
    parents = _build_dependency_forest(
        _compute_mutual_information(totals, positives, cooccurrences),
        np.log1p(totals.sum()),
    )

    parent_votes = _parent_votes(votes, parents)
    trials = np.stack(
        [expected_counts @ (parent_votes == vote) for vote in (0, 1)], axis=-1
    )
    successes = np.stack(
        [expected_counts @ (votes & (parent_votes == vote)) for vote in (0, 1)], axis=-1
    )
    rates = (successes + _PRIOR_PSEUDOCOUNT * _PRIOR_FIRING_RATES[:, None, None]) / (
        trials + _PRIOR_PSEUDOCOUNT
    )

    scatter = (
        cooccurrences
        - positives[:, :, None]
        * positives[:, None, :]
        / np.maximum(totals, 1)[:, None, None]
    ).sum(axis=0)
    scale = np.sqrt(np.maximum(np.diag(scatter), 1e-9))
    return LabelModel(
        toxic_share=float((totals[1] + 0.1) / (totals.sum() + 1)),
        parents=parents,
        rates=rates,
        accuracies=(positives[1] + 0.5) / (positives.sum(axis=0) + 1),
        correlations=scatter / np.outer(scale, scale),
    )


def _compute_mutual_information(
    totals: np.ndarray, positives: np.ndarray, cooccurrences: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from adding a dependency between each pair of LFs."""

    def xlogx(count: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1e-12))

    total = totals[:, None, None]
    first = positives[:, :, None]
    second = positives[:, None, :]
    joint = (
        cooccurrences,
        first - cooccurrences,
        second - cooccurrences,
        total - first - second + cooccurrences,
        total,
    )
    marginals = (first, total - first, second, total - second)
    return (sum(map(xlogx, joint)) - sum(map(xlogx, marginals))).sum(axis=0)


def _build_dependency_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest, using only edges with a gain above `min_gain`."""
    parents = np.full(len(gains), NO_PARENT)
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -np.inf))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node][improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == NO_PARENT, 0, votes[:, parents])
