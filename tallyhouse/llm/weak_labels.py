"""A label model that estimates the accuracy of noisy labellers from their agreement alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.linear import sigmoid

BAD, GOOD, ABSTAIN = range(3)
_TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """The prior probability of a good item, and the confusion matrices ``rates[labeller, true_label, vote]``."""

    good_share: float
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the item is good, for each row of votes."""
        log_likelihood_ratios = np.log(self.rates[:, GOOD] / self.rates[:, BAD])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(len(log_likelihood_ratios)), votes].sum(
                axis=1
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_probs = self.rates[:, :, :ABSTAIN] * np.array(
            [[1 - self.good_share], [self.good_share]]
        )
        return np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation to convergence on distinct vote patterns and their item counts.

    Items with any ``BAD`` vote are initialized as bad, which determines which latent class is the good one.
    """
    one_hot_votes = np.eye(3)[votes]
    good_probs = (votes != BAD).all(axis=1).astype(float)
    while True:
        weights = np.stack([1 - good_probs, good_probs]) * counts
        # Add-one smoothing keeps every rate above zero, and an extra pseudo-count for the correct vote breaks ties.
        vote_counts = (
            np.einsum("tp,plv->ltv", weights, one_hot_votes) + 1 + np.eye(2, 3)
        )
        model = LabelModel(
            (weights[GOOD].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        previous_probs = good_probs
        good_probs = model.posterior(votes)
        if np.abs(good_probs - previous_probs).max(initial=0) < _TOLERANCE:
            return model
