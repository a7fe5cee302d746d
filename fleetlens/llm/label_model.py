"""Infer labels from the votes of noisy labellers using the Dawid-Skene model (1979)."""

from dataclasses import dataclass

import numpy as np

from fleetlens.llm.linear import softmax

BAD, GOOD, ABSTAIN = range(3)

# Pseudo-counts by true class and vote, added to the observed counts. This prior assumes labellers
# are better than chance, which prevents label switching even if the corpus lacks one class.
_PRIOR_VOTES = np.array([[8.0, 4.0, 2.0], [0.2, 10.0, 4.0]])


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote probabilities (``rates``) by labeller, class and vote."""

    shares: np.ndarray
    rates: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return posterior class probabilities for rows with one vote per labeller."""
        log_likelihood = np.log(self.rates)[np.arange(len(self.rates)), :, votes].sum(
            axis=1
        )
        return softmax(log_likelihood + np.log(self.shares))

    def accuracies(self) -> np.ndarray:
        """Return each labeller's accuracy, excluding abstentions."""
        joint = self.rates[:, :, :ABSTAIN] * self.shares[:, None]
        return joint.trace(axis1=1, axis2=2) / joint.sum(axis=(1, 2))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the model by expectation-maximisation on vote patterns and their counts.

    No ground truth is needed: accuracy is estimated from the agreement between overlapping
    labellers. Abstention is assumed to be independent of the class, so it carries no evidence.
    """
    one_hot = np.eye(3)[votes]
    vote_counts = one_hot.sum(axis=1)[:, :ABSTAIN] + _PRIOR_VOTES[GOOD, :ABSTAIN] / 10
    posteriors = vote_counts / vote_counts.sum(axis=1, keepdims=True)
    for _ in range(max_steps):
        weights = posteriors * counts[:, None]
        confusion = np.einsum("pc,plv->lcv", weights, one_hot) + _PRIOR_VOTES
        p_abstain = confusion[:, :, ABSTAIN:].sum(
            axis=1, keepdims=True
        ) / confusion.sum((1, 2), keepdims=True)
        p_label = confusion[:, :, :ABSTAIN] / confusion[:, :, :ABSTAIN].sum(
            axis=2, keepdims=True
        )
        rates = np.concatenate(
            [p_label * (1 - p_abstain), p_abstain.repeat(2, axis=1)], axis=2
        )
        class_counts = weights.sum(axis=0) + [1.0, 4.0]
        model = LabelModel(class_counts / class_counts.sum(), rates)
        posteriors, prev_posteriors = model.posteriors(votes), posteriors
        if np.abs(posteriors - prev_posteriors).max(initial=0) < tolerance:
            break
    return model
