"""A generative label model for noisy, correlated voters that needs no ground-truth labels.

Votes are generated from a latent label. Given the label, each voter depends on at most one other
voter, so the dependencies form a forest and the likelihood is exact. Expectation maximisation
estimates voter accuracies and learns the dependency structure from conditional mutual information
(Friedman et al., "Bayesian Network Classifiers", 1997). Correlated voters are not double-counted.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.fitting import sigmoid

_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[label, voter, parent_vote]`` is the probability of a positive vote. ``parents`` holds
    each voter's parent index, or -1 if it has none. ``precisions`` is the fraction of positive
    labels among the items on which each voter votes positive.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of binary (0/1) votes."""
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        rates = self.rates[:, np.arange(votes.shape[1]), parent_votes]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            np.log(self.prevalence / (1 - self.prevalence)) + log_lik_pos - log_lik_neg
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit the model to distinct ``votes`` rows weighted by ``counts``. Unknown labels are NaN."""
    is_unlabeled = np.isnan(labels)
    probs = np.where(is_unlabeled, 1 - 0.4 ** votes.sum(axis=1), labels)
    for _ in range(max_iter):
        model = _fit_max_likelihood(
            votes, np.stack([counts * (1 - probs), counts * probs])
        )
        prev_probs = probs
        probs = np.where(is_unlabeled, model.posterior(votes), labels)
        if np.allclose(prev_probs, probs, rtol=0, atol=1e-4):
            break
    return model


def _fit_max_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, where ``weights[label]`` holds the expected item count per row of votes."""
    n_voters = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_voters)
    # joint[label, voter_i, vote_i, voter_j, vote_j]
    joint = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
    joint = joint.reshape(2, n_voters, 2, n_voters, 2)
    totals = weights.sum(axis=1)
    vote_counts = weights @ votes
    marginal = (vote_counts + _PSEUDO_COUNT) / (totals[:, None] + 1)

    parents = _learn_dependencies(joint, totals)
    parent_joint = joint[:, np.arange(n_voters), :, parents, :].swapaxes(0, 1)
    conditional = (parent_joint[:, :, 1] + marginal[:, :, None]) / (
        parent_joint.sum(axis=2) + 1
    )
    return LabelModel(
        prevalence=(totals[1] + _PSEUDO_COUNT) / (totals.sum() + 1),
        parents=parents,
        rates=np.where((parents < 0)[:, None], marginal[:, :, None], conditional),
        precisions=(vote_counts[1] + _PSEUDO_COUNT)
        / (vote_counts.sum(axis=0) + 2 * _PSEUDO_COUNT),
    )


def _learn_dependencies(joint: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the forest that maximises complexity-penalised likelihood."""
    tiny = np.finfo(float).tiny
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=2, keepdims=True)
    log_ratio = np.log(joint * totals.reshape(2, 1, 1, 1, 1) + tiny) - np.log(
        independent + tiny
    )
    gains = (joint * log_ratio).sum(axis=(0, 2, 4)) - np.log(totals.sum() + 2)

    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        best_gains[improved], parents[improved] = gains[voter, improved], voter
    return parents
