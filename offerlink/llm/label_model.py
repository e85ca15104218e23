"""Generative model of noisy, correlated labeling functions (LFs), fitted by expectation-maximization.

Given the latent label, each LF depends on at most one other. The dependencies form a maximum
spanning forest over the correlations (after Chow and Liu, 1968), so redundant LFs are not
double-counted. Fitting needs only the frequency of each vote pattern, which is aggregated in Spark.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.1
_EM_ITERATIONS = 100
# Weaker dependencies are pruned, or they would explain away the agreement that identifies the label.
_MIN_CORRELATION = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. `fires[label, lf, parent_vote]` is P(vote = 1). A root is its own parent."""

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of boolean votes."""
        vote_probs = self.fires[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(
            axis=2
        )
        return sigmoid(
            log_likelihoods[1]
            - log_likelihoods[0]
            + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to boolean vote patterns weighted by `counts`. `labels` is NaN if unlabeled.

    A true vote indicates label 1. EM is initialized so that two votes imply label 1, and known
    labels are held fixed. The model also reports each LF's accuracy and the correlations between
    LFs conditional on the label.
    """
    is_labeled = ~np.isnan(labels)
    posterior = np.minimum(votes.sum(axis=1) / 2, 1)
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(is_labeled, labels, posterior)
        model = _estimate_parameters(
            votes, np.array([1 - posterior, posterior]) * counts
        )
        posterior = model.posterior(votes)
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, given the expected document count for each label and vote pattern."""
    one_hot = np.stack([~votes, votes], axis=2).astype(float)
    joint = (
        np.einsum("yn,nia,njb->yijab", weights, one_hot, one_hot, optimize=True)
        + _SMOOTHING
    )
    totals = joint.sum(axis=(3, 4), keepdims=True)
    expected = (
        joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True) / totals
    )
    covariances = (joint - expected)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 0) + 1)
    correlations = covariances / np.outer(std_devs, std_devs)
    parents = _maximum_spanning_forest(np.abs(correlations))

    parent_one_hot = np.eye(2)[_parent_votes(votes, parents)]
    parent_counts = np.einsum("yn,nip->yip", weights, parent_one_hot)
    positive_counts = np.einsum(
        "yn,nip->yip", weights, parent_one_hot * votes[:, :, None]
    )
    # Smooth toward each LF's base rate so that an LF that never fires does not affect the posterior.
    base_rates = (positive_counts.sum(axis=0) + _SMOOTHING) / (
        parent_counts.sum(axis=0) + 2 * _SMOOTHING
    )
    total_weight = weights.sum() + 2 * _SMOOTHING
    return LabelModel(
        prior=(weights[1].sum() + _SMOOTHING) / total_weight,
        parents=parents,
        fires=(positive_counts + base_rates) / (parent_counts + 1),
        accuracies=(weights[0] @ one_hot[..., 0] + weights[1] @ one_hot[..., 1])
        / total_weight,
        correlations=correlations,
    )


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree (Prim's algorithm), pruning weak edges."""
    parents = np.arange(len(edge_weights))
    in_tree = parents == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -1)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        in_tree[child] = True
        if edge_weights[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(np.int64)
