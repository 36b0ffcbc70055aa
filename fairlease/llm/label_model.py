"""A generative label model for noisy labelling functions (LFs) that vote documents toxic or clean.

Given the class, each LF depends on at most one other, so the LFs form a tree (Chow and Liu, 1968).
Correlated LFs are joined by an edge, so their agreement is not counted as independent evidence.
Expectation-maximisation learns the tree and its conditional probabilities from pairwise co-occurrence
counts. These counts can be summed across tasks, and their size depends only on the number of LFs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ITERATIONS = 200
_TOLERANCE = 1e-7
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of the toxic class and the fitted parameters of the LFs.

    ``rates[c, i, p]`` is the probability that LF i fires in class c, given that LF ``parents[i]`` fired (p = 1)
    or did not (p = 0). The root's parent is -1 and always fires. ``accuracies`` holds each LF's accuracy when it
    fires, and ``correlations`` is the within-class correlation matrix of the LFs.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the probability of the toxic class for each row of a boolean matrix with one column per LF."""
        rates = self.rates[
            :,
            np.arange(len(self.parents)),
            _parent_votes(fired, self.parents).astype(int),
        ]
        clean_loglik, toxic_loglik = np.log(np.where(fired, rates, 1 - rates)).sum(
            axis=2
        )
        return (
            1
            + np.tanh(
                (toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior)))
                / 2
            )
        ) / 2


class VotePatterns(NamedTuple):
    """Patterns of which LFs ``fired``, with their ``counts`` and ``labels`` (NaN if unlabelled)."""

    fired: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    def pair_counts(
        self, votes_toxic: np.ndarray, model: LabelModel | None
    ) -> np.ndarray:
        """Return the expected number of documents per class on which LFs i and j both fire.

        A constant LF that always fires is appended last. Without a model, unlabelled patterns are classified by
        majority vote.
        """
        majority = (self.fired & votes_toxic).sum(axis=1) > (
            self.fired & ~votes_toxic
        ).sum(axis=1)
        p_toxic = np.where(
            np.isnan(self.labels),
            model.posterior(self.fired) if model else majority,
            self.labels,
        )
        votes = np.column_stack([self.fired, np.ones(len(p_toxic))])
        return np.stack(
            [
                (votes.T * self.counts * p_class) @ votes
                for p_class in (1 - p_toxic, p_toxic)
            ]
        )


def fit_label_model(
    count_pairs: Callable[[np.ndarray, LabelModel | None], np.ndarray],
    votes_toxic: np.ndarray,
) -> LabelModel:
    """Fit the label model by expectation-maximisation. No ground-truth labels are required.

    ``count_pairs`` returns ``VotePatterns.pair_counts`` summed over all votes. ``votes_toxic`` indicates which
    class each LF votes for when it fires; otherwise it abstains.
    """
    counts = count_pairs(votes_toxic, None)
    for _ in range(_ITERATIONS):
        model = _fit_max_likelihood(counts, votes_toxic)
        prev_counts = counts
        counts = count_pairs(votes_toxic, model)
        if np.allclose(counts, prev_counts, rtol=_TOLERANCE, atol=_TOLERANCE):
            break
    return model


def _fit_max_likelihood(pair_counts: np.ndarray, votes_toxic: np.ndarray) -> LabelModel:
    n_ij = pair_counts
    n_i = pair_counts[:, :, -1:]
    n_j = pair_counts[:, -1:, :]
    n_docs = pair_counts[:, -1:, -1:]
    # contingency[c, i, j, a, b] counts the documents of class c where LF i is in state a and LF j is in state b.
    contingency = np.array(
        [[n_docs - n_i - n_j + n_ij, n_j - n_ij], [n_i - n_ij, n_ij]]
    ).transpose(2, 3, 4, 0, 1)
    joint = contingency[:, :-1, :-1] + _PSEUDO_COUNT
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    mutual_info = (
        joint
        * np.log(
            joint * marginal_i.sum(axis=3, keepdims=True) / (marginal_i * marginal_j)
        )
    ).sum(axis=(0, 3, 4))
    parents = _max_spanning_tree(mutual_info)

    # The root's parent, -1, indexes the constant LF that always fires.
    conditional_counts = (
        contingency[:, np.arange(len(parents)), parents] + _PSEUDO_COUNT
    )
    rates = conditional_counts[:, :, 1] / conditional_counts.sum(axis=2)

    class_sizes = n_docs.ravel() + 2 * _PSEUDO_COUNT
    vote_counts = pair_counts[:, -1, :-1] + _PSEUDO_COUNT
    covariance = (n_ij - n_i * n_j / np.maximum(n_docs, _TOLERANCE)).sum(axis=0)[
        :-1, :-1
    ]
    covariance += _PSEUDO_COUNT * np.eye(len(parents))
    std = np.sqrt(covariance.diagonal())
    accuracies = np.where(
        votes_toxic, vote_counts[1], vote_counts[0]
    ) / vote_counts.sum(axis=0)
    prior = float(class_sizes[1] / class_sizes.sum())
    return LabelModel(
        prior, parents, rates, accuracies, covariance / np.outer(std, std)
    )


def _max_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree that maximises mutual information."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_edges = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_votes(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return fired[:, parents] | (parents < 0)
