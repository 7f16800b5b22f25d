"""A generative label model that estimates the probability of a latent label from noisy labelling functions (LFs).

See Ratner et al., "Data Programming" (2016). LFs are not independent: two overlapping lexicons would double-count
the same evidence. Each LF may therefore depend on one other LF, given the label. These dependencies form the
maximum spanning forest by conditional mutual information, as in Friedman, Geiger and Goldszmidt, "Bayesian
Network Classifiers" (1997). Expectation-maximisation fits the forest and the rates jointly. It needs only the
count of each vote pattern; known labels anchor the fit but are optional.
"""

import math
from dataclasses import dataclass

import numpy as np

UNKNOWN = -1
NO_PARENT = -1

# Only a clear positive correlation double-counts evidence, so only that is modelled as a dependency.
_MIN_CORRELATION = 0.1

# Pseudocount, in documents, for smoothing a parent-conditioned rate towards the LF's marginal rate.
_SMOOTHING_PSEUDOCOUNT = 2.0

# Weight of an unlabelled document relative to a labelled one. At full weight the unlabelled majority would redefine
# the latent label as whatever best explains its votes, such as toxicity in the most common language only. See Nigam
# et al., "Text Classification from Labeled and Unlabeled Documents using EM" (2000).
_UNLABELLED_WEIGHT = 0.1

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _correlations(prior: np.ndarray, joint: np.ndarray) -> np.ndarray:
    rates = np.einsum("yiib->yi", joint[..., 1, :])
    covariance = np.einsum(
        "y,yij->ij", prior, joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
    )
    std_devs = np.sqrt(prior @ (rates * (1 - rates)))
    return covariance / np.outer(std_devs, std_devs)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Per-label arrays have the label, 0 or 1, as their first axis.

    ``fire_rates`` holds each LF's false positive rate and recall. ``correlations`` holds the pairwise LF
    correlations conditional on the label. ``parents`` holds the index of the LF that each LF depends on,
    and ``chances[label, lf, a, b]`` is the probability that an LF votes a given that its parent votes b.
    """

    prior: np.ndarray
    fire_rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each labelling function."""
        joint_fire_probs = self.prior[:, None] * self.fire_rates
        return joint_fire_probs[1] / joint_fire_probs.sum(axis=0)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary ``votes``."""
        log_ratios = np.log(self.chances[1] / self.chances[0])
        log_odds = sum(
            log_ratios[lf, votes[:, lf], votes[:, parent]]
            for lf, parent in enumerate(self.parents)
        )
        return sigmoid(math.log(self.prior[1] / self.prior[0]) + log_odds)


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts, where ``[i, j, a, b]`` counts LF i voting a and LF j voting b."""
    indicators = (1.0 - votes, votes.astype(float))
    return np.moveaxis(
        [
            [(first.T * weights) @ second for second in indicators]
            for first in indicators
        ],
        (0, 1),
        (2, 3),
    )


def _maximum_spanning_forest(
    prior: np.ndarray, joint: np.ndarray, num_documents: float
) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest. An edge's gain must exceed a BIC-style penalty."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_info = np.einsum(
        "y,yijab->ij", prior, joint * np.log(joint / marginal_product)
    )
    gains = (num_documents * mutual_info - math.log(num_documents + 2)) * (
        _correlations(prior, joint) >= _MIN_CORRELATION
    )
    parents = np.full(len(gains), NO_PARENT)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        lf = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[lf] = False
        improved = unvisited & (gains[lf] > best_gains)
        parents[improved], best_gains[improved] = lf, gains[lf, improved]
    return parents


def _maximisation_step(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray
) -> LabelModel:
    weights = np.array([counts * (1 - posterior), counts * posterior])
    prior = (weights.sum(axis=1) + [1.0, 0.1]) / (counts.sum() + 1.1)
    pair_counts = np.array(
        [_pair_counts(votes, label_weights) for label_weights in weights]
    )
    # Smooth each label in proportion to its prior, so that an LF that never fires contributes no evidence.
    smoothed = pair_counts + 0.25 * prior[:, None, None, None, None]
    joint = smoothed / smoothed.sum(axis=(3, 4), keepdims=True)
    parents = _maximum_spanning_forest(prior, joint, counts.sum())

    marginals = np.einsum("yiiab->yia", joint)
    edge_counts = (
        pair_counts[:, np.arange(len(parents)), parents]
        * (parents != NO_PARENT)[:, None, None]
    )
    smoothed_edge_counts = edge_counts + _SMOOTHING_PSEUDOCOUNT * marginals[..., None]
    conditional_probs = smoothed_edge_counts / smoothed_edge_counts.sum(
        axis=2, keepdims=True
    )
    return LabelModel(
        prior,
        marginals[..., 1],
        _correlations(prior, joint),
        parents,
        conditional_probs,
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of binary ``votes``, each observed ``counts`` times with a label of 0, 1 or ``UNKNOWN``.

    EM is initialised by treating every positive vote as evidence for label 1.
    """
    posterior = np.where(labels == UNKNOWN, 1 - 0.5 ** votes.sum(axis=1), labels)
    if (labels == 0).any() and (labels == 1).any():
        counts = counts * np.where(labels == UNKNOWN, _UNLABELLED_WEIGHT, 1.0)
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(votes, counts, posterior)
        prev_posterior = posterior
        posterior = np.where(labels == UNKNOWN, model.posterior(votes), labels)
        if counts @ np.abs(posterior - prev_posterior) <= _TOLERANCE * counts.sum():
            break
    return model
