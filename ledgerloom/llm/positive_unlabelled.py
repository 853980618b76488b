"""Positive-unlabelled (PU) learning for a linear classifier, with no negative labels.

The unlabelled rows are a mixture of positives, with class prior `prior`, and negatives. The loss on the unlabelled
rows minus the positives' contribution is therefore an unbiased estimate of the loss on negatives (du Plessis et al.
2014). That estimate only becomes negative through overfitting, in which case a non-negative correction is applied
(Kiryo et al. 2017).
"""

from collections.abc import Callable

import numpy as np

# The weights and bias of a linear classifier.
Ranker = tuple[np.ndarray, float]

# Takes two rankers and ascending thresholds, and returns row counts per bin, where bin i holds scores that meet exactly
# i thresholds. The sample's even rows are held out from the first ranker, and its odd rows from the second.
Histogram = Callable[[list[Ranker], np.ndarray], np.ndarray]

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 2e-5
_MIN_NEGATIVE_FRACTION = 0.1

# Allowed failure probability of the confidence bound used to estimate the prior.
_CONFIDENCE_DELTA = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, histogram: Histogram | None = None
) -> float:
    """Estimate the fraction of positives among the unlabelled rows with best bin estimation (Garg et al. 2021).

    Rows are scored out of fold by a positive-versus-unlabelled classifier. The top bin is assumed to hold only
    positives, so the prior is the fraction of unlabelled rows in that bin divided by the fraction of known positives
    in it. The threshold that minimises the upper confidence bound on this ratio is used. Returns 1 if either input has
    fewer than two rows.

    If `unlabelled` is only a sample, it is used for training, and `histogram` bins the scores of the full dataset.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    positive_scores = np.empty(len(positives))
    unlabelled_scores = np.empty(len(unlabelled))
    rankers = [
        _fit_with_adam(
            positives[1 - fold :: 2],
            unlabelled[1 - fold :: 2],
            _logistic_loss_gradients,
        )
        for fold in (0, 1)
    ]
    for fold, (weights, bias) in enumerate(rankers):
        positive_scores[fold::2], unlabelled_scores[fold::2] = (
            rows[fold::2] @ weights + bias for rows in (positives, unlabelled)
        )
    thresholds = np.unique(positive_scores)
    counts = (
        histogram(rankers, thresholds)
        if histogram
        else np.histogram(unlabelled_scores, [-np.inf, *thresholds, np.inf])[0]
    )
    positive_tail = 1 - np.searchsorted(np.sort(positive_scores), thresholds) / len(
        positive_scores
    )
    unlabelled_tail = 1 - np.cumsum(counts)[:-1] / counts.sum()
    error_bound = sum(
        np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * size))
        for size in (len(positive_scores), counts.sum())
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under the sigmoid loss.

    Both class risks are weighted equally. Otherwise, when most rows are positive, gradient descent converges to
    predicting positive for every row.
    """
    negative_fraction = max(1 - prior, _MIN_NEGATIVE_FRACTION)

    def loss_gradients(
        known: np.ndarray, unknown: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = known * (1 - known)
        unlabelled_grad = unknown * (1 - unknown)
        if unknown.mean() - prior * known.mean() < 0:
            return -positive_grad, np.zeros_like(unlabelled_grad)
        return (
            -(1 + prior / negative_fraction) * positive_grad,
            unlabelled_grad / negative_fraction,
        )

    return _fit_with_adam(positives, unlabelled, loss_gradients)


def _logistic_loss_gradients(
    known: np.ndarray, unknown: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return known - 1, unknown


def _fit_with_adam(
    positives: np.ndarray, unlabelled: np.ndarray, loss_gradients: Callable
) -> tuple[np.ndarray, float]:
    """Fit with full-batch Adam. `loss_gradients` maps both samples' scores to gradients with respect to the margins."""
    centre = unlabelled.mean(axis=0)
    samples = [
        np.column_stack([rows - centre, np.ones(len(rows), rows.dtype)])
        for rows in (positives, unlabelled)
    ]
    weights, first_moment, second_moment = np.zeros((3, len(centre) + 1), centre.dtype)
    for step in range(1, _TRAINING_STEPS + 1):
        margin_grads = loss_gradients(*(sigmoid(rows @ weights) for rows in samples))
        gradient = sum(
            margin_grad @ rows / len(rows)
            for margin_grad, rows in zip(margin_grads, samples, strict=True)
        )
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        # Share one step size across all weights so that the weights of uninformative features stay small.
        second_moment += 0.01 * (np.mean(gradient**2) - second_moment)
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / _TRAINING_STEPS)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
    return weights[:-1], float(weights[-1] - weights[:-1] @ centre)
