"""Eight L2-regularised multinomial logistic classifiers, fitted to convergence.

The heads share their features, so one pass over the dataset computes all eight gradients and L-BFGS updates the heads
together. This takes about twenty passes, compared with over a thousand for eight separate MLlib fits.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from aspectflow.cluster import create_local_dataframe
from aspectflow.functions.splits import VALIDATION
from aspectflow.models.batches import PADDING_ID
from aspectflow.models.classifiers import (
    OUTPUT_SHAPE,
    N_OUTPUTS,
    LinearModel,
    softmax,
    fill_untrained_bias,
)
from aspectflow.schema import ASPECTS
from aspectflow.training.examples import Batches, TrainingDataset, compute_log_priors

# The padding id never appears in a review, so its parameter row is reused for the intercepts.
_INTERCEPT_INDEX = PADDING_ID

_MAX_CORRELATED_FEATURES = 384
_LBFGS_HISTORY_SIZE = 10


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge within the iteration limit."""


@dataclass(frozen=True, eq=False)
class LogisticFit:
    """A fitted model with the final objective value and iteration count for each aspect."""

    model: LinearModel
    objectives: np.ndarray
    iterations: np.ndarray


def _compute_feature_moments(sizes: tuple[int, int], batches: Batches) -> np.ndarray:
    """Count a shard's reviews per feature, and pairwise co-occurrences of the most frequent features."""
    num_features, num_frequent = sizes
    feature_counts = np.zeros(num_features)
    cooccurrences = np.zeros((num_frequent, num_frequent))
    for raw_batch, _ in batches:
        batch = raw_batch.known()
        feature_counts += np.bincount(batch.ids, minlength=num_features)
        is_frequent = batch.ids < num_frequent
        indicators = np.zeros((len(batch), num_frequent), np.float32)
        indicators[batch.owners()[is_frequent], batch.ids[is_frequent]] = indicators[
            :, _INTERCEPT_INDEX
        ] = 1
        cooccurrences += indicators.T @ indicators
    return np.concatenate([feature_counts, cooccurrences.ravel()])


def _compute_loss_and_gradient(
    state: tuple[np.ndarray, np.ndarray], batches: Batches
) -> np.ndarray:
    """Sum the per-aspect loss, per-output curvature and gradient over a shard, and concatenate them in that order."""
    weights, bias = state
    loss = np.zeros(OUTPUT_SHAPE[0])
    curvature = np.zeros(OUTPUT_SHAPE)
    gradient = np.zeros((N_OUTPUTS, len(weights)))
    for raw_batch, targets in batches:
        batch = raw_batch.known()
        logits = (batch.sum_of(weights) + bias).reshape(targets.shape)
        probabilities = softmax(logits) * targets.sum(axis=2, keepdims=True)
        loss -= np.einsum(
            "rac,rac->a",
            targets,
            np.log(np.maximum(probabilities, np.finfo(float).tiny)),
        )
        curvature += (probabilities * (1 - probabilities)).sum(axis=0)
        token_ids = batch.ids.astype(np.intp)
        review_indices = batch.owners()
        for output, output_grads in enumerate(
            (probabilities - targets).reshape(-1, N_OUTPUTS).T.copy()
        ):
            gradient[output] += np.bincount(
                token_ids, output_grads.take(review_indices), len(weights)
            )
            gradient[output, _INTERCEPT_INDEX] += output_grads.sum()
    return np.concatenate([loss, curvature.ravel(), gradient.T.ravel()])


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the per-aspect inner product of two parameter arrays, shaped to broadcast against them."""
    return np.einsum("fac,fac->ac", left, right).sum(axis=1, keepdims=True)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full_like(denominator, default),
        where=denominator > 0,
    )


class _InverseHessian:
    """L-BFGS approximation of the inverse Hessian.

    Preconditioning with the features' second moments corrects for their highly skewed and correlated frequencies.
    """

    def __init__(self, dataset: TrainingDataset, ridge: float):
        num_features = len(dataset.vocab)
        self._frequent = min(num_features, _MAX_CORRELATED_FEATURES)
        moments = dataset.sum_over_shards(
            _compute_feature_moments, (num_features, self._frequent)
        )
        moments /= max(dataset.training_samples, 1)
        variances, self._axes = np.linalg.eigh(
            moments[num_features:].reshape(self._frequent, -1)
        )
        self._variances = np.concatenate(
            [variances.clip(0), moments[self._frequent : num_features]]
        )[:, None, None]
        self._ridge = ridge
        self._history: deque[tuple[np.ndarray, np.ndarray, np.ndarray]] = deque(
            maxlen=_LBFGS_HISTORY_SIZE
        )

    def remember(self, step: np.ndarray, grad_delta: np.ndarray) -> None:
        self._history.append(
            (step, grad_delta, _safe_divide(np.ones(1), _dot(step, grad_delta), 0))
        )

    def times(self, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        direction, alphas = gradient.copy(), []
        for step, grad_delta, rho in reversed(self._history):
            alphas.append(rho * _dot(step, direction))
            direction -= alphas[-1] * grad_delta
        direction = self._precondition(direction, curvature)
        if self._history:
            step, grad_delta, _ = self._history[-1]
            direction *= _safe_divide(
                _dot(step, grad_delta),
                _dot(grad_delta, self._precondition(grad_delta, curvature)),
                1,
            )
        for (step, grad_delta, rho), alpha in zip(self._history, reversed(alphas)):
            direction += step * (alpha - rho * _dot(grad_delta, direction))
        return direction

    def _precondition(self, vector: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        scaled = vector.copy()
        frequent_slice = slice(self._frequent)
        scaled[frequent_slice] = np.tensordot(self._axes.T, scaled[frequent_slice], 1)
        scaled /= self._variances * curvature + self._ridge
        scaled[frequent_slice] = np.tensordot(self._axes, scaled[frequent_slice], 1)
        return scaled


def fit_logistic_heads(
    dataset: TrainingDataset,
    penalty: float = 0.0005,
    tolerance: float = 5e-4,
    max_iterations: int = 200,
) -> LogisticFit:
    """Fit each aspect by minimising the mean cross-entropy plus ``penalty`` times the sum of squared weights.

    Intercepts are not regularised. The penalty makes the objective strongly convex, so the gradient norm bounds the
    optimality gap. A head has converged once that bound is within the relative ``tolerance``. Unseen codes get
    probability 0, and out-of-vocabulary tokens are ignored.
    """
    review_counts = np.maximum(
        dataset.class_counts.reshape(OUTPUT_SHAPE).sum(axis=1, keepdims=True), 1
    )
    log_priors = compute_log_priors(dataset.class_counts)
    unseen_class_mask = np.where(np.isfinite(log_priors), 0, -np.inf)
    ridge = np.full((len(dataset.vocab), 1, 1), 2 * penalty)
    ridge[_INTERCEPT_INDEX] = 0

    def build_model(parameters: np.ndarray) -> LinearModel:
        weights = (parameters * (ridge > 0)).reshape(-1, N_OUTPUTS)
        return LinearModel(
            dataset.text,
            dataset.vocab,
            weights,
            parameters[_INTERCEPT_INDEX].ravel() + unseen_class_mask,
        )

    def evaluate(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        model = build_model(parameters)
        sums = dataset.sum_over_shards(
            _compute_loss_and_gradient, (model.weights, fill_untrained_bias(model.bias))
        )
        loss, curvature, gradient = np.split(
            sums, [OUTPUT_SHAPE[0], OUTPUT_SHAPE[0] + N_OUTPUTS]
        )
        objective = (
            loss[:, None] / review_counts + _dot(parameters, ridge * parameters) / 2
        )
        gradient = (
            gradient.reshape(parameters.shape) / review_counts + ridge * parameters
        )
        return objective, gradient, curvature.reshape(OUTPUT_SHAPE) / review_counts

    parameters = np.zeros((len(dataset.vocab), *OUTPUT_SHAPE))
    parameters[_INTERCEPT_INDEX] = np.nan_to_num(log_priors, neginf=0).reshape(
        OUTPUT_SHAPE
    )
    objective, gradient, curvature = evaluate(parameters)
    inverse_hessian = _InverseHessian(dataset, 2 * penalty)
    step_length = np.ones_like(objective)
    iterations = np.zeros(OUTPUT_SHAPE[0], int)

    while (
        not_converged := _dot(gradient, gradient) / (4 * penalty)
        > tolerance * objective
    ).any():
        if iterations.max() >= max_iterations:
            raise ConvergenceError(f"no convergence in {max_iterations} iterations")
        iterations += not_converged.ravel()
        step = -step_length * not_converged * inverse_hessian.times(gradient, curvature)
        trial = (parameters + step, *evaluate(parameters + step))
        inverse_hessian.remember(step, trial[2] - gradient)
        # Per-head backtracking line search: if the Armijo condition fails, reject the step and halve its length.
        is_accepted = trial[1] <= objective + 1e-4 * _dot(step, gradient)
        current = (parameters, objective, gradient, curvature)
        parameters, objective, gradient, curvature = (
            np.where(is_accepted, *pair) for pair in zip(trial, current)
        )
        step_length = np.where(is_accepted, 1, step_length / 2)
    return LogisticFit(build_model(parameters), objective.ravel(), iterations)


def build_fit_report(dataset: TrainingDataset, fit: LogisticFit) -> DataFrame:
    """Report the split sizes, objective value, validation accuracy and iteration count for each trained aspect."""
    review_counts = dataset.class_counts.reshape(OUTPUT_SHAPE).sum(axis=1)
    fit_stats_df = create_local_dataframe(
        dataset.rows.sparkSession,
        list(
            zip(
                ASPECTS,
                review_counts.tolist(),
                fit.objectives.tolist(),
                fit.iterations.tolist(),
            )
        ),
        "aspect string, training_reviews bigint, objective double, iterations int",
    )
    return (
        fit_stats_df.filter("training_reviews > 0")
        .join(dataset.measure(fit.model, VALIDATION), "aspect", "left")
        .selectExpr(
            "aspect",
            "training_reviews",
            "coalesce(pairs, 0) AS validation_reviews",
            "objective",
            "accuracy AS validation_accuracy",
            "iterations",
        )
    )
