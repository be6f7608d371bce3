"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) token tagging.

Sequences are concatenated into one array and processed as a vectorised batch, one position at a time. Every sequence
is implicitly preceded and followed by the ``OUTSIDE`` tag, whose emission score is fixed at 0.
"""

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from aspectflow.llm.hashing import find_runs

OUTSIDE, BEGIN, INSIDE = range(3)

_LBFGS_HISTORY_SIZE = 8
_MIN_SCORE = -1_000


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with per-feature ``weights`` for ``BEGIN`` and ``INSIDE``, and a tag-to-tag ``transitions`` matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's ``BEGIN`` and ``INSIDE`` emission scores, given one array of feature ids per template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi-decode one sequence. Tokens that must be ``OUTSIDE`` are pruned, but the search is still exact."""
        transitions = self.transitions
        starts, ends = find_runs(self._may_be_tagged(scores))
        positions = _token_indices_by_position(starts, ends)
        path_scores = np.tile([0.0, -np.inf, -np.inf], (len(starts), 1))
        backpointers = []
        for tokens in positions:
            candidate_scores = path_scores[: len(tokens), :, None] + transitions
            backpointers.append(candidate_scores.argmax(axis=1))
            path_scores[: len(tokens)] = candidate_scores.max(axis=1)
            path_scores[: len(tokens), 1:] += scores[tokens]
        tags = np.zeros(len(scores), np.int8)
        current_tags = (path_scores + transitions[:, OUTSIDE]).argmax(axis=1)
        for tokens, prev_tags in zip(reversed(positions), reversed(backpointers)):
            tags[tokens] = current_tags[: len(tokens)]
            current_tags[: len(tokens)] = prev_tags[
                np.arange(len(tokens)), tags[tokens]
            ]
        return tags

    def _may_be_tagged(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in any span that, with best-case transitions, could score higher tagged than as ``OUTSIDE``.

        All other tokens are ``OUTSIDE`` on the best path, which prunes nearly every token in prose.
        """
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        inner_gains = gains[1:, 1:].max(axis=0)
        boundary_gain = (gains[OUTSIDE, 1:] - inner_gains).max() + gains[
            1:, OUTSIDE
        ].max()
        token_gains = np.maximum(
            scores[:, 0] + inner_gains[0], scores[:, 1] + inner_gains[1]
        ).clip(_MIN_SCORE)
        prefix_sums = np.cumulative_sum(
            token_gains, dtype=np.float64, include_initial=True
        )
        max_span_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return max_span_gains + boundary_gain > 0


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    penalty: float,
    iterations: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood of ``tags`` minus ``penalty / 2`` times the squared L2 norm.

    ``features`` has a row per template and a column per token. Sequence i spans ``offsets[i]:offsets[i + 1]``.
    """
    seen_ids, indices = np.unique(features, return_inverse=True)
    positions = _token_indices_by_position(offsets[:-1], offsets[1:])
    boundaries = np.unique(offsets)
    padded_tags = np.insert(tags, boundaries, OUTSIDE)
    true_transitions = np.bincount(3 * padded_tags[:-1] + padded_tags[1:], minlength=9)
    true_tags = np.eye(3)[tags][:, 1:]

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            parameters[9:].reshape(-1, 2), parameters[:9].reshape(3, 3)
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(parameters)
        scores = model.scores(indices)
        log_z, marginals, expected_transitions = _forward_backward(
            scores, model.transitions, positions
        )
        loss = log_z - (scores * true_tags).sum() - parameters[:9] @ true_transitions
        errors = (marginals[:, 1:] - true_tags).T
        grads = [
            np.bincount(indices.ravel(), np.tile(error, len(indices)), len(seen_ids))
            for error in errors
        ]
        gradient = np.concatenate(
            [
                expected_transitions.ravel() - true_transitions,
                np.column_stack(grads).ravel(),
            ]
        )
        return (
            loss + penalty * _dot(parameters, parameters) / 2,
            gradient + penalty * parameters,
        )

    fitted = build_model(
        _minimise_lbfgs(loss_and_gradient, np.zeros(9 + 2 * len(seen_ids)), iterations)
    )
    weights = np.zeros((n_features, 2), np.float32)
    weights[seen_ids] = fitted.weights
    return LinearChainCRF(weights, fitted.transitions)


def _token_indices_by_position(
    starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Return the token indices at each position across all sequences, ordered by descending sequence length."""
    longest_first = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + position for position, count in enumerate(n_active)]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, positions: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition functions, each token's tag marginals, and the expected transition counts."""
    exp_transitions = np.exp(transitions)
    exp_scores = np.exp(np.column_stack([np.zeros(len(scores)), scores]))
    alpha = np.tile([1.0, 0.0, 0.0], (len(positions[0]), 1))
    forward_steps = []
    for tokens in positions:
        prev_alpha = alpha[: len(tokens)].copy()
        current_alpha = prev_alpha @ exp_transitions * exp_scores[tokens]
        scale = current_alpha.sum(axis=1, keepdims=True)
        alpha[: len(tokens)] = current_alpha / scale
        forward_steps.append((tokens, prev_alpha, current_alpha / scale, scale))

    final_scale = alpha @ exp_transitions[:, OUTSIDE]
    beta = exp_transitions[:, OUTSIDE] / final_scale[:, None]
    log_z = np.log(final_scale).sum()
    marginals = np.empty_like(exp_scores)
    expected_transitions = np.zeros((3, 3))
    expected_transitions[:, OUTSIDE] = (alpha * beta).sum(axis=0)
    for tokens, prev_alpha, current_alpha, scale in reversed(forward_steps):
        marginals[tokens] = current_alpha * beta[: len(tokens)]
        weighted_beta = exp_scores[tokens] * beta[: len(tokens)] / scale
        expected_transitions += prev_alpha.T @ weighted_beta * exp_transitions
        beta[: len(tokens)] = weighted_beta @ exp_transitions.T
        log_z += np.log(scale).sum()
    return log_z, marginals, expected_transitions


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product whose rounding does not depend on the number of threads."""
    return (a * b).sum()


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` from ``x`` using L-BFGS with a step-halving backtracking line search."""
    loss, gradient = loss_fn(x)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction = direction - alphas[-1] * gradient_delta
        direction *= (
            history[-1][2] / _dot(history[-1][1], history[-1][1])
            if history
            else 1 / np.abs(gradient).max()
        )
        for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - _dot(gradient_delta, direction) / curvature)
        while not (trial := loss_fn(x + direction))[0] < loss:
            direction /= 2
            if np.abs(direction).max() < 1e-9:
                return x
        history.append(
            (direction, trial[1] - gradient, _dot(direction, trial[1] - gradient))
        )
        x, (loss, gradient) = x + direction, trial
    return x
