"""Training epoch by epoch across the cluster.

In an epoch, every shard improves its own copy of the model by mini-batch AdaGrad, and the copies are then averaged
(iterative parameter mixing; McDonald, Hall and Mann, 2010). So are AdaGrad's sums, with which the next epoch goes on.
Examples never move, and an epoch exchanges one model per shard however many rows there are.
"""

# Functions travel to the workers by value. Unevaluated annotations keep them from taking ``Examples`` along.
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.functions.splits import DEFAULT_SEED, TRAIN, VALIDATION
from aspectflow.models.batches import TokenIdBatch
from aspectflow.models.classifiers import N_OUTPUTS, LinearModel, NetworkModel, softmax
from aspectflow.training.examples import Batches, TrainingDataset, compute_log_priors

Parameters = dict[str, np.ndarray]

# A parameter's name, the rows of it that a batch touches, and their gradient.
Gradient = tuple[str, np.ndarray | slice, np.ndarray]
ALL_ROWS = slice(None)

_INITIAL_SQUARED_GRADIENT = 0.1


class Learner(Protocol):
    """A family of models that is trained by gradient descent."""

    learning_rate: float

    def initial_parameters(
        self, examples: TrainingDataset, random: np.random.Generator
    ) -> Parameters:
        """The named arrays that training starts from."""

    def gradients(
        self,
        parameters: Parameters,
        batch: TokenIdBatch,
        targets: np.ndarray,
        random: np.random.Generator,
    ) -> list[Gradient]:
        """The gradient of a mini-batch's summed cross-entropy. It runs inside a task."""

    def to_model(
        self, parameters: Parameters, examples: TrainingDataset
    ) -> LinearModel | NetworkModel:
        """The model that the parameters stand for."""


def compute_output_gradients(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The gradient of the summed cross-entropy by the scores; zero for an aspect without a usable label."""
    probabilities = softmax(scores.reshape(targets.shape))
    return (probabilities * targets.sum(axis=2, keepdims=True) - targets).reshape(
        -1, N_OUTPUTS
    )


def compute_initial_bias(examples: TrainingDataset) -> np.ndarray:
    """Smoothed class shares, so that training starts from the best answer that ignores the text."""
    return compute_log_priors(examples.class_counts + 0.5)


@dataclass(frozen=True)
class LinearLearner:
    """Eight softmax classifiers with one weight per feature and code."""

    learning_rate: float = 0.25

    def initial_parameters(
        self, examples: TrainingDataset, random: np.random.Generator
    ) -> Parameters:
        return {
            "weights": np.zeros((len(examples.vocab), N_OUTPUTS)),
            "bias": compute_initial_bias(examples),
        }

    def gradients(
        self,
        parameters: Parameters,
        batch: TokenIdBatch,
        targets: np.ndarray,
        random: np.random.Generator,
    ) -> list[Gradient]:
        used, columns = np.unique(batch.ids, return_inverse=True)
        cells = np.bincount(
            batch.owners() * len(used) + columns, minlength=len(batch) * len(used)
        )
        counts = cells.reshape(len(batch), len(used)).astype(
            parameters["weights"].dtype
        )
        errors = compute_output_gradients(
            counts @ parameters["weights"][used] + parameters["bias"], targets
        )
        return [
            ("weights", used, counts.T @ errors),
            ("bias", ALL_ROWS, errors.sum(axis=0)),
        ]

    def to_model(
        self, parameters: Parameters, examples: TrainingDataset
    ) -> LinearModel:
        weights, bias = (
            parameters[name].astype(np.float64) for name in ("weights", "bias")
        )
        return LinearModel(examples.text, examples.vocab, weights, bias)


def _train_shard(
    state: tuple[Learner, Parameters, Parameters, int, list[int]], batches: Batches
) -> np.ndarray:
    """A shard's number of rows; then its parameters and squared gradients after one epoch, weighted by that number."""
    learner, *start, batch_size, seed = state
    parameters, squares = (
        {name: values.copy() for name, values in arrays.items()} for arrays in start
    )
    random = np.random.default_rng(seed)
    rate = learner.learning_rate
    rows = 0
    for batch, targets in batches:
        rows += len(batch)
        for first, chunk in zip(
            range(0, len(batch), batch_size), batch.chunks(batch_size)
        ):
            chunk_targets = targets[first : first + batch_size]
            for name, touched, gradient in learner.gradients(
                parameters, chunk, chunk_targets, random
            ):
                squares[name][touched] = so_far = (
                    squares[name][touched] + gradient * gradient
                )
                parameters[name][touched] -= rate * gradient / np.sqrt(so_far)
    return rows * np.concatenate(
        [
            [1.0],
            *(values.ravel() for values in [*parameters.values(), *squares.values()]),
        ]
    )


def train_epochs(
    examples: TrainingDataset,
    learner: Learner,
    epochs: int = 5,
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> Iterator[LinearModel | NetworkModel]:
    """Yield the model after each epoch. The caller may stop early."""
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch_size must be at least 1")
    initial = learner.initial_parameters(examples, np.random.default_rng(seed))
    parameters = {name: values.astype(np.float32) for name, values in initial.items()}
    squares = {
        name: np.full_like(values, _INITIAL_SQUARED_GRADIENT)
        for name, values in parameters.items()
    }
    cuts = np.cumsum([values.size for values in initial.values()])

    def named(numbers: np.ndarray) -> Parameters:
        return {
            name: part.reshape(like.shape)
            for (name, like), part in zip(initial.items(), np.split(numbers, cuts))
        }

    for epoch in range(1, epochs + 1):
        sums = examples.sum_over_shards(
            _train_shard, (learner, parameters, squares, batch_size, [seed, epoch])
        )
        if sums[0]:
            parameters, squares = map(
                named, np.split((sums[1:] / sums[0]).astype(np.float32), 2)
            )
        yield learner.to_model(parameters, examples)


def build_epoch_report(
    examples: TrainingDataset, model: LinearModel | NetworkModel, epoch: int
) -> DataFrame:
    """One row with the loss on both sides, summed over the aspects, and the mean validation accuracy."""

    def on_side(side: str, measure: str) -> Column:
        return F.when(F.col("side") == side, F.col(measure))

    return examples.measure(model).agg(
        F.lit(epoch).alias("epoch"),
        *sample_counts(examples),
        F.sum(on_side(TRAIN, "loss")).alias("training_loss"),
        F.sum(on_side(VALIDATION, "loss")).alias("validation_loss"),
        F.avg(on_side(VALIDATION, "accuracy")).alias("validation_accuracy"),
    )


def sample_counts(examples: TrainingDataset) -> list[Column]:
    """The number of reviews on each side, as constant columns."""
    return [
        F.lit(examples.training_samples).cast("bigint").alias("training_samples"),
        F.lit(examples.validation_samples).cast("bigint").alias("validation_samples"),
    ]
