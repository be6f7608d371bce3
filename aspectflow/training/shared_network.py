"""A text CNN whose embedding and hidden layers are shared by the eight aspect heads.

Token embeddings pass through a three-token convolution, which captures negation, followed by max-pooling, dropout
and a dense layer (Kim, 2014). The model is exported to ONNX and served like any imported network.
"""

# Functions are pickled by value for the workers. Postponed annotations avoid pickling ``TrainingDataset`` with them.
from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from aspectflow.models.batches import PADDING_ID, TokenIdBatch
from aspectflow.models.classifiers import OUTPUT_SHAPE, N_OUTPUTS, NetworkModel
from aspectflow.schema import ASPECTS
from aspectflow.training.epochs import (
    ALL_ROWS,
    Gradient,
    Parameters,
    compute_output_gradients,
    compute_initial_bias,
)
from aspectflow.training.examples import TrainingDataset
from aspectflow.training.onnx_writer import FLOAT, INT64, OnnxGraphBuilder

_WINDOW_SIZE = 3


@dataclass(frozen=True)
class SharedNetworkLearner:
    """A ``Learner`` for the shared network, with configurable layer sizes."""

    embedding_size: int = 32
    filters: int = 128
    hidden_size: int = 64
    dropout: float = 0.2
    learning_rate: float = 0.08

    def initial_parameters(
        self, dataset: TrainingDataset, rng: np.random.Generator
    ) -> Parameters:
        if dataset.text.word_pairs or dataset.text.binary:
            raise ValueError("the network reads plain token sequences")

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        embedding = rng.normal(0, 0.1, (len(dataset.vocab), self.embedding_size))
        embedding[PADDING_ID] = 0
        # Head weights for an unlabelled aspect start and stay at zero, so the head predicts "not mentioned".
        has_labels = (
            dataset.class_counts.reshape(OUTPUT_SHAPE)
            .any(axis=1)
            .repeat(OUTPUT_SHAPE[1])
        )
        return {
            "embedding": embedding,
            "filters": init_weights(_WINDOW_SIZE * self.embedding_size, self.filters),
            "filter_bias": np.zeros(self.filters),
            "hidden": init_weights(self.filters, self.hidden_size),
            "hidden_bias": np.zeros(self.hidden_size),
            "heads": init_weights(self.hidden_size, N_OUTPUTS) * has_labels,
            "head_bias": compute_initial_bias(dataset),
        }

    def gradients(
        self,
        parameters: Parameters,
        batch: TokenIdBatch,
        targets: np.ndarray,
        rng: np.random.Generator,
    ) -> list[Gradient]:
        """Compute gradients by backpropagation, without padding reviews to a fixed length."""
        review_indices = batch.owners()
        # Separate reviews with one padding id so that convolution windows never span two reviews.
        positions = np.arange(len(review_indices)) + review_indices + 1
        padded_ids = np.full(len(review_indices) + len(batch) + 1, PADDING_ID)
        padded_ids[positions] = batch.ids
        window_ids = padded_ids[positions[:, None] + np.arange(-1, _WINDOW_SIZE - 1)]
        windows = parameters["embedding"][window_ids].reshape(
            len(review_indices), _WINDOW_SIZE * self.embedding_size
        )

        conv_outputs = windows @ parameters["filters"] + parameters["filter_bias"]
        pooled = batch.max_of(conv_outputs)
        relu_dropout_mask = (
            (pooled > 0) & (rng.random(pooled.shape) >= self.dropout)
        ).astype(pooled.dtype) / (1 - self.dropout)
        dense_inputs = pooled * relu_dropout_mask
        hidden = np.tanh(
            dense_inputs @ parameters["hidden"] + parameters["hidden_bias"]
        )

        output_grads = compute_output_gradients(
            hidden @ parameters["heads"] + parameters["head_bias"], targets
        )
        hidden_grads = output_grads @ parameters["heads"].T * (1 - hidden * hidden)
        conv_grads = (hidden_grads @ parameters["hidden"].T * relu_dropout_mask)[
            review_indices
        ] * (conv_outputs == pooled[review_indices])
        window_grads = (conv_grads @ parameters["filters"].T).reshape(
            -1, _WINDOW_SIZE, self.embedding_size
        )
        position_grads = np.zeros((len(padded_ids), self.embedding_size), windows.dtype)
        for offset in range(_WINDOW_SIZE):
            position_grads[positions + offset - 1] += window_grads[:, offset]
        sort_order = np.argsort(batch.ids, kind="stable")
        unique_ids, group_starts = np.unique(batch.ids[sort_order], return_index=True)
        return [
            (
                "embedding",
                unique_ids,
                np.add.reduceat(position_grads[positions[sort_order]], group_starts),
            ),
            ("filters", ALL_ROWS, windows.T @ conv_grads),
            ("filter_bias", ALL_ROWS, conv_grads.sum(axis=0)),
            ("hidden", ALL_ROWS, dense_inputs.T @ hidden_grads),
            ("hidden_bias", ALL_ROWS, hidden_grads.sum(axis=0)),
            ("heads", ALL_ROWS, hidden.T @ output_grads),
            ("head_bias", ALL_ROWS, output_grads.sum(axis=0)),
        ]

    def to_model(
        self, parameters: Parameters, dataset: TrainingDataset
    ) -> NetworkModel:
        return NetworkModel(
            dataset.text,
            dataset.vocab,
            self.to_onnx(parameters, dataset.text.max_length),
        )

    def to_onnx(self, parameters: Parameters, max_length: int) -> bytes:
        """Export the forward pass to ONNX. The graph takes padded token ids and masks padding before max-pooling."""
        graph = OnnxGraphBuilder()
        input_ids = graph.input("input_ids", INT64, ["batch", max_length])
        embedded = graph.apply(
            "Transpose",
            graph.apply("Gather", parameters["embedding"], input_ids),
            perm=[0, 2, 1],
        )
        kernels = (
            parameters["filters"]
            .reshape(_WINDOW_SIZE, self.embedding_size, self.filters)
            .transpose(2, 1, 0)
        )
        conv_outputs = graph.apply(
            "Conv",
            embedded,
            kernels,
            parameters["filter_bias"],
            pads=[1, _WINDOW_SIZE - 2],
        )
        token_mask = graph.apply(
            "Unsqueeze",
            graph.apply("Cast", graph.apply("Sign", input_ids), to=FLOAT),
            np.array([1]),
        )
        pooled = graph.apply(
            "ReduceMax",
            graph.apply("Mul", conv_outputs, token_mask),
            axes=[2],
            keepdims=0,
        )
        dense = graph.apply(
            "Gemm",
            graph.apply("Relu", pooled),
            parameters["hidden"],
            parameters["hidden_bias"],
        )
        hidden = graph.apply("Tanh", dense)
        heads = zip(
            ASPECTS,
            np.hsplit(parameters["heads"], OUTPUT_SHAPE[0]),
            np.split(parameters["head_bias"], OUTPUT_SHAPE[0]),
        )
        for aspect, weights, bias in heads:
            probabilities = graph.apply(
                "Softmax", graph.apply("Gemm", hidden, weights, bias)
            )
            graph.output(probabilities, f"output_{aspect}", ["batch", OUTPUT_SHAPE[1]])
        return graph.to_bytes()
