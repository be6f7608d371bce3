"""Classifier types. Each produces one score per review, aspect and code."""

from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aspectflow.models.batches import TokenIdBatch
from aspectflow.models.features import TextSettings, token_list, token_table
from aspectflow.schema import ASPECTS, CODES

# Weights and scores are indexed by aspect, then by code.
OUTPUT_SHAPE = (len(ASPECTS), len(CODES))
N_OUTPUTS = OUTPUT_SHAPE[0] * OUTPUT_SHAPE[1]

# Rows per inference call, small enough for the intermediate arrays to stay in the CPU cache.
_NETWORK_CHUNK_ROWS = 16


class ModelTooLargeError(RuntimeError):
    """Raised when a network exceeds the broadcast limit. Unlike ``ModelLoadError``, it is never suppressed."""


class ModelLoadError(RuntimeError):
    """Raised when a model is missing, has no weights or contains an invalid network."""


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def to_arrow_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array with one list, possibly nested, per row."""
    nested = pa.array(values.ravel())
    for width in values.shape[:0:-1]:
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, width, dtype=np.int32), nested
        )
    return nested


def fill_untrained_bias(bias: np.ndarray) -> np.ndarray:
    """Return a copy of ``bias`` in which untrained aspects (all four biases ``-inf``) predict "not mentioned"."""
    aspect_biases = bias.reshape(OUTPUT_SHAPE).copy()
    aspect_biases[np.isneginf(aspect_biases).all(axis=1), 0] = 0.0
    return aspect_biases.ravel()


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An in-memory model that adds a bias to a review's summed feature weights. A ``-inf`` bias masks its code."""

    text: TextSettings
    vocab: pa.Array
    weights: np.ndarray
    bias: np.ndarray = field(default_factory=lambda: np.zeros(N_OUTPUTS))

    def scores(self, batch: TokenIdBatch) -> np.ndarray:
        """Return scores indexed by review, aspect and code."""
        return (batch.sum_of(self.weights) + fill_untrained_bias(self.bias)).reshape(
            -1, *OUTPUT_SHAPE
        )

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return softmax(scores)

    def to_table(self, spark: SparkSession) -> "WeightTable":
        """Convert the model to a ``WeightTable`` for saving."""
        weight_rows = token_table(self.vocab).append_column(
            "weights", to_arrow_lists(self.weights.astype(np.float64))
        )
        return WeightTable(self.text, spark.createDataFrame(weight_rows), self.bias)


@dataclass(frozen=True, eq=False)
class WeightTable:
    """A linear model of any size, backed by a DataFrame of ``token_id``, ``token`` (unique or null) and ``weights``."""

    text: TextSettings
    table: DataFrame
    bias: np.ndarray = field(default_factory=lambda: np.zeros(N_OUTPUTS))

    def in_memory(self) -> LinearModel:
        """Collect the model to the driver. The caller must check its size first."""
        weight_rows = self.table.select("token_id", "token", "weights").toArrow()
        vocab = token_list(weight_rows)
        weights = np.zeros((len(vocab), N_OUTPUTS))
        weights[weight_rows["token_id"].to_numpy()] = np.reshape(
            weight_rows["weights"].combine_chunks().flatten(), (-1, N_OUTPUTS)
        )
        return LinearModel(self.text, vocab, weights, self.bias)


@dataclass(frozen=True, eq=False)
class NetworkModel:
    """An ONNX network that maps padded ids, ``int64[batch, max_length]``, to four probabilities per aspect."""

    text: TextSettings
    vocab: pa.Array
    network: bytes = field(repr=False)

    def checked(self) -> Self:
        """Validate the network and return ``self``, raising ``ModelLoadError`` if it is invalid."""
        self._open()
        return self

    def _open(self) -> Any:
        """Create and validate an inference session. It is single-threaded because a Spark task has one core."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        options.log_severity_level = 4
        try:
            session = onnxruntime.InferenceSession(
                self.network, options, providers=["CPUExecutionProvider"]
            )
        except Exception as error:
            raise ModelLoadError(f"the network cannot be opened: {error}") from error
        if len(session.get_inputs()) != 1 or len(session.get_outputs()) != len(ASPECTS):
            raise ModelLoadError(
                f"a network must have one input and {len(ASPECTS)} outputs"
            )
        input_length = session.get_inputs()[0].shape[-1]
        if isinstance(input_length, int) and input_length != self.text.max_length:
            raise ModelLoadError(
                f"the network takes {input_length} ids per review, not {self.text.max_length}"
            )
        return session

    @cached_property
    def session(self) -> Any:
        """The inference session, created lazily on a worker's first batch and then cached."""
        return self._open()

    def scores(self, batch: TokenIdBatch) -> np.ndarray:
        """Run inference and return the outputs indexed by review, aspect and code."""
        input_name = self.session.get_inputs()[0].name
        inputs = (
            chunk.padded(self.text.max_length)
            for chunk in batch.chunks(_NETWORK_CHUNK_ROWS)
        )
        return np.concatenate(
            [
                np.stack(self.session.run(None, {input_name: ids}), axis=1)
                for ids in inputs
            ],
            dtype=float,
        )

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return scores


Model = LinearModel | WeightTable | NetworkModel


def check_network_size(path: str, network_bytes: int, limit: int) -> None:
    """Raise ``ModelTooLargeError`` if a network, including its vocabulary, exceeds the broadcast limit."""
    if network_bytes > limit:
        raise ModelTooLargeError(
            f"the network at {path} has {network_bytes} bytes; the broadcast limit is {limit}"
        )
