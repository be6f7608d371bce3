"""Prepare training datasets from labelled reviews."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import cached, sum_partitions
from aspectflow.functions.codes import code_to_class, one_hot, explode_aspects
from aspectflow.functions.splits import TRAIN, assign_holdout_split
from aspectflow.models.batches import TokenIdBatch, pack_features, unpack_features
from aspectflow.models.classifiers import OUTPUT_SHAPE, LinearModel, NetworkModel
from aspectflow.models.features import (
    VOCABULARY_SIZE,
    TextSettings,
    fit_vocabulary,
    token_list,
)
from aspectflow.models.scoring import predict_packed
from aspectflow.operators.evaluation import compute_metrics_with_loss
from aspectflow.operators.tallies import CODE_COUNTERS, build_wide_counters
from aspectflow.schema import CODES, LABEL_COLUMNS, require_labels

_SINGLE_SHARD_ROWS = 2_500
_MAX_SHARD_ROWS = 1_250_000

Batches = Iterator[tuple[TokenIdBatch, np.ndarray]]


def holdout_split(
    labelled: DataFrame, key: str = "review_id", fraction: float = 0.2
) -> DataFrame:
    """Add a ``side`` column set to ``'train'`` or ``'validation'``. All aspects use the same split."""
    return labelled.withColumn("side", assign_holdout_split(key, fraction))


def filter_training_split(labelled: DataFrame) -> DataFrame:
    """Return the reviews in the training split."""
    return holdout_split(labelled).filter(F.col("side") == TRAIN)


def encode_class_indices() -> Column:
    """Encode a review's eight labels as class indices. Null or invalid labels map to null."""
    return F.transform(F.array(*LABEL_COLUMNS), code_to_class)


def build_label_targets(labelled: DataFrame) -> DataFrame:
    """Return the class index and one-hot target for each review and aspect."""
    labels_df = labelled.select("review_id", explode_aspects(label=LABEL_COLUMNS))
    classes_df = labels_df.select(
        "review_id", "aspect", code_to_class(F.col("label")).alias("class_index")
    )
    return classes_df.withColumn("target", one_hot(F.col("class_index")))


def label_counters() -> list[Column]:
    """Build the aggregates ``reviews`` (row count) and ``counts`` (rows per label, ordered by aspect, then code)."""
    review_count, *label_counts = build_wide_counters(
        list(CODE_COUNTERS.values()), prefix="label"
    )
    return [review_count, F.array(*label_counts).alias("counts")]


def compute_log_priors(class_counts: np.ndarray) -> np.ndarray:
    """Compute the log prior of each code within its aspect. Unseen codes get ``-inf``."""
    counts = class_counts.reshape(OUTPUT_SHAPE)
    with np.errstate(divide="ignore"):
        return np.log(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).ravel()


@dataclass(frozen=True, eq=False)
class TrainingDataset:
    """Labelled reviews that are tokenised, shuffled into balanced shards and cached for iterative training.

    ``vocab`` and ``class_counts`` are computed from the training split only.
    """

    rows: DataFrame
    shards: int
    text: TextSettings
    vocab: pa.Array
    class_counts: np.ndarray
    training_samples: int
    validation_samples: int

    def sum_over_shards(
        self, shard_fn: Callable[[Any, Batches], np.ndarray], state: Any
    ) -> np.ndarray:
        """Run ``shard_fn(state, batches)`` on each shard's training rows in one pass and sum the resulting vectors.

        Each batch contains review token ids and one-hot targets, which are all zero for null or invalid labels.
        ``state`` and the result vectors scale with the model size, which is bounded by the vocabulary size.
        """

        def run_shard(
            shared_state: tuple[pa.Array, Any], batches: Iterator[pa.RecordBatch]
        ) -> np.ndarray:
            vocab, local_state = shared_state
            return shard_fn(
                local_state,
                (
                    (
                        TokenIdBatch.look_up(batch["packed"], vocab),
                        _one_hot_targets(batch),
                    )
                    for batch in batches
                ),
            )

        train_df = self.rows.filter(F.col("side") == TRAIN).select(
            "packed", *LABEL_COLUMNS
        )
        return sum_partitions(train_df, self.shards, run_shard, (self.vocab, state))

    def measure(
        self, model: LinearModel | NetworkModel, split: str | None = None
    ) -> DataFrame:
        """Return a model's ``compute_aspect_metrics`` results and ``loss`` for each split, or only for ``split``."""
        eval_df = (
            self.rows if split is None else self.rows.filter(F.col("side") == split)
        )
        prediction = predict_packed(
            eval_df.sparkSession, model, F.col("packed"), probabilities=True
        )
        return compute_metrics_with_loss(
            eval_df.withColumn("prediction", prediction), ["side"]
        )


def _one_hot_targets(batch: pa.RecordBatch) -> np.ndarray:
    labels = np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in LABEL_COLUMNS]
    )
    return (labels[:, :, None] == CODES).astype(np.float32)


@contextmanager
def prepare_examples(
    labelled: DataFrame,
    text: TextSettings,
    vocabulary: DataFrame | int = VOCABULARY_SIZE,
) -> Iterator[TrainingDataset]:
    """Split and tokenise the reviews once, and cache the dataset on the executors until the context exits.

    ``vocabulary`` is a DataFrame from ``fit_vocabulary``, or the size of one to fit from the most frequent features.
    Rows are partitioned and sorted by a hash of the review id, so a lost shard is recomputed deterministically.
    The shard count depends only on the review count, so every cluster trains the same model. It scales with the
    square root of the review count, so larger inputs get both more shards and more reviews per shard.
    """
    review_count = require_labels(labelled).count()
    num_shards = max(
        math.ceil(math.sqrt(review_count / _SINGLE_SHARD_ROWS)),
        review_count // _MAX_SHARD_ROWS,
        1,
    )
    shuffled_df = labelled.repartition(num_shards, "review_id").sortWithinPartitions(
        F.xxhash64("review_id")
    )
    features_df = text.with_features(text.with_tokens(holdout_split(shuffled_df)))
    with cached(
        features_df.select(
            "side", pack_features("features").alias("packed"), *LABEL_COLUMNS
        )
    ) as cached_df:
        train_df = cached_df.filter(F.col("side") == TRAIN)
        train_stats = train_df.agg(*label_counters()).first()
        if isinstance(vocabulary, int):
            vocabulary = fit_vocabulary(
                train_df.select(unpack_features("packed").alias("tokens")), vocabulary
            )
        vocab = token_list(vocabulary.toArrow())
        yield TrainingDataset(
            cached_df,
            num_shards,
            text,
            vocab,
            np.array(train_stats.counts),
            train_stats.reviews,
            review_count - train_stats.reviews,
        )
