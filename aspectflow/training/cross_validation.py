"""Tune the naive Bayes smoothing parameter with k-fold cross-validation.

A fold's training counts are the total counts minus its own, so one counting pass and one scoring pass cover all
folds, smoothing values and aspects. The vocabulary is not capped. Counts for frequent tokens are broadcast, up to the
broadcast limit. The remaining tokens are too rare to cause skew, so their counts are joined to the reviews.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from aspectflow.cluster import get_broadcast_limit, materialize, share
from aspectflow.functions.splits import hash_bucket
from aspectflow.models.batches import FIRST_TOKEN_ID, TokenIdBatch, pack_features
from aspectflow.models.classifiers import (
    OUTPUT_SHAPE,
    N_OUTPUTS,
    to_arrow_lists,
    softmax,
    fill_untrained_bias,
)
from aspectflow.models.features import TextSettings, explode_tokens
from aspectflow.operators.metrics import (
    label_probability,
    build_labelled_pairs,
    cross_entropy_loss,
)
from aspectflow.schema import LABEL_COLUMNS, require_labels
from aspectflow.training.examples import label_counters, compute_log_priors


@dataclass(frozen=True, eq=False)
class _HeldOutModels:
    """One naive Bayes model per fold and smoothing value, each fitted on the other folds."""

    smoothings: np.ndarray
    vocab: pa.Array
    counts: np.ndarray  # axes: (token id, fold, output)
    totals: np.ndarray  # axes: (fold, smoothing, output)
    log_priors: np.ndarray  # axes: (fold, output)

    def probabilities(
        self, fold_ids: np.ndarray, features: pa.Array, rare_counts: pa.ListArray
    ) -> np.ndarray:
        """Return posteriors with axes (review, aspect, smoothing, code). Codes absent from the training folds get 0."""
        frequent_batch = TokenIdBatch.look_up(features, self.vocab).known()
        token_fold_keys, key_indices = np.unique(
            frequent_batch.ids * len(self.totals) + fold_ids[frequent_batch.owners()],
            return_inverse=True,
        )
        token_ids, token_folds = np.divmod(token_fold_keys, len(self.totals))
        scores = TokenIdBatch(key_indices, frequent_batch.offsets).sum_of(
            self._weights(self.counts[token_ids, token_folds], token_folds)
        )

        counts = rare_counts.flatten().flatten().to_numpy().reshape(-1, N_OUTPUTS)
        rare_batch = TokenIdBatch(
            np.arange(len(counts)), np.append(0, np.cumsum(rare_counts.value_lengths()))
        )
        scores += rare_batch.sum_of(
            self._weights(counts, fold_ids[rare_batch.owners()])
        )

        scores += np.array([fill_untrained_bias(priors) for priors in self.log_priors])[
            fold_ids, None
        ]
        is_trained = np.isfinite(self.log_priors)[fold_ids].reshape(
            -1, 1, *OUTPUT_SHAPE
        )
        return (
            softmax(scores.reshape(len(fold_ids), -1, *OUTPUT_SHAPE)) * is_trained
        ).swapaxes(1, 2)

    def _weights(self, counts: np.ndarray, fold_ids: np.ndarray) -> np.ndarray:
        return np.log(
            (counts[:, None] + self.smoothings[:, None]) / self.totals[fold_ids]
        )


def _count_tokens_by_fold(reviews_df: DataFrame) -> DataFrame:
    """Compute label ``counts`` per token and fold, plus each token's total ``freq`` and number of ``folds``."""
    tokens_df = explode_tokens(reviews_df, "features", ["fold", *LABEL_COLUMNS])
    token_window = Window.partitionBy("token")
    token_totals = {
        "freq": F.sum("reviews").over(token_window),
        "folds": F.count("*").over(token_window),
    }
    return (
        tokens_df.groupBy("token", "fold")
        .agg(*label_counters())
        .withColumns(token_totals)
    )


def _sum_other_folds(fold_rows: Sequence[Row], num_folds: int) -> np.ndarray:
    counts = np.zeros((num_folds, N_OUTPUTS))
    for row in fold_rows:
        counts[row.fold] = row.counts
    return counts.sum(axis=0) - counts


def _fit_fold_models(
    reviews_df: DataFrame,
    counts_df: DataFrame,
    frequent_df: DataFrame,
    num_folds: int,
    smoothings: np.ndarray,
) -> _HeldOutModels:
    fold_stats_df = counts_df.groupBy("fold").agg(
        F.array(
            *(F.expr(f"sum(counts[{output}])") for output in range(N_OUTPUTS))
        ).alias("counts"),
        F.expr("sum(1 / folds) AS share_of_vocabulary"),
        F.expr("count_if(folds = 1) AS only_here"),
    )
    fold_rows = fold_stats_df.collect()
    vocab_sizes = np.full(
        (num_folds, 1, 1), round(sum(row.share_of_vocabulary for row in fold_rows))
    )
    for row in fold_rows:
        vocab_sizes[row.fold] -= row.only_here
    totals = (
        _sum_other_folds(fold_rows, num_folds)[:, None]
        + smoothings[:, None] * vocab_sizes
    )
    class_counts = _sum_other_folds(
        reviews_df.groupBy("fold").agg(*label_counters()).collect(), num_folds
    )

    frequent_table = frequent_df.select("token", "fold", "counts").toArrow()
    tokens, fold_ids, output_counts = (
        column.combine_chunks() for column in frequent_table.columns
    )
    encoded_tokens = tokens.dictionary_encode()
    vocab = pa.concat_arrays(
        [pa.nulls(FIRST_TOKEN_ID, tokens.type), encoded_tokens.dictionary]
    )
    fold_counts = np.zeros((len(vocab), num_folds, N_OUTPUTS))
    fold_counts[
        encoded_tokens.indices.to_numpy() + FIRST_TOKEN_ID, fold_ids.to_numpy()
    ] = np.reshape(output_counts.flatten(), (-1, N_OUTPUTS))
    log_priors = np.array(
        [compute_log_priors(train_counts) for train_counts in class_counts]
    )
    return _HeldOutModels(
        smoothings,
        vocab,
        fold_counts.sum(axis=1, keepdims=True) - fold_counts,
        totals,
        log_priors,
    )


def _split_tokens_by_frequency(
    counts_df: DataFrame, num_folds: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split tokens seen in multiple folds into frequent tokens to broadcast and rare tokens (``None`` if all fit).

    If they exceed the broadcast limit, a token is broadcast only if its fraction of all occurrences is at least
    the fraction of the limit it would use.
    """
    multi_fold_df = counts_df.filter("folds > 1")
    token_bytes = F.octet_length("token") + 8 * N_OUTPUTS * num_folds
    broadcast_limit = get_broadcast_limit(counts_df.sparkSession)
    total_bytes, total_freq = multi_fold_df.agg(
        F.sum(token_bytes / F.col("folds")), F.sum("reviews")
    ).first()
    if (total_bytes or 0) <= broadcast_limit:
        return multi_fold_df, None
    is_frequent = F.col("freq") / total_freq * broadcast_limit >= token_bytes
    return multi_fold_df.filter(is_frequent), multi_fold_df.filter(~is_frequent)


def _with_rare_counts(
    reviews_df: DataFrame, frequent_df: DataFrame, rare_df: DataFrame | None
) -> DataFrame:
    """Add a ``rare_counts`` column with the training-fold counts for each rare token in a review."""
    empty_counts = F.array().cast("array<array<bigint>>")
    if rare_df is None:
        return reviews_df.withColumn("rare_counts", empty_counts)

    def add_arrays(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: x + y)

    negated_fold_counts = F.transform("counts", F.negative)
    train_counts_df = rare_df.withColumn(
        "all_folds", F.collect_list("counts").over(Window.partitionBy("token"))
    ).select(
        "token",
        "fold",
        F.aggregate(
            "all_folds", negated_fold_counts.cast("array<bigint>"), add_arrays
        ).alias("other_counts"),
    )
    # Each group contains one review's features, so max_length bounds the size of collect_list.
    rare_counts_df = (
        explode_tokens(reviews_df, "features", ["review_id", "fold"])
        .join(F.broadcast(frequent_df.select("token").distinct()), "token", "left_anti")
        .join(train_counts_df, ["token", "fold"])
        .groupBy("review_id")
        .agg(F.collect_list("other_counts").alias("rare_counts"))
    )
    return reviews_df.join(rare_counts_df, "review_id", "left").withColumn(
        "rare_counts", F.coalesce("rare_counts", empty_counts)
    )


def cross_validate_smoothing(
    labelled: DataFrame,
    smoothings: Sequence[float] = (0.1, 0.3, 1, 3),
    num_folds: int = 5,
    text: TextSettings = TextSettings(),
) -> DataFrame:
    """Compute the held-out loss per aspect and smoothing value and flag the best. Ties go to the smallest value."""
    smoothings = sorted(smoothings)
    features_df = text.with_features(text.with_tokens(require_labels(labelled)))
    reviews_df = features_df.withColumns(
        {
            "fold": hash_bucket("review_id", num_folds),
            "packed": pack_features("features"),
        }
    )
    counts_df = materialize(_count_tokens_by_fold(reviews_df))
    frequent_df, rare_df = _split_tokens_by_frequency(counts_df, num_folds)
    broadcast_models = share(
        labelled.sparkSession.sparkContext,
        _fit_fold_models(
            reviews_df, counts_df, frequent_df, num_folds, np.array(smoothings)
        ),
    )

    @F.arrow_udf("array<array<array<double>>>")
    def predict_held_out(
        fold: pa.Array, packed: pa.Array, rare_counts: pa.Array
    ) -> pa.Array:
        return to_arrow_lists(
            broadcast_models.value.probabilities(fold.to_numpy(), packed, rare_counts)
        )

    scored_df = _with_rare_counts(reviews_df, frequent_df, rare_df).withColumn(
        "probs", predict_held_out("fold", "packed", "rare_counts")
    )
    losses_df = (
        build_labelled_pairs(scored_df, by_smoothing="probs")
        .select(
            "aspect",
            "label",
            F.posexplode_outer("by_smoothing").alias("choice", "probabilities"),
        )
        .withColumn("label_probability", label_probability())
        .groupBy("aspect", "choice")
        .agg(F.count("*").alias("reviews"), F.avg(cross_entropy_loss()).alias("loss"))
    )
    # Round so that floating-point differences from summation order count as ties.
    rank_window = Window.partitionBy("aspect").orderBy(F.round("loss", 12), "choice")
    return losses_df.select(
        "aspect",
        F.get(
            F.lit([f"{smoothing:g}" for smoothing in smoothings]), F.col("choice")
        ).alias("smoothing"),
        "reviews",
        "loss",
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )
