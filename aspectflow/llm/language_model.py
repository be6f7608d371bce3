"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) to detect outliers.

The model is a hash-partitioned count table. Scoring explodes the documents into n-grams, joins them to that table and
aggregates per document; nothing is broadcast or collected. Words are separated by ASCII whitespace, with A-Z
lower-cased. ``batch_bytes`` sets how much text a task processes at once; by default it scales with the corpus size.

A word's score is the relative frequency of the longest known n-gram that ends in it, multiplied by ``backoff`` for each
context word dropped. An out-of-vocabulary word backs off once more, to 1 / (total word count + 1). Both scorers return:

* ``doc_id``, ``n_words``, ``n_unknown``, and ``n_backed_off`` (the number of words scored without their full context);
* ``log10_score``, summed over the words, and ``perplexity``. Scores are not normalised, so use it only for ranking.

A null or empty text has no words, a ``log10_score`` of 0 and a null ``perplexity``. Rows with a null id are dropped,
and the rest are deduplicated by id before counting and scoring.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.llm import counting
from aspectflow.llm.frames import store, select_texts
from aspectflow.llm.hashing import hash_ngrams, hash_words

_INVALID_NGRAM_HASH = 1
_INTEGER_COLUMNS = ("doc_id", "n_words", "n_unknown", "n_backed_off")
_SCORE_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "log10_score": pa.float64()}
)


@dataclass(frozen=True)
class NgramModel:
    """Counts of all n-grams of up to ``order`` words, stored in a table with one row per shard."""

    counts: DataFrame
    shards: counting.ShardLayout
    order: int


def fit_ngram_model(
    docs: DataFrame, order: int = 3, batch_bytes: int | None = None
) -> NgramModel:
    """Fit a model by counting every n-gram in a corpus, typically a trusted reference corpus."""
    batches, shards = counting.assign_batches(select_texts(docs), batch_bytes)
    return NgramModel(
        store(
            counting.build_count_table(_explode_ngram_keys(batches, order, shards)),
            "ngram-counts",
        ),
        shards,
        order,
    )


def score_with_model(
    docs: DataFrame,
    model: NgramModel,
    backoff: float = 0.4,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Score every document with a model fitted on another corpus."""
    batches, _ = counting.assign_batches(select_texts(docs), batch_bytes)
    return _score_documents(
        batches,
        _explode_ngram_keys(batches, model.order, model.shards),
        model,
        backoff,
        leave_own_out=False,
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Score every document with a model fitted on all other documents.

    Deduplicate the corpus first, because duplicates inflate each other's scores.
    """
    batches, shards = counting.assign_batches(select_texts(docs), batch_bytes)
    exploded = _explode_ngram_keys(batches, order, shards)
    # An n-gram that occurs once appears in no other document, so pruning it does not affect the scores.
    model = NgramModel(counting.build_count_table(exploded, min_count=2), shards, order)
    return _score_documents(batches, exploded, model, backoff, leave_own_out=True)


def _extract_ngrams(rows: pa.RecordBatch, order: int) -> counting.HashedBatch:
    """Return the hash of the n-gram ending at each word, for n from 0 to ``order``, and each document's word count.

    The empty n-gram provides the total word count. N-grams that would extend past the start of a text are set to
    ``_INVALID_NGRAM_HASH``.
    """
    words, offsets = hash_words(rows["text"])
    lengths = np.diff(offsets)
    hashes = np.stack([np.zeros_like(words), *hash_ngrams(words, offsets, order)])
    for position in range(order - 1):
        hashes[position + 2 :, offsets[:-1][lengths > position] + position] = (
            _INVALID_NGRAM_HASH
        )
    return counting.HashedBatch(hashes.ravel(), lengths)


def _explode_ngram_keys(
    batches: DataFrame, order: int, shards: counting.ShardLayout
) -> DataFrame:
    if order < 1:
        raise ValueError("order must be at least 1")
    return counting.explode_keys(batches, partial(_extract_ngrams, order=order), shards)


def _score_documents(
    batches: DataFrame,
    exploded: DataFrame,
    model: NgramModel,
    backoff: float,
    leave_own_out: bool,
) -> DataFrame:
    order = model.order

    def score_batch(
        rows: pa.RecordBatch, ngrams: counting.HashedBatch, counts: np.ndarray
    ) -> pa.RecordBatch:
        hashes = ngrams.hashes.reshape(order + 1, -1)
        counts = counts.reshape(order + 1, -1)
        doc_indices = np.repeat(np.arange(len(rows)), ngrams.layout)
        is_valid = hashes != _INVALID_NGRAM_HASH
        if leave_own_out:
            counts[0] -= ngrams.layout[doc_indices]
            for ngram_counts, ngram_hashes in zip(counts[1:], hashes[1:]):
                sort_indices, run_lengths = counting.argsort_with_run_lengths(
                    ngram_hashes + doc_indices.view(np.uint64)
                )
                ngram_counts[sort_indices] -= np.repeat(run_lengths, run_lengths)
        frequency, match_lengths = _find_longest_known_ngrams(counts.clip(0) * is_valid)
        backoff_steps = is_valid[1:].sum(axis=0) - match_lengths
        word_metrics = (
            match_lengths == 0,
            backoff_steps > 0,
            np.log10(frequency) + backoff_steps * np.log10(backoff),
        )
        doc_totals = [
            np.bincount(doc_indices, values, len(rows)) for values in word_metrics
        ]
        return pa.record_batch(
            [rows["doc_id"], ngrams.layout, *doc_totals], schema=_SCORE_SCHEMA
        )

    joined = counting.join_counts(exploded, model.counts)
    hash_fn = partial(_extract_ngrams, order=order)
    scores = counting.map_with_counts(
        batches, hash_fn, joined, model.shards, score_batch, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _find_longest_known_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the relative frequency and length of the longest known n-gram ending at each word."""
    frequency = 1 / (counts[0] + 1)
    match_lengths = np.zeros(counts.shape[1], np.int64)
    for length in range(1, len(counts)):
        context_counts = counts[0] if length == 1 else np.roll(counts[length - 1], 1)
        is_known = (counts[length] > 0) & (context_counts >= counts[length])
        np.divide(counts[length], context_counts, out=frequency, where=is_known)
        match_lengths[is_known] = length
    return frequency, match_lengths
