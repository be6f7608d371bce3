"""Cluster each aspect's complaints into themes with spherical k-means (Dhillon and Modha, 2001).

A review can cover several aspects, so a complaint's features are limited to the terms (tokens and bigrams) that are
typical of complaints about its aspect. Complaints are represented as sparse vectors over all selected terms. All
aspects are clustered in the same passes, and complaints are never shuffled: each pass exchanges one value per aspect,
theme and term.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from aspectflow.cluster import (
    cached,
    create_local_dataframe,
    materialize,
    sum_partitions,
)
from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.functions.text import tokens, word_pairs
from aspectflow.models.batches import FIRST_TOKEN_ID, UNKNOWN_ID, TokenIdBatch
from aspectflow.models.features import explode_tokens, lookup_token_ids
from aspectflow.operators.tallies import count_by_aspect
from aspectflow.schema import ASPECTS, NEGATIVE, PRED_COLUMNS

NO_THEME = 0

# Select a term if its complaint lift reaches _MIN_LIFT after smoothing with _DAMPING pseudo-reviews at the base rate.
_DAMPING, _MIN_LIFT = 10, 2.0

# Omit a token from a theme's terms if a bigram containing it has at least this fraction of the token's weight.
_COMPOUND_SHARE = 0.6


def _compute_term_weights(reviews: DataFrame, min_support: float) -> DataFrame:
    """Select each aspect's typical complaint terms, with the log of the lift as ``weight``.

    A term must occur in at least a ``min_support`` fraction of the aspect's complaints. Regardless of data volume,
    this caps an aspect's vocabulary at 1 / ``min_support`` times the number of terms in an average complaint.
    """
    base_rates = count_by_aspect(reviews, [], ["negative"]).filter("negative > 0")
    base_rates = base_rates.selectExpr(
        "aspect", "negative AS complaints", "negative / reviews AS rate"
    )
    counts = count_by_aspect(
        explode_tokens(reviews, "features", PRED_COLUMNS), ["token"], ["negative"]
    ).filter("negative > 1")
    lift = (F.col("negative") / F.col("rate") + _DAMPING) / (
        F.col("reviews") + _DAMPING
    )
    # Broadcast the base rates, which have only one row per aspect.
    frequent_terms = counts.join(F.broadcast(base_rates), "aspect").filter(
        F.col("negative") >= min_support * F.col("complaints")
    )
    return frequent_terms.filter(lift >= _MIN_LIFT).select(
        "aspect", "token", F.ln(lift).alias("weight")
    )


class _SparseVectors(NamedTuple):
    """A batch of L2-normalized complaint vectors in COO format: ``owners`` are row indices, ``axes`` column indices."""

    count: int
    owners: np.ndarray
    axes: np.ndarray
    values: np.ndarray

    def dot(self, dense_vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each dense vector with every complaint vector."""
        return np.array(
            [
                np.bincount(self.owners, self.values * vector[self.axes], self.count)
                for vector in dense_vectors
            ]
        )


class _TermSpace:
    """Feature space with one dimension per selected (aspect, term) pair. Other terms map to index 0, with weight 0."""

    def __init__(self, terms: Sequence[Row]):
        token_to_id = {
            token: token_id
            for token_id, token in enumerate(
                sorted({term.token for term in terms}), FIRST_TOKEN_ID
            )
        }
        self.vocab = pa.array([None] * FIRST_TOKEN_ID + list(token_to_id), pa.string())
        self.width = len(terms) + 1
        self.aspects = np.array([0, *(ASPECTS.index(term.aspect) for term in terms)])
        self._weights = np.array([0.0, *(term.weight for term in terms)])
        self._ids = np.array([UNKNOWN_ID, *(token_to_id[term.token] for term in terms)])
        self._axes = np.zeros((len(ASPECTS), len(self.vocab)), np.int32)
        self._axes[self.aspects, self._ids] = np.arange(self.width)

    def vectors(self, aspect_indices: pa.Array, token_ids: pa.Array) -> _SparseVectors:
        batch = TokenIdBatch.from_arrow(token_ids)
        term_indices = self._axes[aspect_indices.to_numpy()[batch.owners()], batch.ids]
        row_indices = batch.owners()[term_indices > 0]
        term_indices = term_indices[term_indices > 0]
        norms = np.sqrt(np.bincount(row_indices, self._weights[term_indices] ** 2))
        return _SparseVectors(
            len(batch),
            row_indices,
            term_indices,
            self._weights[term_indices] / norms[row_indices],
        )

    def unit_length(self, centroids: np.ndarray) -> np.ndarray:
        """L2-normalize every centroid separately for each aspect."""
        norms = np.sqrt(
            [
                np.bincount(self.aspects, centroid**2)[self.aspects]
                for centroid in centroids
            ]
        )
        return centroids / np.where(norms > 0, norms, 1)

    def describe(self, aspect_index: int, centroid: np.ndarray) -> list[str]:
        """Return a centroid's terms for one aspect, sorted by descending weight."""
        term_indices = np.flatnonzero((self.aspects == aspect_index) & (centroid > 0))
        weights = dict(
            zip(
                self.vocab.take(self._ids[term_indices]).to_pylist(),
                centroid[term_indices],
            )
        )
        bigram_tokens = [
            (token, weight)
            for term, weight in weights.items()
            if " " in term
            for token in term.split()
        ]
        redundant_tokens = {
            token
            for token, weight in bigram_tokens
            if weight >= _COMPOUND_SHARE * weights.get(token, 0)
        }
        return sorted(
            weights.keys() - redundant_tokens,
            key=lambda term: (-round(weights[term], 9), term),
        )


def _sum_term_products(
    state: tuple[_TermSpace, np.ndarray | None], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Sum each term's product with its aspect's pivot term over all complaints, or its square if there is no mask."""
    space, pivot_mask = state
    products = np.zeros(space.width)
    for batch in batches:
        vectors = space.vectors(*batch.columns)
        multipliers = (
            vectors.values
            if pivot_mask is None
            else vectors.dot(pivot_mask[None])[0, vectors.owners]
        )
        products += np.bincount(vectors.axes, vectors.values * multipliers, space.width)
    return products


def _init_centroids(
    sum_products: Callable[[np.ndarray | None], np.ndarray],
    space: _TermSpace,
    themes: int,
) -> np.ndarray:
    """Initialize each centroid from the term least explained by earlier themes and the terms that co-occur with it.

    The centroids come from a pivoted Cholesky factorization of the term Gram matrix, of which only the required rows
    are computed. The ``NO_THEME`` centroid stays zero, so it is assigned only complaints that share no term with any
    other centroid.
    """
    factor, residuals = np.zeros((themes + 1, space.width)), sum_products(None)
    for theme in range(1, themes + 1):
        aspect_pivots = np.array(
            [
                (residuals.round(9) * (space.aspects == i)).argmax()
                for i in range(len(ASPECTS))
            ]
        )
        term_pivots = aspect_pivots[space.aspects]
        cooccurrence = sum_products(np.arange(space.width) == term_pivots) - (
            factor * factor[:, term_pivots]
        ).sum(axis=0)
        factor[theme] = np.where(
            residuals[term_pivots] > 1e-6, cooccurrence, 0
        ) / np.sqrt(residuals[term_pivots].clip(1e-6))
        residuals = residuals - factor[theme] ** 2
    return space.unit_length(factor.round(9).clip(0))


def _sum_vectors_by_theme(
    state: tuple[_TermSpace, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    space, centroids = state
    sums = np.zeros_like(centroids)
    for batch in batches:
        vectors = space.vectors(*batch.columns)
        np.add.at(
            sums,
            (vectors.dot(centroids).argmax(axis=0)[vectors.owners], vectors.axes),
            vectors.values,
        )
    sums[NO_THEME] = 0
    return sums


def _fit_centroids(
    complaints: DataFrame, space: _TermSpace, themes: int, tolerance: float
) -> np.ndarray:
    """Fit L2-normalized centroids, indexed by theme and term.

    The input is coalesced so that each pass produces one partial sum per core rather than one per input split.
    """
    num_partitions = complaints.sparkSession.sparkContext.defaultParallelism
    run_pass = partial(
        sum_partitions,
        complaints.select("aspect_no", "ids").coalesce(num_partitions),
        num_partitions,
    )
    centroids = _init_centroids(
        lambda pivot_mask: run_pass(_sum_term_products, (space, pivot_mask)),
        space,
        themes,
    )
    # Each aspect's total similarity to the nearest centroids is bounded and non-decreasing, so the loop converges.
    previous_similarity = np.zeros(1)
    while True:
        sums = run_pass(_sum_vectors_by_theme, (space, centroids)).reshape(
            centroids.shape
        )
        centroids = space.unit_length(sums)
        similarity = np.bincount(space.aspects, (sums * centroids).sum(axis=0))
        if np.all(similarity - previous_similarity <= tolerance * similarity):
            return centroids
        previous_similarity = similarity


def _summarize_themes(
    complaints: DataFrame, space: _TermSpace, centroids: np.ndarray
) -> DataFrame:
    """Count ``reviews`` per aspect and theme, and pick the shortest of those nearest the centroid as ``example``."""

    @F.arrow_udf("struct<theme: int, distance: double>")
    def find_nearest_centroid(
        aspect_indices: pa.Array, token_ids: pa.Array
    ) -> pa.Array:
        similarities = (
            space.vectors(aspect_indices, token_ids).dot(centroids).T.astype(np.float64)
        )
        nearest = [
            similarities.argmax(axis=1).astype(np.int32),
            1 - similarities.max(axis=1).round(2),
        ]
        return pa.StructArray.from_arrays(nearest, ["theme", "distance"])

    example = F.min(F.struct("nearest.distance", F.length("review"), "review")).review
    assignments = complaints.withColumn(
        "nearest", find_nearest_centroid("aspect_no", "ids")
    )
    return assignments.groupBy("aspect_no", "nearest.theme").agg(
        F.count("*").alias("reviews"), example.alias("example")
    )


def discover_complaint_themes(
    results: DataFrame,
    themes: int = 8,
    tolerance: float = 1e-4,
    min_support: float = 1e-4,
    words_per_theme: int = 5,
    lexicon: Lexicon = VIETNAMESE,
) -> DataFrame:
    """Find up to ``themes`` themes per aspect, numbered largest first, with size, ``typical_words`` and an example.

    Theme 0 holds unassigned complaints, so an aspect's ``reviews`` sum to its total complaint count. The algorithm
    is deterministic and converges once no aspect's objective improves by more than the relative ``tolerance``.
    """
    reviews = results.withColumn("tokens", tokens("review", lexicon))
    reviews = reviews.withColumn(
        "features", F.array_distinct(F.concat("tokens", word_pairs("tokens")))
    )
    space = _TermSpace(sorted(_compute_term_weights(reviews, min_support).collect()))

    codes = F.array(*PRED_COLUMNS)
    opinions = lookup_token_ids(
        reviews.filter(F.array_contains(codes, NEGATIVE)), space.vocab
    ).select(
        "review",
        F.array_remove("ids", UNKNOWN_ID).alias("ids"),
        F.posexplode(codes).alias("aspect_no", "code"),
    )
    with cached(opinions.filter(F.col("code") == NEGATIVE)) as complaints:
        centroids = _fit_centroids(complaints, space, themes, tolerance)
        theme_summary = materialize(_summarize_themes(complaints, space, centroids))

    top_terms = [
        (
            aspect_index,
            ASPECTS[aspect_index],
            theme,
            space.describe(aspect_index, centroids[theme])[:words_per_theme],
        )
        for aspect_index, theme in np.ndindex(len(ASPECTS), len(centroids))
    ]
    schema = "aspect_no int, aspect string, theme int, typical_words array<string>"
    aspect_window = Window.partitionBy("aspect")
    has_theme = F.col("theme") != NO_THEME
    size_rank = F.row_number().over(
        aspect_window.orderBy(has_theme.desc(), F.desc("reviews"), "theme")
    )
    return theme_summary.join(
        create_local_dataframe(results.sparkSession, top_terms, schema),
        ["aspect_no", "theme"],
    ).select(
        "aspect",
        F.when(has_theme, size_rank).otherwise(NO_THEME).alias("theme"),
        "reviews",
        (F.col("reviews") / F.sum("reviews").over(aspect_window)).alias("share"),
        "typical_words",
        "example",
    )
