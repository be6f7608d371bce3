"""Feature extraction for reviews: text settings, vocabularies and token id encoding."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.cluster import fits_broadcast, join_skewed_keys, materialize, share
from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.functions.text import tokens, word_pairs
from aspectflow.models.batches import (
    FIRST_TOKEN_ID,
    UNKNOWN_ID,
    TokenIdBatch,
    pack_features,
)

VOCABULARY_SIZE = 10_000


@dataclass(frozen=True)
class TextSettings:
    """Feature extraction settings, saved with a model to keep training and serving consistent.

    A review's features are its first ``max_length`` tokens, followed by their bigrams if ``word_pairs`` is set.
    With ``binary``, features are deduplicated within each review.
    """

    max_length: int = 100
    word_pairs: bool = False
    binary: bool = False
    lexicon: Lexicon = VIETNAMESE

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, settings: dict[str, Any]) -> Self:
        return cls(**{**settings, "lexicon": Lexicon(**settings["lexicon"])})

    def with_tokens(self, reviews: DataFrame) -> DataFrame:
        """Add a ``tokens`` column by tokenizing the full ``review`` text."""
        return reviews.withColumn("tokens", tokens("review", self.lexicon))

    def with_features(
        self, tokenized: DataFrame, output_col: str = "features"
    ) -> DataFrame:
        """Add a feature column derived from ``tokens``."""
        df = tokenized.withColumn(output_col, F.slice("tokens", 1, self.max_length))
        if self.word_pairs:
            df = df.withColumn(output_col, F.concat(output_col, word_pairs(output_col)))
        return (
            df.withColumn(output_col, F.array_distinct(output_col))
            if self.binary
            else df
        )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A ``token`` to ``token_id`` lookup table, with a flag for whether its measured size allows broadcasting."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def measure(cls, table: DataFrame) -> Self:
        """Create a vocabulary from a stored table, checking its size against the broadcast limit."""
        table = table.select("token", "token_id")
        return cls(table, fits_broadcast(table))

    def for_join(self) -> DataFrame:
        """Return the table, with a broadcast hint if it fits the limit."""
        return F.broadcast(self.table) if self.fits_broadcast else self.table


@dataclass(frozen=True)
class Encoder:
    """A model's text settings and vocabulary. If the model is missing, ``exists`` is False and the vocabulary empty."""

    text: TextSettings
    vocabulary: Vocabulary
    exists: bool = True


def vocabulary_table(artifacts: DataFrame) -> DataFrame:
    """Explode saved token lists into ``model_path, token, token_id``. A duplicate token keeps its last position."""
    positions = artifacts.select(
        "model_path", F.posexplode("vocab").alias("position", "token")
    )
    return (
        positions.dropna(subset="token")
        .groupBy("model_path", "token")
        .agg(F.max("position").alias("token_id"))
    )


def rank_vocabulary(token_counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Assign ids to the top tokens by ``freq``, then ``token``, both descending. ``size`` includes two reserved ids."""
    order = [F.desc("freq"), F.desc("token")]
    top_tokens = token_counts.orderBy(*order).limit(size - FIRST_TOKEN_ID)
    return top_tokens.withColumn(
        "token_id", F.row_number().over(Window.orderBy(*order)) + (FIRST_TOKEN_ID - 1)
    )


def fit_vocabulary(tokenized: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return ``token, token_id, freq`` for the most frequent values in the ``tokens`` column."""
    counts = (
        explode_tokens(tokenized, "tokens")
        .groupBy("token")
        .agg(F.count("*").alias("freq"))
    )
    return rank_vocabulary(counts, size).select("token", "token_id", "freq")


def explode_tokens(
    df: DataFrame, column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode an array column into one row per element, with ``position`` and ``token``.

    Uses an outer explode because Catalyst infers a size filter for a plain ``explode`` of a named column, which
    would run tokenization twice.
    """
    return df.select(
        *keep_columns, F.posexplode_outer(column).alias("position", "token")
    ).filter("position IS NOT NULL")


def token_list(vocabulary: pa.Table) -> pa.Array:
    """Convert a vocabulary table to an array of tokens indexed by id, with nulls for unassigned ids."""
    ids = vocabulary["token_id"].to_numpy()
    tokens_by_id = np.full(max(ids.max(initial=0) + 1, FIRST_TOKEN_ID), None, object)
    tokens_by_id[ids] = vocabulary["token"].to_numpy()
    return pa.array(tokens_by_id, pa.string())


def token_table(vocab: pa.Array) -> pa.Table:
    """Convert a ``token_list`` array back to a table. A duplicate token is null for all but its last id."""
    token_ids = pa.array(np.arange(len(vocab), dtype=np.int32))
    is_last = pc.equal(
        pc.subtract(len(vocab) - 1, pc.index_in(vocab, value_set=vocab[::-1])),
        token_ids,
    )
    return pa.table({"token_id": token_ids, "token": pc.if_else(is_last, vocab, None)})


def lookup_token_ids(df: DataFrame, vocab: pa.Array) -> DataFrame:
    """Encode ``features`` as ``ids``, preserving order. Broadcasts the in-memory vocabulary to avoid a shuffle."""
    vocab_broadcast = share(df.sparkSession.sparkContext, vocab)

    @F.arrow_udf("array<int>")
    def token_ids(packed: pa.Array) -> pa.Array:
        return TokenIdBatch.look_up(packed, vocab_broadcast.value).to_arrow()

    return df.withColumn("ids", token_ids(pack_features("features")))


def add_row_key(df: DataFrame) -> DataFrame:
    """Add a unique ``row_key`` and materialize the result so that keys are stable across task retries."""
    return materialize(df.withColumn("row_key", F.monotonically_increasing_id()))


def encode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``features`` as ``ids``, preserving order. Uses a join if the vocabulary is too large to broadcast."""
    if vocabulary.fits_broadcast:
        return lookup_token_ids(df, token_list(vocabulary.table.toArrow()))
    keyed_df = add_row_key(df)
    vocab_df = materialize(vocabulary.table)
    matched_tokens = join_skewed_keys(
        explode_tokens(keyed_df, "features", ["row_key"]), vocab_df, ["token"]
    )
    # Each group holds one review's features, so its size is bounded by max_length.
    ids_by_review = matched_tokens.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "token_id"))).alias(
            "known_ids"
        )
    )
    ids = F.transform(
        "features",
        lambda _, position: F.coalesce(F.col("known_ids")[position], F.lit(UNKNOWN_ID)),
    )
    return (
        keyed_df.join(ids_by_review, "row_key", "left")
        .withColumn("ids", ids)
        .drop("row_key", "known_ids")
    )
