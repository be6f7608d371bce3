"""Load externally trained models from the artifact and weight tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import get_broadcast_limit, materialize
from aspectflow.models.batches import FIRST_TOKEN_ID
from aspectflow.models.classifiers import (
    OUTPUT_SHAPE,
    N_OUTPUTS,
    LinearModel,
    Model,
    NetworkModel,
    WeightTable,
    check_network_size,
)
from aspectflow.models.features import (
    Encoder,
    TextSettings,
    Vocabulary,
    vocabulary_table,
)
from aspectflow.schema import ASPECTS, WEIGHT_COLUMNS


@dataclass(frozen=True, eq=False)
class ArtifactTables:
    """Model tables matching ``schema.MODEL_ARTIFACTS_SCHEMA`` and ``schema.MODEL_WEIGHTS_SCHEMA``."""

    artifacts: DataFrame
    weights: DataFrame

    def inventory(self) -> DataFrame:
        """Return ``model_path`` and ``is_network`` for every model that has a network or at least one weight."""
        all_models = self.artifacts.select(
            "model_path", F.col("network_file").isNotNull().alias("is_network")
        )
        linear_models = all_models.filter("NOT is_network").join(
            self.weights.select("model_path").distinct(), "model_path", "semi"
        )
        return all_models.filter("is_network").unionByName(linear_models)

    def encoder(self, path: str) -> Encoder | None:
        """Return a model's encoder, even if its weights are missing, or None if it has no artifact row."""
        artifact = self.artifacts.filter(F.col("model_path") == path)
        row = artifact.select(
            "max_length", _vocab_bytes(bytes_per_token=16).alias("size")
        ).first()
        if row is None:
            return None
        can_broadcast = row.size <= get_broadcast_limit(artifact.sparkSession)
        return Encoder(
            TextSettings(row.max_length),
            Vocabulary(vocabulary_table(artifact).drop("model_path"), can_broadcast),
        )

    def network_bytes(self, paths: Collection[str]) -> dict[str, int]:
        """Return the size in bytes of each network in ``paths``, including its vocabulary."""
        networks = self.artifacts.filter(
            F.col("model_path").isin(list(paths)) & F.col("network_file").isNotNull()
        )
        return dict(networks.select("model_path", _network_bytes()).collect())

    def models(self, paths: Collection[str]) -> dict[str, Model]:
        """Load the models in ``paths`` that have a network or weights.

        Linear models are collected only if their combined size fits the broadcast limit. A network cannot be
        partitioned, so one that exceeds the limit on its own is not collected and raises ``ModelTooLargeError``.
        """
        spark = self.artifacts.sparkSession
        is_network = F.col("network_file").isNotNull()
        broadcast_limit = get_broadcast_limit(spark)
        size = F.when(is_network, _network_bytes()).otherwise(
            _vocab_bytes(bytes_per_token=8 * N_OUTPUTS) * len(paths)
        )
        payload_columns = [
            F.when(size <= broadcast_limit, F.col(name)).alias(name)
            for name in ("vocab", "network_file")
        ]
        requested = self.artifacts.filter(F.col("model_path").isin(list(paths)))
        artifacts = requested.select(
            "model_path", "max_length", *payload_columns, _network_bytes().alias("size")
        ).toArrow()

        models: dict[str, Model] = {}
        broadcastable: dict[str, tuple[TextSettings, pa.Array]] = {}
        for row, vocab in zip(
            artifacts.drop_columns("vocab").to_pylist(), artifacts["vocab"]
        ):
            path = row["model_path"]
            text_settings = TextSettings(row["max_length"])
            if row["size"] is not None:
                check_network_size(path, row["size"], broadcast_limit)
                models[path] = NetworkModel(
                    text_settings, _with_reserved_ids(vocab.values), row["network_file"]
                )
            elif vocab.is_valid:
                broadcastable[path] = text_settings, _with_reserved_ids(vocab.values)
            elif self._has_weights(path):
                models[path] = WeightTable(text_settings, self._weight_table(path))
        return (
            {**models, **self._linear_models(broadcastable)}
            if broadcastable
            else models
        )

    def _has_weights(self, path: str) -> bool:
        return not self.weights.filter(F.col("model_path") == path).isEmpty()

    def _linear_models(
        self, broadcastable: Mapping[str, tuple[TextSettings, pa.Array]]
    ) -> dict[str, LinearModel]:
        """Collect the weights of several models in one scan, skipping token indices outside their vocabularies."""
        max_vocab_size = max(len(vocab) for _, vocab in broadcastable.values())
        is_valid_weight = F.col("aspect").isin(*ASPECTS) & F.col("token_index").between(
            0, max_vocab_size - 1
        )
        all_weights = self.weights.filter(
            F.col("model_path").isin(*broadcastable) & is_valid_weight
        ).toArrow()
        models = {}
        for path, (text_settings, vocab) in broadcastable.items():
            weight_rows = all_weights.filter(
                (pc.field("model_path") == path)
                & (pc.field("token_index") < len(vocab))
            )
            if weight_rows.num_rows or self._has_weights(path):
                models[path] = LinearModel(
                    text_settings, vocab, _build_weight_matrix(weight_rows, len(vocab))
                )
        return models

    def _weight_table(self, path: str) -> DataFrame:
        matches_path = F.col("model_path") == path
        weight_exprs = ", ".join(
            f"double(sum(if(aspect = '{aspect}', {name}, 0)))"
            for aspect in ASPECTS
            for name in WEIGHT_COLUMNS
        )
        grouped_weights = self.weights.filter(matches_path).groupBy(
            F.col("token_index").alias("token_id")
        )
        table = vocabulary_table(self.artifacts.filter(matches_path)).join(
            grouped_weights.agg(F.expr(f"array({weight_exprs})").alias("weights")),
            "token_id",
            "full",
        )
        weights = F.coalesce("weights", F.array_repeat(F.lit(0.0), N_OUTPUTS))
        return materialize(table.select("token_id", "token", weights.alias("weights")))


def _vocab_bytes(bytes_per_token: int) -> Column:
    """Estimate the size in bytes of an artifact's ``vocab``, adding a fixed overhead per token."""
    return F.expr(
        f"aggregate(vocab, 0L, (sum, token) -> sum + {bytes_per_token} + zeroifnull(octet_length(token)))"
    )


def _network_bytes() -> Column:
    """Estimate the size in bytes of a network and its vocabulary; null for a model without a network."""
    return F.octet_length("network_file") + _vocab_bytes(bytes_per_token=16)


def _with_reserved_ids(tokens: pa.Array) -> pa.Array:
    """Copy a token list, appending nulls if needed to cover the reserved padding and unknown ids."""
    return pa.concat_arrays(
        [tokens, pa.nulls(max(FIRST_TOKEN_ID - len(tokens), 0), tokens.type)]
    )


def _build_weight_matrix(weight_rows: pa.Table, vocabulary_size: int) -> np.ndarray:
    """Build a dense matrix from sparse weight rows."""
    aspect_index = pc.index_in(weight_rows["aspect"], pa.array(ASPECTS)).to_numpy()
    matrix = np.zeros((vocabulary_size, *OUTPUT_SHAPE))
    matrix[weight_rows["token_index"].to_numpy(), aspect_index] = np.column_stack(
        [weight_rows[name] for name in WEIGHT_COLUMNS]
    )
    return matrix.reshape(-1, N_OUTPUTS)
