"""Resolve and load models by their registry paths."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import get_broadcast_limit, create_local_dataframe
from aspectflow.models import folders
from aspectflow.models.artifacts import ArtifactTables
from aspectflow.models.classifiers import Model, ModelLoadError, NetworkModel
from aspectflow.models.features import Encoder, TextSettings, Vocabulary
from aspectflow.schema import MODEL_ARTIFACTS_SCHEMA, MODEL_WEIGHTS_SCHEMA
from aspectflow.sources import files
from aspectflow.sources.tables import read_table, table_path


@dataclass(frozen=True)
class ModelStore:
    """Resolves model paths against the artifact tables, falling back to directories written by ``save_model``."""

    spark: SparkSession
    imported: ArtifactTables

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a store from the tables in ``data_dir``. The weight table is optional if all models are networks."""
        if files.exists(spark, table_path(data_dir, "model_weights")):
            weights = read_table(spark, data_dir, "model_weights")
        else:
            weights = create_local_dataframe(spark, [], MODEL_WEIGHTS_SCHEMA)
        return cls(
            spark,
            ArtifactTables(read_table(spark, data_dir, "model_artifacts"), weights),
        )

    @classmethod
    def of_folders(cls, spark: SparkSession) -> Self:
        """Create a store that loads only from model directories, with no imported models."""
        artifacts, weights = (
            create_local_dataframe(spark, [], schema)
            for schema in (MODEL_ARTIFACTS_SCHEMA, MODEL_WEIGHTS_SCHEMA)
        )
        return cls(spark, ArtifactTables(artifacts, weights))

    def load(self, path: str) -> Model:
        """Load the model at ``path``, raising ``ModelLoadError`` with the reason if it cannot be loaded."""
        return self._ready(path, self.imported.models([path]).get(path), one_of=1)

    def find(self, path: str) -> Model | None:
        """Return the model at ``path``, or None if it cannot be loaded."""
        return self.find_all([path]).get(path)

    def find_all(self, paths: Iterable[str]) -> dict[str, Model]:
        """Load the models at ``paths`` under a shared broadcast limit, skipping any that raise ``ModelLoadError``."""
        paths = sorted(set(paths))
        imported_models = self.imported.models(paths)
        models = {}
        for path in paths:
            with suppress(ModelLoadError):
                models[path] = self._ready(
                    path, imported_models.get(path), one_of=len(paths)
                )
        return models

    def find_in_groups(self, paths: Collection[str]) -> Iterator[dict[str, Model]]:
        """Like ``find_all``, but yield the models in groups whose combined network size fits the broadcast limit."""
        imported_sizes = self.imported.network_bytes(paths)
        broadcast_limit = get_broadcast_limit(self.spark)
        group, group_bytes = [], 0
        for path in sorted(paths):
            model_bytes = imported_sizes.get(path) or folders.network_bytes(
                self.spark, path
            )
            if group_bytes and group_bytes + model_bytes > broadcast_limit:
                yield self.find_all(group)
                group, group_bytes = [], 0
            group.append(path)
            group_bytes += model_bytes
        yield self.find_all(group)

    def present(self, paths: Collection[str]) -> list[str]:
        """Return the ``paths`` that have a network or weights, without loading the models."""
        inventory = self.imported.inventory().filter(
            F.col("model_path").isin(list(paths))
        )
        imported_paths = {row.model_path for row in inventory.collect()}
        return [
            path
            for path in paths
            if path in imported_paths or folders.model_exists(self.spark, path)
        ]

    def encoder(self, path: str | None) -> Encoder:
        """Return the encoder of the model at ``path``, or an empty encoder if there is no such model."""
        if path is not None:
            if encoder := self.imported.encoder(path):
                return encoder
            if folders.model_exists(self.spark, path):
                return folders.load_encoder(self.spark, path)
        empty_vocab = create_local_dataframe(
            self.spark, [], "token string, token_id int"
        )
        return Encoder(
            TextSettings(), Vocabulary(empty_vocab, fits_broadcast=True), exists=False
        )

    def _ready(self, path: str, imported_model: Model | None, one_of: int) -> Model:
        if imported_model is None:
            return folders.load_model(self.spark, path, one_of)
        return (
            imported_model.checked()
            if isinstance(imported_model, NetworkModel)
            else imported_model
        )
