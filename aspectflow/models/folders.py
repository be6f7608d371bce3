"""Save and load models as directories, each including the model's vocabulary and text settings."""

import json
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from aspectflow.cluster import get_broadcast_limit, fits_broadcast, estimate_table_bytes
from aspectflow.models.classifiers import (
    Model,
    ModelLoadError,
    NetworkModel,
    WeightTable,
    check_network_size,
)
from aspectflow.models.features import (
    Encoder,
    TextSettings,
    Vocabulary,
    token_list,
    token_table,
)
from aspectflow.sources import files
from aspectflow.sources.snapshots import SnapshotTable


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a directory. The commit is atomic, so an interrupted save never exposes a partial model."""
    if isinstance(model, NetworkModel):
        properties = {"network": f"network-{uuid.uuid4().hex}.onnx"}
        files.create_file_atomically(
            spark, f"{path}/{properties['network']}", model.network
        )
        table = spark.createDataFrame(token_table(model.vocab))
    else:
        properties = {
            "bias": [
                None if np.isneginf(bias) else bias for bias in model.bias.tolist()
            ]
        }
        table = (
            model if isinstance(model, WeightTable) else model.to_table(spark)
        ).table
    SnapshotTable(spark, path).replace(table, text=model.text.to_dict(), **properties)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_model`` has committed a model at ``path``."""
    return (
        files.is_directory(spark, path)
        and "text" in SnapshotTable(spark, path).current().properties
    )


def network_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a saved network and its vocabulary, or 0 if ``path`` has no network."""
    snapshot_table = SnapshotTable(spark, path)
    if (
        not model_exists(spark, path)
        or "network" not in (snapshot := snapshot_table.current()).properties
    ):
        return 0
    return files.get_file_size(
        spark, f"{path}/{snapshot.properties['network']}"
    ) + estimate_table_bytes(snapshot_table.read(snapshot))


def read_saved_model(spark: SparkSession, path: str) -> WeightTable | NetworkModel:
    """Read a model in its stored form. Linear models are returned as a ``WeightTable``."""
    if not model_exists(spark, path):
        raise ModelLoadError(f"no model is saved at {path}")
    snapshot_table = SnapshotTable(spark, path)
    snapshot = snapshot_table.current()
    text_settings = TextSettings.from_dict(snapshot.properties["text"])
    table = snapshot_table.read(snapshot)
    if "network" in snapshot.properties:
        check_network_size(path, network_bytes(spark, path), get_broadcast_limit(spark))
        network = files.read_bytes(spark, f"{path}/{snapshot.properties['network']}")
        return NetworkModel(
            text_settings, token_list(table.toArrow()), network
        ).checked()
    return WeightTable(
        text_settings,
        table,
        np.array([-np.inf if b is None else b for b in snapshot.properties["bias"]]),
    )


def load_model(spark: SparkSession, path: str, n_models: int = 1) -> Model:
    """Load a model for scoring, collecting its weights if they fit a broadcast limit shared by ``n_models`` models."""
    model = read_saved_model(spark, path)
    return (
        model.in_memory()
        if isinstance(model, WeightTable) and fits_broadcast(model.table, n_models)
        else model
    )


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load the text settings and vocabulary of the model saved at ``path``."""
    snapshot_table = SnapshotTable(spark, path)
    snapshot = snapshot_table.current()
    return Encoder(
        TextSettings.from_dict(snapshot.properties["text"]),
        Vocabulary.measure(snapshot_table.read(snapshot)),
    )


def import_network(
    spark: SparkSession,
    network_path: str,
    vocabulary_path: str,
    text_settings: TextSettings,
) -> NetworkModel:
    """Import an externally trained network from an ONNX file and a JSON list of tokens indexed by id."""
    total_bytes = files.get_file_size(spark, network_path) + files.get_file_size(
        spark, vocabulary_path
    )
    check_network_size(network_path, total_bytes, get_broadcast_limit(spark))
    vocab = pa.array(json.loads(files.read_bytes(spark, vocabulary_path)), pa.string())
    return NetworkModel(
        text_settings, vocab, files.read_bytes(spark, network_path)
    ).checked()
