"""Training jobs that fit on labelled reviews, save the resulting artifacts and return a summary report."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import materialize
from aspectflow.functions.splits import VALIDATION
from aspectflow.models.features import (
    VOCABULARY_SIZE,
    TextSettings,
    Vocabulary,
    fit_vocabulary,
)
from aspectflow.models.folders import save_model
from aspectflow.operators.corpus import encode_sequences
from aspectflow.operators.metrics import pivot_metrics
from aspectflow.operators.registry import (
    build_candidate_path,
    build_registry_entry,
    format_version_name,
)
from aspectflow.schema import require_labels
from aspectflow.sources.files import create_file_atomically
from aspectflow.sources.registry import Registry
from aspectflow.sources.tables import write_table
from aspectflow.training.epochs import (
    Learner,
    LinearLearner,
    build_epoch_report,
    sample_counts,
    train_epochs,
)
from aspectflow.training.examples import (
    encode_class_indices,
    holdout_split,
    prepare_examples,
    filter_training_split,
)
from aspectflow.training.logistic import fit_logistic_heads, build_fit_report
from aspectflow.training.shared_network import SharedNetworkLearner

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recipe:
    """Training configuration: the learner, feature settings and hyperparameters."""

    learner: Learner = LinearLearner()
    text: TextSettings = TextSettings(binary=True)
    vocabulary_size: int = VOCABULARY_SIZE
    epochs: int = 5
    batch_size: int = 32


RECIPES = {
    "linear": Recipe(),
    "word_pairs": Recipe(
        text=TextSettings(word_pairs=True, binary=True),
        vocabulary_size=2 * VOCABULARY_SIZE,
    ),
    "network": Recipe(SharedNetworkLearner(), TextSettings(), epochs=8),
}


def fit_and_save(
    labelled_df: DataFrame, model_path: str, recipe: Recipe = Recipe()
) -> None:
    """Train a model on the training split and save it without evaluating it."""
    with prepare_examples(labelled_df, recipe.text, recipe.vocabulary_size) as examples:
        *_, model = train_epochs(
            examples, recipe.learner, recipe.epochs, recipe.batch_size
        )
    save_model(labelled_df.sparkSession, model, model_path)


def train_model(
    labelled_df: DataFrame, model_path: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Train and save a model. Returns one row with sample counts, epochs, and validation loss and metrics."""
    with prepare_examples(labelled_df, recipe.text, recipe.vocabulary_size) as examples:
        *_, model = train_epochs(
            examples, recipe.learner, recipe.epochs, recipe.batch_size
        )
        save_model(labelled_df.sparkSession, model, model_path)
        summary_cols = [
            *sample_counts(examples),
            F.lit(recipe.epochs).alias("epochs"),
            F.sum("loss").alias("final_loss"),
        ]
        return materialize(
            pivot_metrics(examples.measure(model, VALIDATION), also=summary_cols)
        )


def train_with_history(
    labelled_df: DataFrame, model_path: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Train and save a model, computing and logging metrics after every epoch. Returns one row per epoch."""
    reports = []
    with prepare_examples(labelled_df, recipe.text, recipe.vocabulary_size) as examples:
        for epoch, model in enumerate(
            train_epochs(examples, recipe.learner, recipe.epochs, recipe.batch_size), 1
        ):
            reports.append(materialize(build_epoch_report(examples, model, epoch)))
            if logger.isEnabledFor(logging.INFO):
                logger.info("%s", reports[-1].first().asDict())
    save_model(labelled_df.sparkSession, model, model_path)
    return reduce(DataFrame.union, reports)


def train_logistic(
    labelled_df: DataFrame,
    model_path: str,
    text_settings: TextSettings = TextSettings(binary=True),
) -> DataFrame:
    """Fit regularised logistic classifiers to convergence and save them as one model. Returns one row per aspect."""
    vocabulary_df = fit_vocabulary(
        text_settings.with_tokens(filter_training_split(require_labels(labelled_df)))
    )
    with prepare_examples(labelled_df, text_settings, vocabulary_df) as examples:
        fit_result = fit_logistic_heads(examples)
        save_model(labelled_df.sparkSession, fit_result.model, model_path)
        return materialize(build_fit_report(examples, fit_result))


def train_and_register(
    labelled_df: DataFrame,
    registry: Registry,
    model_dir: str,
    trained_at: datetime,
    recipe: Recipe = Recipe(),
) -> str:
    """Train a candidate, save it under ``model_dir`` and register it without promoting it. Returns its version.

    The version is derived from ``trained_at``. If it is already registered, a retry is a no-op.
    """
    version = format_version_name(trained_at)
    model_path = build_candidate_path(model_dir, trained_at)
    if registry.entry(version).isEmpty():
        registry.register(
            build_registry_entry(
                train_model(labelled_df, model_path, recipe), model_path, trained_at
            )
        )
    return version


def export_training_set(
    labelled_df: DataFrame,
    output: str,
    text_settings: TextSettings = TextSettings(),
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Write all that a trainer outside Spark needs: ``examples`` by side, the ``vocabulary`` and ``settings.json``.

    The settings are written last and so mark a complete export.
    """
    vocabulary_df = fit_vocabulary(
        text_settings.with_tokens(filter_training_split(require_labels(labelled_df))),
        vocabulary_size,
    )
    vocabulary = Vocabulary.measure(write_table(vocabulary_df, f"{output}/vocabulary"))
    encoded_df = encode_sequences(holdout_split(labelled_df), text_settings, vocabulary)
    examples_df = encoded_df.select(
        "review_id", "side", "input_ids", encode_class_indices().alias("classes")
    )
    exported_df = write_table(examples_df, f"{output}/examples", partition_by=["side"])
    settings_json = json.dumps(text_settings.to_dict(), ensure_ascii=False)
    create_file_atomically(
        labelled_df.sparkSession, f"{output}/settings.json", settings_json.encode()
    )
    return exported_df
