"""Model promotion: the champion/challenger deployment gate and the end-to-end retraining pipeline."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe, materialize
from aspectflow.jobs.training import Recipe, train_and_register
from aspectflow.models.store import ModelStore
from aspectflow.operators.registry import (
    build_candidate_path,
    evaluate_candidate,
    get_latest_candidate,
    production_version,
)
from aspectflow.schema import LABEL_COLUMNS
from aspectflow.sources.annotations import (
    DATASETS,
    summarize_datasets,
    parse_labelled_records,
)
from aspectflow.sources.registry import Registry, RegistryError
from aspectflow.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)


class DataNotReadyError(RuntimeError):
    """Raised when the training or test dataset has no records."""


def evaluate_and_deploy(
    labelled_df: DataFrame,
    registry: Registry,
    store: ModelStore,
    candidate: str | None = None,
    auto_deploy: bool = False,
    decision_table: SnapshotTable | None = None,
) -> DataFrame:
    """Evaluate a candidate against the champion and promote it if the decision is ``deploy``.

    ``candidate`` is a registered version or model path and defaults to the latest. Both models are re-evaluated on
    ``labelled_df``; stored metrics are ignored. Returns the decision, or an empty DataFrame if the registry is empty.
    Once deployed, the candidate ties with itself, so a rerun is a no-op.

    If ``decision_table`` is given, the decision is persisted before it is applied. A rerun returns the stored decision
    and promotes only if the champion it was compared against is still in production.
    """
    versions_df = registry.read()
    matches_candidate = F.lit(candidate is None) | F.lit(candidate).isin(
        F.col("version"), F.col("model_path")
    )
    challenger = get_latest_candidate(versions_df.filter(matches_candidate)).first()
    champion = production_version(versions_df).first()
    if candidate is not None and challenger is None:
        raise RegistryError(f"{candidate} is not registered")
    if decision_table is None:
        decision_df = materialize(
            evaluate_candidate(labelled_df, challenger, champion, store, auto_deploy)
        )
    else:
        if not decision_table.current().number:
            decision_table.replace(
                evaluate_candidate(
                    labelled_df, challenger, champion, store, auto_deploy
                )
            )
        decision_df = decision_table.read()
    decision = decision_df.first()
    if (
        decision
        and decision.action == "deploy"
        and decision.production_version == (champion and champion.version)
    ):
        registry.promote_version(challenger.version)
    return decision_df


def apply_promotions(registry: Registry, model_paths: Sequence[str]) -> DataFrame:
    """Promote models in order. Returns one row per ``request`` with its ``error``, which is null on success."""
    results = []
    for request_number, model_path in enumerate(model_paths, 1):
        try:
            registry.promote_path(model_path)
            results.append((request_number, model_path, None))
        except RegistryError as error:
            logger.error("%s", error)
            results.append((request_number, model_path, str(error)))
    return create_local_dataframe(
        registry.spark, results, "request int, model_path string, error string"
    )


def require_records(review_files: DataFrame) -> dict[str, int]:
    """Return the record count per dataset. Raises ``DataNotReadyError`` if the training or test dataset is empty."""
    return _require_train_and_test(
        {row.dataset: row.records for row in summarize_datasets(review_files).collect()}
    )


def _require_train_and_test(record_counts: dict[str, int]) -> dict[str, int]:
    if empty_datasets := sorted(
        dataset for dataset in DATASETS if not record_counts.get(dataset)
    ):
        raise DataNotReadyError(f"no usable records in: {', '.join(empty_datasets)}")
    return record_counts


def _parse_labelled_reviews(review_files: DataFrame) -> DataFrame:
    """Parse and materialise labelled reviews, deriving a deterministic id from the file id and record number."""
    records_df = parse_labelled_records(
        review_files.filter(F.col("dataset").isin(*DATASETS))
    )
    review_id = F.xxhash64("file_id", "record_no").alias("review_id")
    return materialize(
        records_df.select("dataset", review_id, "review", *LABEL_COLUMNS)
    )


def retrain(
    review_files: DataFrame,
    registry: Registry,
    store: ModelStore,
    model_dir: str,
    trained_at: datetime,
    recipe: Recipe = Recipe(),
    auto_deploy: bool = True,
) -> DataFrame:
    """Validate the data, train and register a candidate, and promote the saved model if it beats the champion.

    Returns a one-row run summary. Idempotent for a given ``trained_at``: the model is registered and promoted at most
    once, and reruns return the same decision.
    """
    reviews_df = _parse_labelled_reviews(review_files)
    record_counts = _require_train_and_test(
        dict(reviews_df.groupBy("dataset").count().collect())
    )
    train_df, test_df = (
        reviews_df.filter(F.col("dataset") == dataset).drop("dataset")
        for dataset in DATASETS
    )
    version = train_and_register(train_df, registry, model_dir, trained_at, recipe)
    decision_table = SnapshotTable(
        registry.spark, f"{build_candidate_path(model_dir, trained_at)}/decision"
    )
    decision_df = evaluate_and_deploy(
        test_df, registry, store, version, auto_deploy, decision_table
    )
    return decision_df.select(
        F.col("candidate_version").alias("version"),
        *(
            F.lit(record_counts[dataset]).cast("bigint").alias(f"{dataset}_records")
            for dataset in ("train", "test")
        ),
        "production_version",
        "production_accuracy",
        "production_f1",
        "candidate_accuracy",
        "candidate_f1",
        "action",
        production_version(registry.read())
        .select("version")
        .scalar()
        .alias("serving_version"),
    )
