"""Model version lifecycle: registration, deployment gating and promotion. Writes go to a copy of the registry."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import materialize, new_work_dir
from aspectflow.jobs import deployment
from aspectflow.jobs.training import train_and_register
from aspectflow.models.store import ModelStore
from aspectflow.operators import logged, metrics
from aspectflow.operators import registry as versions
from aspectflow.plans.defaults import CANDIDATE_DIR, CHALLENGER, REPORT_TIME
from aspectflow.schema import METRIC_COLUMNS
from aspectflow.sources.files import append_parquet
from aspectflow.sources.registry import FolderRegistry, Registry
from aspectflow.sources.tables import read_table, read_repartitioned_table


def _copy_registry(spark: SparkSession, data_dir: str, output: str) -> Registry:
    registry = FolderRegistry(spark, f"{output}/registry")
    if not registry.exists():
        registry.create(read_table(spark, data_dir, "model_versions"))
    return registry


def resolve_registry_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest candidate and the production model, and report whether each can be loaded."""
    store = ModelStore.from_tables(spark, data_dir)
    return versions.resolve_roles(read_table(spark, data_dir, "model_versions"), store)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set size, loss and validation accuracy of each retraining run."""
    return versions.registry_history(read_table(spark, data_dir, "model_versions"))


def deployment_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered version against the deployment gate, without changing the registry."""
    return versions.deployment_decisions(
        read_repartitioned_table(spark, data_dir, "test_reviews"),
        read_table(spark, data_dir, "model_versions"),
        ModelStore.from_tables(spark, data_dir),
    )


def register_model_version(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Register the challenger with test metrics from its logged outputs, unless the version already exists."""
    registry = _copy_registry(
        spark, data_dir, output or new_work_dir(spark, "register")
    )
    outputs = read_table(spark, data_dir, "model_outputs").filter(
        F.col("model_name") == CHALLENGER
    )
    labelled_predictions = logged.join_codes_with_labels(
        outputs, read_table(spark, data_dir, "test_reviews")
    )
    test_metrics = metrics.pivot_metrics(
        metrics.compute_aspect_metrics(labelled_predictions)
    )
    if registry.entry(versions.format_version_name(as_of)).isEmpty():
        model_path = versions.build_candidate_path(CANDIDATE_DIR, as_of)
        registry.register(
            materialize(versions.build_registry_entry(test_metrics, model_path, as_of))
        )
    return registry.read()


def promote_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests: Sequence[str] = (),
) -> DataFrame:
    """Apply promotions in order and return the old and new production flags; ``<output>/requests`` lists rejections."""
    output = output or new_work_dir(spark, "promote")
    registry = _copy_registry(spark, data_dir, output)
    previous_flags = registry.read().select(
        "version", F.col("is_production").alias("was_production")
    )
    append_parquet(
        deployment.apply_promotions(registry, requests), f"{output}/requests"
    )
    flags = registry.read().join(previous_flags, "version")
    return flags.select(
        "version", "model_path", "created_at", "was_production", "is_production"
    )


def evaluate_and_deploy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Promote the latest candidate if it outperforms the production model on both accuracy and F1."""
    registry = _copy_registry(spark, data_dir, output or new_work_dir(spark, "deploy"))
    decision = deployment.evaluate_and_deploy(
        read_repartitioned_table(spark, data_dir, "test_reviews"),
        registry,
        ModelStore.from_tables(spark, data_dir),
        auto_deploy=True,
    )
    production_versions = (
        registry.read()
        .filter("is_production")
        .select(F.sort_array(F.collect_list("version")))
    )
    return decision.drop("accuracy_gain", "f1_gain").withColumns(
        {
            "action": F.expr("if(action = 'deploy', 'deploy', 'keep')"),
            "flagged_versions": production_versions.scalar(),
        }
    )


def train_and_register_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Train the eight classifiers, evaluate them on the holdout set, save them and return the new registry entry."""
    output = output or new_work_dir(spark, "train")
    registry = _copy_registry(spark, data_dir, output)
    train_reviews = read_table(spark, data_dir, "train_reviews")
    version = train_and_register(
        train_reviews, registry, f"{output}/{CANDIDATE_DIR}", as_of
    )
    entry = versions.with_run_metrics(registry.entry(version))
    return entry.select(
        "version",
        "model_path",
        *versions.RUN_METRIC_TYPES,
        *METRIC_COLUMNS,
        "is_production",
        "created_at",
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the weekly retraining from the CSV files: validate, train, register, compare and promote if better."""
    output = output or new_work_dir(spark, "retrain")
    return deployment.retrain(
        read_repartitioned_table(spark, data_dir, "review_files"),
        _copy_registry(spark, data_dir, output),
        ModelStore.from_tables(spark, data_dir),
        f"{output}/{CANDIDATE_DIR}",
        as_of,
    )
