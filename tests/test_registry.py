"""Tests for model version registration, deployment gating and promotion."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.jobs import deployment
from aspectflow.jobs.training import Recipe
from aspectflow.operators import registry as versions
from aspectflow.plans import evaluation
from aspectflow.plans import registry as plans
from aspectflow.plans.defaults import CHALLENGER, REPORT_TIME
from aspectflow.schema import METRIC_COLUMNS
from aspectflow.sources.database import Database
from aspectflow.sources.registry import DatabaseRegistry, FolderRegistry, RegistryError
from aspectflow.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import (
    GOOD_MODEL,
    NEWEST_VERSION,
    NOISY_MODEL,
    PRODUCTION_VERSION,
    WEIGHTLESS_MODEL,
)
from tests.support import assert_same_rows, records, rows, read_records

NEW_VERSION = "v_20240131_000000"


@pytest.fixture
def original(spark, odd_dir):
    return read_table(spark, odd_dir, "model_versions")


@pytest.fixture
def in_folder(spark, tmp_path, original):
    return FolderRegistry(spark, f"{tmp_path}/registry").create(original)


@pytest.fixture
def in_database(spark, tmp_path, original):
    return DatabaseRegistry(Database.embedded(spark, f"{tmp_path}/database")).create(
        original
    )


@pytest.fixture(params=["in_folder", "in_database"])
def registry(request):
    return request.getfixturevalue(request.param)


def get_production_versions(registry):
    return sorted(
        version
        for (version,) in rows(
            registry.read().filter("is_production").select("version")
        )
    )


def test_version_name_uses_utc_timestamp():
    assert (
        versions.format_version_name(
            datetime(2024, 1, 31, 7, tzinfo=timezone(timedelta(hours=7)))
        )
        == NEW_VERSION
    )


def test_register_adds_non_production_version_and_rejects_duplicates(
    spark, registry, original
):
    metrics_df = spark.range(1).select(
        *(F.lit(0.5).alias(name) for name in METRIC_COLUMNS)
    )
    entry = versions.build_registry_entry(metrics_df, "models/new", REPORT_TIME)
    registry.register(entry)
    with pytest.raises(RegistryError, match="already registered"):
        registry.register(entry)
    assert_same_rows(registry.read(), original.union(entry))
    assert NEW_VERSION not in get_production_versions(registry)


def test_promotion_sets_single_production_version_and_preserves_other_columns(
    registry, original
):
    registry.promote_path(GOOD_MODEL)
    assert_same_rows(
        registry.read(),
        original.withColumn("is_production", F.col("version") == NEWEST_VERSION),
    )


def test_rejected_requests_leave_registry_unchanged(registry, original):
    for model_path, reason in (
        ("models/unknown", "no registered row"),
        (NOISY_MODEL, "several versions"),
    ):
        with pytest.raises(RegistryError, match=reason):
            registry.promote_path(model_path)
    with pytest.raises(RegistryError, match="exists already"):
        registry.create()
    assert_same_rows(registry.read(), original)


def test_deployment_gate_chooses_expected_action(spark):
    # (accuracy gain, F1 gain, champion exists, candidate loads, auto-deploy enabled) -> expected action
    cases = {
        (0.01, 0.01, True, True, True): "deploy",
        (0.01, 0.01, True, True, False): "recommend",
        (0.1, 0.0, True, True, True): "keep",
        (-0.01, 0.2, True, True, True): "keep",
        (None, None, True, False, True): "keep",
        (None, None, True, True, True): "keep",
        (None, None, False, True, True): "deploy",
        (None, None, False, True, False): "evaluate_only",
        (None, None, False, False, True): "error",
    }
    schema = "accuracy_gain double, f1_gain double, champion boolean, loads boolean, auto boolean"
    action = versions.choose_deployment_action(
        F.col("champion"), F.col("loads"), F.col("auto")
    )
    actions_df = (
        create_local_dataframe(spark, list(cases), schema)
        .withColumn("is_better", versions.is_better())
        .select(action)
    )
    assert [action for (action,) in rows(actions_df)] == list(cases.values())


def test_better_candidate_is_deployed_once_and_only_with_auto_deploy(
    spark, odd_dir, registry, original, store
):
    def run_deployment(**kwargs):
        labelled_df = read_table(spark, odd_dir, "test_reviews")
        return (
            deployment.evaluate_and_deploy(labelled_df, registry, store, **kwargs)
            .first()
            .action
        )

    assert run_deployment() == "recommend"
    assert run_deployment(candidate=WEIGHTLESS_MODEL, auto_deploy=True) == "keep"
    assert_same_rows(registry.read(), original)
    assert [
        run_deployment(candidate=NEWEST_VERSION, auto_deploy=True),
        run_deployment(auto_deploy=True),
    ] == ["deploy", "keep"]
    assert get_production_versions(registry) == [NEWEST_VERSION]
    with pytest.raises(RegistryError, match="not registered"):
        run_deployment(candidate="v_unknown")


def test_deployment_raises_if_registry_is_missing(spark, odd_dir, store, tmp_path):
    labelled_df = read_table(spark, odd_dir, "test_reviews")
    with pytest.raises(FileNotFoundError):
        deployment.evaluate_and_deploy(
            labelled_df, FolderRegistry(spark, str(tmp_path)), store, auto_deploy=True
        )


def test_logged_model_is_registered_with_metrics_and_notes(spark, odd_dir, original):
    registry_df = plans.register_model_version(spark, odd_dir)
    assert_same_rows(registry_df.filter(F.col("version") != NEW_VERSION), original)
    (entry,) = records(registry_df.filter(F.col("version") == NEW_VERSION))
    assert (entry["model_path"], entry["created_at"]) == (
        f"models/candidates/model_{NEW_VERSION}",
        REPORT_TIME,
    )
    notes = json.loads(entry["notes"].removeprefix("Training metrics: "))
    assert notes == {name: entry[name] for name in METRIC_COLUMNS}
    for row in records(
        evaluation.aspect_metrics(spark, odd_dir).filter(
            F.col("model_name") == CHALLENGER
        )
    ):
        for metric in ("accuracy", "f1_score"):
            name = (
                f"avg_{metric}"
                if row["aspect"] == "average"
                else f"{metric}_{row['aspect']}"
            )
            assert entry[name] == pytest.approx(row[metric])


def test_rejected_promotions_are_recorded_in_request_log(spark, odd_dir, tmp_path):
    registry_df = plans.promote_model(
        spark, odd_dir, str(tmp_path), [WEIGHTLESS_MODEL, "models/unknown"]
    )
    assert rows(registry_df.filter("is_production").select("model_path")) == [
        (WEIGHTLESS_MODEL,)
    ]
    accepted, rejected = records(
        spark.read.parquet(f"{tmp_path}/requests").orderBy("request")
    )
    assert accepted["error"] is None and "no registered row" in rejected["error"]


def test_retraining_beats_baseline_and_serves_better_model(spark, medium_dir):
    (run,) = records(plans.retrain_and_promote(spark, medium_dir))
    all_records = brute_force.csv_records(read_records(medium_dir, "review_files"))
    test_records = [record for record in all_records if record["dataset"] == "test"]
    assert (run["train_records"], run["test_records"]) == (
        len(all_records) - len(test_records),
        len(test_records),
    )
    assert (
        run["candidate_accuracy"]
        > brute_force.not_mentioned_baseline_accuracy(test_records) + 0.05
    )
    is_better = (
        run["candidate_accuracy"] > run["production_accuracy"]
        and run["candidate_f1"] > run["production_f1"]
    )
    expected = (
        ("deploy", NEW_VERSION) if is_better else ("keep", run["production_version"])
    )
    assert (run["action"], run["serving_version"]) == expected


def test_retry_completes_retraining_interrupted_after_registration(
    spark, odd_dir, in_folder, store, tmp_path, monkeypatch
):
    def retrain():
        review_files = read_table(spark, odd_dir, "review_files")
        return deployment.retrain(
            review_files,
            in_folder,
            store,
            f"{tmp_path}/models",
            REPORT_TIME,
            Recipe(epochs=3),
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deployment, "evaluate_and_deploy", raise_interrupted)
        retrain()
    assert PRODUCTION_VERSION in get_production_versions(in_folder)
    retry_result = retrain().first()
    assert (retry_result.action, retry_result.production_version) == (
        "deploy",
        PRODUCTION_VERSION,
    )
    assert retrain().first() == retry_result
    assert (
        in_folder.entry(NEW_VERSION).count(),
        get_production_versions(in_folder),
    ) == (1, [NEW_VERSION])


def test_retraining_fails_fast_on_empty_dataset(
    spark, odd_dir, in_folder, store, tmp_path
):
    review_files = read_table(spark, odd_dir, "review_files").filter(
        "dataset = 'train'"
    )
    with pytest.raises(deployment.DataNotReadyError, match="test"):
        deployment.retrain(
            review_files, in_folder, store, f"{tmp_path}/models", REPORT_TIME
        )
    assert not (tmp_path / "models").exists()
