"""Test trained models using holdout accuracy and comparisons with independent solvers."""

import json
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer

from aspectflow.jobs.training import RECIPES, Recipe, fit_and_save, train_logistic
from aspectflow.models.batches import TokenIdBatch
from aspectflow.models.features import TextSettings
from aspectflow.models.folders import load_model
from aspectflow.models.scoring import predict_aspect_probabilities
from aspectflow.operators.evaluation import evaluate_model
from aspectflow.plans import registry, text, training
from aspectflow.schema import ASPECTS, CODES, LABEL_COLUMNS, METRIC_COLUMNS
from aspectflow.sources.tables import read_table, read_repartitioned_table
from aspectflow.training.examples import filter_training_split
from aspectflow.training.shared_network import SharedNetworkLearner
from tests import brute_force
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, records, rows, read_records, table


def validation_rows(data_dir):
    return [
        row
        for row in read_records(data_dir, "train_reviews")
        if brute_force.is_validation(row)
    ]


def predict_probabilities(reviews_df, model):
    """Return predicted class probabilities keyed by review id and aspect."""
    return {
        row[:2]: row[2] for row in rows(predict_aspect_probabilities(reviews_df, model))
    }


def cross_entropy(labelled_rows, probability_fn):
    """Sum the mean cross-entropy of each aspect, using `probability_fn(row, aspect, label)` for label probabilities."""
    total = 0
    for aspect, column in zip(ASPECTS, LABEL_COLUMNS):
        probs = [
            probability_fn(row, aspect, row[column])
            for row in labelled_rows
            if row[column] in CODES
        ]
        total -= np.log(np.maximum(probs, 1e-7)).mean()
    return total


@pytest.mark.parametrize(
    "query", [registry.train_and_register_model, training.train_shared_network]
)
def test_trained_model_beats_not_mentioned_baseline_and_reproduces_metrics_after_loading(
    spark, medium_dir, query
):
    (summary,) = records(query(spark, medium_dir))
    holdout_rows = validation_rows(medium_dir)
    assert summary["validation_samples"] == len(holdout_rows)
    assert summary["training_samples"] == len(
        read_records(medium_dir, "train_reviews")
    ) - len(holdout_rows)
    assert (
        summary["avg_accuracy"]
        > brute_force.not_mentioned_baseline_accuracy(holdout_rows) + 0.15
    )

    model = load_model(spark, summary["model_path"])
    reviews_df = table(spark, "train_reviews", holdout_rows)
    assert rows(evaluate_model(reviews_df, model))[0] == pytest.approx(
        [summary[name] for name in METRIC_COLUMNS]
    )
    probs = predict_probabilities(reviews_df, model)
    loss = cross_entropy(
        holdout_rows,
        lambda row, aspect, label: probs[row["review_id"], aspect][label + 1],
    )
    assert summary["final_loss"] == pytest.approx(loss)


def test_loss_decreases_each_epoch_and_beats_class_prior_baseline(spark, medium_dir):
    history = sorted(
        records(training.train_by_epochs(spark, medium_dir)),
        key=lambda row: row["epoch"],
    )
    assert [row["epoch"] for row in history] == [1, 2, 3, 4, 5]
    assert np.all(np.diff([row["training_loss"] for row in history]) < 0)

    train_rows = [
        row
        for row in read_records(medium_dir, "train_reviews")
        if not brute_force.is_validation(row)
    ]
    counts = {
        a: Counter(
            row[f"label_{a}"] for row in train_rows if row[f"label_{a}"] in CODES
        )
        for a in ASPECTS
    }
    baseline_loss = cross_entropy(
        validation_rows(medium_dir),
        lambda _, a, label: counts[a][label] / counts[a].total(),
    )
    assert history[-1]["validation_loss"] < baseline_loss


@pytest.mark.parametrize(
    ("folder", "lead"), [("odd_dir", 0.05), ("small_dir", 0.05), ("medium_dir", 0.18)]
)
def test_bigram_classifiers_beat_not_mentioned_baseline_on_test_set(
    spark, request, folder, lead
):
    data_dir = request.getfixturevalue(folder)
    labelled_rows = read_records(data_dir, "test_reviews")
    predictions = rows(training.predict_with_word_pairs(spark, data_dir))
    assert len(predictions) == 8 * len(labelled_rows)
    assert all(
        sum(probs) == pytest.approx(1) and pred == np.argmax(probs) - 1
        for *_, probs, pred in predictions
    )
    preds_by_key = {row[:2]: row[3] for row in predictions}
    codes = [
        [preds_by_key[row["review_id"], aspect] for aspect in ASPECTS]
        for row in labelled_rows
    ]
    assert (
        brute_force.mean_accuracy(labelled_rows, codes)
        >= brute_force.not_mentioned_baseline_accuracy(labelled_rows) + lead
    )


@pytest.mark.parametrize("recipe", ["word_pairs", "network"])
def test_model_learns_negation(spark, tmp_path, recipe):
    examples = [("áo rẻ", 1), ("áo ko rẻ", 0), ("áo đắt", 0), ("áo ko đắt", 1)] * 100
    labelled_rows = [
        {"review_id": n, "review": review, "label_price": code}
        for n, (review, code) in enumerate(examples)
    ]
    reviews_df = table(spark, "train_reviews", labelled_rows)
    fit_and_save(reviews_df, str(tmp_path), RECIPES[recipe])
    assert (
        evaluate_model(reviews_df, load_model(spark, str(tmp_path)))
        .first()
        .accuracy_price
        == 1
    )


def test_model_is_independent_of_validation_rows_and_row_order(spark, tmp_path):
    original = TABLES["train_reviews"]
    changes = {"review": "khác", "label_size": 2}
    altered = [
        row | changes if brute_force.is_validation(row) else row for row in original
    ]
    for name, labelled_rows in (("original", original), ("altered", altered[::-1])):
        fit_and_save(
            table(spark, "train_reviews", labelled_rows),
            f"{tmp_path}/{name}",
            Recipe(epochs=2),
        )
    original_model, altered_model = (
        load_model(spark, f"{tmp_path}/{name}") for name in ("original", "altered")
    )
    assert original_model.vocab == altered_model.vocab
    assert np.array_equal(original_model.weights, altered_model.weights)


def test_model_is_independent_of_default_parallelism(
    spark, medium_dir, tmp_path, monkeypatch
):
    def fit_weights(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        fit_and_save(
            read_repartitioned_table(spark, medium_dir, "train_reviews"),
            f"{tmp_path}/{cores}",
            Recipe(epochs=2),
        )
        return load_model(spark, f"{tmp_path}/{cores}").weights

    assert np.array_equal(fit_weights(2), fit_weights(32))


def test_logistic_heads_converge_to_mllib_objective(spark, odd_dir):
    report = {
        row["aspect"]: row
        for row in records(training.fit_logistic_heads(spark, odd_dir))
    }
    assert report.keys() == set(ASPECTS)

    settings = TextSettings()
    labelled_df = filter_training_split(
        read_table(spark, odd_dir, "train_reviews")
    ).filter("label_price BETWEEN -1 AND 2")
    features_df = settings.with_features(settings.with_tokens(labelled_df), "kept")
    features_df = features_df.selectExpr("kept", "label_price + 1 AS label")
    vectors_df = (
        CountVectorizer(inputCol="kept", outputCol="features", binary=True)
        .fit(features_df)
        .transform(features_df)
    )
    solver = LogisticRegression(
        family="multinomial",
        regParam=2 * 0.0005,
        standardization=False,
        maxIter=300,
        tol=1e-7,
    )
    assert report["price"]["training_reviews"] == labelled_df.count()
    assert report["price"]["objective"] == pytest.approx(
        solver.fit(vectors_df).summary.objectiveHistory[-1], rel=1e-3
    )


def test_logistic_heads_give_unseen_classes_zero_probability_and_skip_unlabelled_aspects(
    spark, tmp_path
):
    labelled_rows = [
        {
            "review_id": n,
            "review": ["đắt", "rẻ"][n % 2],
            "label_price": n % 2,
            "label_size": 2,
        }
        for n in range(30)
    ]
    reviews_df = table(spark, "train_reviews", labelled_rows)
    report_df = train_logistic(reviews_df, str(tmp_path))
    assert sorted(rows(report_df.select("aspect", "validation_accuracy"))) == [
        ("price", 1),
        ("size", 1),
    ]
    probs = predict_probabilities(reviews_df, load_model(spark, str(tmp_path)))
    assert probs[0, "price"] == [
        0,
        pytest.approx(1, abs=0.02),
        pytest.approx(0, abs=0.02),
        0,
    ]
    assert (probs[0, "size"], probs[0, "others"]) == ([0, 0, 0, 1], [1, 0, 0, 0])


def test_network_gradients_match_finite_differences_of_exported_model():
    learner = SharedNetworkLearner(
        embedding_size=3, filters=5, hidden_size=4, dropout=0
    )
    examples = SimpleNamespace(
        text=TextSettings(max_length=6), vocab=pa.nulls(8), class_counts=np.ones(32)
    )
    rng = np.random.default_rng(1)
    parameters = {
        name: 3 * values
        for name, values in learner.initial_parameters(examples, rng).items()
    }
    batch = TokenIdBatch.from_arrow(
        pa.array([[2, 3, 1, 7], [], [5], [4, 4, 6, 2, 3, 5]])
    )
    targets = np.eye(4)[rng.integers(4, size=(4, 8))] * (rng.random((4, 8, 1)) < 0.8)

    def compute_loss(name, delta):
        model = learner.to_model(
            {**parameters, name: parameters[name] + delta}, examples
        )
        return -(targets * np.log(model.scores(batch))).sum()

    for name, indices, gradient in learner.gradients(parameters, batch, targets, rng):
        step = np.zeros_like(parameters[name])
        step[indices] = 1e-3 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(
            (gradient * step[indices]).sum(), rel=0.02, abs=2e-5
        ), name


@pytest.mark.parametrize("recipe", ["linear", "network"])
def test_model_trained_on_empty_dataset_predicts_not_mentioned(spark, tmp_path, recipe):
    fit_and_save(
        table(spark, "train_reviews", []),
        str(tmp_path),
        replace(RECIPES[recipe], epochs=1),
    )
    review_df = table(spark, "test_reviews", [{"review_id": 1, "review": "đẹp"}])
    assert {
        row[3]
        for row in rows(
            predict_aspect_probabilities(review_df, load_model(spark, str(tmp_path)))
        )
    } == {-1}


def test_exported_training_set_includes_splits_vocabulary_and_settings(
    spark, odd_dir, tmp_path
):
    text.prepare_training_set(spark, odd_dir, str(tmp_path))
    assert {split_dir.name for split_dir in (tmp_path / "examples").glob("side=*")} == {
        "side=train",
        "side=validation",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/vocabulary"),
        text.fit_vocabulary(spark, odd_dir),
    )
    assert (
        TextSettings.from_dict(json.loads((tmp_path / "settings.json").read_bytes()))
        == TextSettings()
    )
