"""Tests for model scoring, saving and loading. Network outputs are checked against unbatched inference."""

import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from onnxruntime.capi.onnxruntime_pybind11_state import InvalidArgument
from pyspark.errors import PythonException

from aspectflow.cluster import BROADCAST_LIMIT_CONF_KEY
from aspectflow.functions.lexicon import Lexicon
from aspectflow.models.artifacts import ArtifactTables
from aspectflow.models.classifiers import (
    ModelLoadError,
    ModelTooLargeError,
    WeightTable,
)
from aspectflow.models.features import TextSettings
from aspectflow.models.folders import load_model, network_bytes, save_model
from aspectflow.models.scoring import (
    predict_aspect_probabilities,
    predict_with_models,
    score_reviews,
)
from aspectflow.models.store import ModelStore
from aspectflow.operators.corpus import vocabulary_coverage
from aspectflow.operators.evaluation import evaluate_model
from aspectflow.plans import evaluation, scoring
from aspectflow.plans.defaults import NETWORK, REPORT_TIME, SERVED_MODEL, STALE_NETWORK
from aspectflow.schema import ASPECTS, MissingColumnsError
from aspectflow.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import (
    GOOD_MODEL,
    NOISY_MODEL,
    VOCAB,
    WEIGHTLESS_MODEL,
    make_cue_network,
)
from tests.support import (
    assert_same_rows,
    get_predicted_codes,
    records,
    rows,
    session_settings,
    read_records,
    table,
)


@pytest.fixture
def reviews(spark, odd_dir):
    return read_table(spark, odd_dir, "test_reviews")


def probabilities(reviews, model):
    return np.array(
        [row[2] for row in sorted(rows(predict_aspect_probabilities(reviews, model)))]
    )


def test_batched_probabilities_match_unbatched_inference(spark, data_dir):
    network = brute_force.Network(data_dir, NETWORK)
    predictions = {
        row[:2]: row[2:] for row in rows(scoring.network_probabilities(spark, data_dir))
    }
    for review in read_records(data_dir, "test_reviews"):
        for aspect, expected in zip(ASPECTS, network.probabilities(review["review"])):
            actual = predictions.pop((review["review_id"], aspect))
            assert actual == pytest.approx([*expected, expected.argmax() - 1], abs=1e-5)
    assert not predictions


def test_network_is_evaluated_on_valid_labels(spark, data_dir):
    network = brute_force.Network(data_dir, NETWORK)
    test_records = read_records(data_dir, "test_reviews")
    expected = brute_force.metrics(
        test_records, [network.codes(row["review"]) for row in test_records]
    )
    assert_same_rows(evaluation.evaluate_model(spark, data_dir), [tuple(expected)])


def test_evaluation_returns_nulls_without_labels_and_no_rows_without_model(
    spark, empty_dir
):
    assert rows(evaluation.evaluate_model(spark, empty_dir)) == [(None,) * 18]
    assert rows(evaluation.evaluate_model(spark, empty_dir, WEIGHTLESS_MODEL)) == []


def test_evaluation_requires_all_label_columns(reviews, store):
    with pytest.raises(MissingColumnsError, match="label_size"):
        evaluate_model(reviews.drop("label_size"), store.load(GOOD_MODEL))


def test_fallback_applies_only_to_reviews_that_fail_inference(spark, data_dir):
    network = brute_force.Network(data_dir, STALE_NETWORK)
    texts_by_id = {
        row["review_id"]: row["review"]
        for row in read_records(data_dir, "test_reviews")
    }
    scored_rows = records(scoring.score_with_fallback(spark, data_dir))
    for row in scored_rows:
        try:
            expected = network.codes(texts_by_id[row["review_id"]]), False
        except InvalidArgument:
            expected = [-1] * 8, True
        assert (get_predicted_codes(row), row["failed"]) == expected
        assert bool(row["error_message"]) == row["failed"]
    assert (
        0
        < sum(row["failed"] for row in scored_rows)
        < len(scored_rows)
        == len(texts_by_id)
    )


def test_inference_error_fails_job_by_default(reviews, store):
    with pytest.raises(PythonException, match="out of data bounds"):
        score_reviews(reviews, store.load(STALE_NETWORK)).collect()


@pytest.mark.parametrize(
    ("network", "reason"),
    [
        (b"made-up bytes", "cannot be opened"),
        (make_cue_network(5), "takes 5 ids"),
        (None, "no model"),
    ],
)
def test_invalid_model_fails_to_load(spark, network, reason):
    artifact = {
        "model_path": "broken",
        "max_length": 4,
        "vocab": VOCAB,
        "network_file": network,
    }
    artifact_tables = ArtifactTables(
        table(spark, "model_artifacts", [artifact]), table(spark, "model_weights", [])
    )
    model_store = ModelStore(spark, artifact_tables)
    with pytest.raises(ModelLoadError, match=reason):
        model_store.load("broken")
    assert model_store.find("broken") is None


def test_find_all_ignores_invalid_paths(store):
    # These are dummy paths for the test.
    assert (
        store.find_all(
            [
                "",
                "C:\\models\\old",
                "unknown://models/old",
                "s3a://none/old",
                "http://a.invalid/b",
            ]
        )
        == {}
    )


@pytest.mark.parametrize("model_path", [NOISY_MODEL, NETWORK])
def test_save_and_load_preserve_predictions_and_text_settings(
    spark, reviews, store, tmp_path, model_path
):
    model = store.load(model_path)
    model = replace(
        model,
        text=TextSettings(
            model.text.max_length, lexicon=Lexicon("ahnuvix", {"a": "vui"}, ["xu"])
        ),
    )
    save_model(spark, model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert loaded_model.text == model.text
    assert np.array_equal(
        probabilities(reviews, loaded_model), probabilities(reviews, model)
    )


def test_store_resolves_saved_and_imported_models_consistently(
    spark, odd_dir, store, tmp_path
):
    saved_path = str(tmp_path)
    save_model(spark, store.load(NOISY_MODEL), saved_path)
    assert store.present([saved_path, WEIGHTLESS_MODEL, NETWORK, "models/gone"]) == [
        saved_path,
        NETWORK,
    ]
    results = read_table(spark, odd_dir, "scored_reviews")
    encoders = store.encoder(saved_path), store.encoder(NOISY_MODEL)
    assert_same_rows(
        *(
            vocabulary_coverage(results, encoder.text, encoder.vocabulary)
            for encoder in encoders
        )
    )


def test_model_over_broadcast_limit_returns_same_probabilities(
    spark, reviews, store, tmp_path, request
):
    in_memory_model = store.load(NOISY_MODEL)
    save_model(spark, in_memory_model, str(tmp_path))
    request.getfixturevalue("nothing_fits")
    for model in (store.load(NOISY_MODEL), store.load(str(tmp_path))):
        assert isinstance(model, WeightTable)
        assert probabilities(reviews, model) == pytest.approx(
            probabilities(reviews, in_memory_model)
        )


def test_networks_are_grouped_within_broadcast_limit_and_rejected_above_it(
    spark, store, tmp_path
):
    saved_path = str(tmp_path)
    save_model(spark, store.load(NETWORK), saved_path)
    sizes = [
        store.imported.network_bytes([NETWORK])[NETWORK],
        network_bytes(spark, saved_path),
    ]
    with session_settings(spark, {BROADCAST_LIMIT_CONF_KEY: str(max(sizes))}):
        assert [
            list(group)
            for group in store.find_in_groups([NETWORK, saved_path, "models/gone"])
        ] == [[saved_path], [NETWORK]]
    with session_settings(spark, {BROADCAST_LIMIT_CONF_KEY: str(min(sizes) - 1)}):
        for path in (NETWORK, saved_path):
            with pytest.raises(ModelTooLargeError):
                store.find(path)


def test_multi_model_predictions_match_single_model_scoring(spark, reviews, store):
    linear_model = store.load(GOOD_MODEL)
    models = {
        "linear": linear_model,
        "network": store.load(NETWORK),
        "same length as the network": store.load(SERVED_MODEL),
        "joined": store.load(NOISY_MODEL).to_table(spark),
        "other lexicon": replace(
            linear_model, text=TextSettings(lexicon=Lexicon("ahnuvix"))
        ),
    }
    predictions = dict(
        predict_with_models(reviews, models).select("review_id", "codes").collect()
    )
    for name, model in models.items():
        expected = {
            row["review_id"]: get_predicted_codes(row)
            for row in records(score_reviews(reviews, model))
        }
        assert {
            review_id: codes[name] for review_id, codes in predictions.items()
        } == expected


def test_preview_counts_predicted_sentiments_for_last_30_days(spark, data_dir):
    network = brute_force.Network(data_dir, NETWORK)
    start = REPORT_TIME - timedelta(days=30)
    recent_rows = [
        row
        for row in read_records(data_dir, "scored_reviews")
        if row["processed_at"] and row["processed_at"] >= start
    ]
    counts = Counter(
        prediction
        for row in recent_rows
        for prediction in zip(ASPECTS, network.codes(row["review"]))
    )
    expected = [
        (aspect, counts[aspect, 1], counts[aspect, 0], counts[aspect, 2])
        for aspect in ASPECTS
    ]
    assert_same_rows(scoring.preview_aspect_comparison(spark, data_dir), expected)


def test_ten_percent_sample_approximates_sentiment_distribution(spark, medium_dir):
    network = brute_force.Network(medium_dir, NETWORK)
    results = read_records(medium_dir, "scored_reviews")
    counts = Counter(
        prediction
        for row in results
        for prediction in zip(ASPECTS, network.codes(row["review"]))
    )
    estimates = rows(scoring.sampled_network_preview(spark, medium_dir))
    assert len(estimates) == 32
    for aspect, code, total, sample_size, share in estimates:
        assert total == len(results)
        assert sample_size == pytest.approx(total / 10, abs=2 * math.sqrt(total))
        assert share == pytest.approx(
            counts[aspect, code] / total, abs=2.5 / math.sqrt(sample_size)
        )


@pytest.mark.parametrize(
    "query",
    [
        scoring.sampled_network_preview,
        scoring.network_probabilities,
        scoring.score_with_fallback,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
