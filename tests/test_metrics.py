"""Tests for accuracy, F1, loss, temperature scaling and confidence intervals."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from aspectflow.cluster import create_local_dataframe
from aspectflow.operators import logged, metrics
from aspectflow.plans import evaluation
from aspectflow.plans.defaults import BASELINE, CHALLENGER
from aspectflow.schema import ASPECTS, CODES, LABEL_COLUMNS
from aspectflow.training.temperature import fit_temperatures
from tests.support import records, rows, read_records, table

LABELS = [-1, -1, -1, 0, 0, 1, 1, 2]
ANSWERS = [-1, -1, 1, 0, -1, 1, 1, 1]


def make_pairs(spark, head):
    """Build output-label pairs for one negative review, using ``head`` as every aspect's class probabilities."""
    outputs_df = table(
        spark,
        "model_outputs",
        [{"review_id": 1, "model_name": "m", "probs": [head] * 8}],
    )
    labelled_df = table(
        spark, "test_reviews", [{"review_id": 1, **dict.fromkeys(LABEL_COLUMNS, 0)}]
    )
    return logged.join_outputs_with_labels(outputs_df, labelled_df)


def labelled_outputs(data_dir):
    """Map (model name, review ID) to (probabilities, labels) for each valid output with a matching test review."""
    labels = {
        row["review_id"]: [row[name] for name in LABEL_COLUMNS]
        for row in read_records(data_dir, "test_reviews")
    }
    return {
        (row["model_name"], row["review_id"]): (
            np.array(row["probs"]),
            labels[row["review_id"]],
        )
        for row in read_records(data_dir, "model_outputs")
        if row["review_id"] in labels
        and [len(head or []) for head in row["probs"] or []] == [4] * 8
        and all(
            value is not None and 0 <= value <= 1
            for head in row["probs"]
            for value in head
        )
    }


def test_weighted_f1_matches_manual_calculation_and_mllib(spark):
    schema = "aspect string, label int, pred int"
    pairs = create_local_dataframe(
        spark, [("price", *pair) for pair in zip(LABELS, ANSWERS)], schema
    )
    mllib_f1 = MulticlassClassificationEvaluator().evaluate(
        pairs.selectExpr("label", "double(pred) AS prediction")
    )
    assert rows(metrics.compute_aspect_metrics(pairs)) == [
        ("price", 8, 5, 5 / 8, pytest.approx(7 / 12))
    ]
    assert mllib_f1 == pytest.approx(7 / 12)


@pytest.mark.parametrize(
    ("head", "loss"), [([0.25] * 4, math.log(4)), ([1, 0, 0, 0], -math.log(1e-7))]
)
def test_total_loss_is_finite_sum_of_aspect_losses(spark, head, loss):
    total_df = metrics.validation_loss(make_pairs(spark, head)).filter(
        "aspect = 'total'"
    )
    assert rows(total_df) == [("total", 8, pytest.approx(8 * loss))]


def test_fitted_temperatures_match_grid_search(spark, data_dir):
    odds_by_group = defaultdict(list)
    for (model_name, _), (heads, labels) in labelled_outputs(data_dir).items():
        for aspect, head, label in zip(ASPECTS, np.maximum(heads, 1e-7), labels):
            if label in CODES:
                odds_by_group[model_name, aspect].append(head / head[label + 1])
    grid = np.geomspace(0.1, 10, 20_001)
    fitted_rows = rows(evaluation.fit_confidence_temperature(spark, data_dir))
    assert len(fitted_rows) == len(odds_by_group)
    for (
        model_name,
        aspect,
        pair_count,
        temperature,
        loss_before,
        loss_after,
    ) in fitted_rows:
        odds = np.array(odds_by_group[model_name, aspect])
        losses = np.log((odds ** (1 / grid[:, None, None])).sum(axis=2)).mean(axis=1)
        assert pair_count == len(odds)
        assert temperature == pytest.approx(grid[losses.argmin()], rel=5e-4)
        assert (loss_before, loss_after) == pytest.approx(
            (losses[len(grid) // 2], losses.min())
        )


@pytest.mark.parametrize(
    ("head", "temperature"),
    [([0.25] * 4, 1), ([0, 1, 0, 0], 0.1), ([0.7, 0.1, 0.1, 0.1], 10)],
    ids=str,
)
def test_fitted_temperature_for_uniform_perfect_and_incorrect_predictions(
    spark, head, temperature
):
    fitted_rows = records(fit_temperatures(make_pairs(spark, head)))
    assert [row["temperature"] for row in fitted_rows] == pytest.approx(
        [temperature] * 8
    )


def test_bootstrap_interval_is_deterministic_and_close_to_normal_approximation(
    spark, data_dir
):
    num_correct = {
        key: np.sum(heads.argmax(axis=1) - 1 == labels)
        for key, (heads, labels) in labelled_outputs(data_dir).items()
        if set(labels) <= set(CODES)
    }
    paired_ids = {
        review
        for _, review in num_correct
        if {(BASELINE, review), (CHALLENGER, review)} <= num_correct.keys()
    }
    gains = np.array(
        [
            (num_correct[CHALLENGER, review] - num_correct[BASELINE, review]) / 8
            for review in paired_ids
        ]
    )
    std_error = gains.std(ddof=1) / math.sqrt(len(gains))

    result = rows(evaluation.bootstrap_accuracy_gain(spark, data_dir))
    ((review_count, gain, *bounds),) = result
    assert (review_count, gain) == (len(gains), pytest.approx(gains.mean()))
    assert bounds == pytest.approx(
        [gain - 1.96 * std_error, gain + 1.96 * std_error], abs=std_error / 2
    )
    assert rows(evaluation.bootstrap_accuracy_gain(spark, data_dir)) == result


@pytest.mark.parametrize(
    "query", [evaluation.bootstrap_accuracy_gain, evaluation.fit_confidence_temperature]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
