"""Small test cases with hand-calculated results, covering values at and adjacent to each boundary."""

from datetime import date, datetime, timedelta
from hashlib import md5
from itertools import count
from math import log

import pytest

from aspectflow.plans.catalog import discover_queries
from aspectflow.plans.defaults import REPORT_TIME
from tests import brute_force
from tests.support import assert_same_rows, write_tables

NOON = datetime(2024, 1, 22, 12)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def results(*groups):
    """Build scored review rows from (row count, timestamp, column overrides) tuples."""
    ids = count()
    return [
        {"id": next(ids), "review": "", "processed_at": ts, **overrides}
        for n, ts, overrides in groups
        for _ in range(n)
    ]


def price(code):
    return {"pred_price": code}


def output(review_id, probabilities, model_name="baseline"):
    return {
        "review_id": review_id,
        "model_name": model_name,
        "probs": [probabilities] * 8,
    }


def labels(*codes):
    return [
        {"review_id": review_id, "label_price": code}
        for review_id, code in enumerate(codes)
    ]


def test_spike_requires_five_complaints_and_triple_the_trailing_168_hour_rate(run):
    rows = results(
        (50, NOON - 168 * HOUR - TICK, {"pred_price": 0}),
        (5, NOON - 168 * HOUR, {"pred_price": 0, "pred_size": 0}),
        (1, NOON - TICK, {"pred_size": 0}),
        (24, NOON - TICK, {}),
        (4, NOON, {"pred_price": 0, "pred_size": 0, "pred_others": 0}),
        (1, NOON + HOUR - TICK, {"pred_price": 0, "pred_size": 0}),
        (5, NOON, {"pred_quality": 0}),
    )
    spikes_df = run("complaint_spikes", scored_reviews=rows).filter("reviews = 10")
    assert_same_rows(
        spikes_df,
        [(NOON, "price", 10, 5, 30, 5, 3.0), (NOON, "quality", 10, 5, 30, 0, None)],
    )


def test_phrase_requires_two_complaints_and_counts_once_per_review(run):
    examples = [
        ("Giá đắt, giá đắt", 0),
        ("giá QUÁ đắt", 0),
        ("giá đắt", 1),
        ("áo xấu", 0),
    ]
    rows = results(
        *((1, None, {"review": text, **price(code)}) for text, code in examples)
    )
    assert_same_rows(
        run("complaint_phrases", scored_reviews=rows),
        [("price", 1, "giá đắt", 3, 2, 2 / 23)],
    )


@pytest.mark.parametrize("silent", [395, 396])
def test_frequent_opinion_sets_require_min_support_of_one_in_200(run, silent):
    rows = results(
        (2, None, {"pred_price": 0, "pred_size": 2}),
        (2, None, price(0)),
        (1, None, price(1)),
    )
    rows += results((silent, None, price(99)))
    total = silent + 5
    expected = [("price=Negative", 1, 4, 4 / total, 1.0)]
    if total == 400:
        expected += [
            ("size=Neutral", 1, 2, 0.005, 1.0),
            ("price=Negative,size=Neutral", 2, 2, 0.005, 100.0),
        ]
    assert_same_rows(run("frequent_opinion_sets", scored_reviews=rows), expected)


def test_drift_is_population_stability_index_of_smoothed_proportions(run):
    rows = results(
        (1, NOON, {"pred_price": 0, "pred_size": 0}),
        (1, NOON, price(0)),
        (9, NOON, price(3)),
    )
    drift_df = run(
        "prediction_drift", scored_reviews=rows, train_reviews=labels(-1, 0, 1, 2, 5)
    )
    day = NOON.date()
    assert_same_rows(
        drift_df,
        [(day, "price", 2, log(3) / 4, True), (day, "size", 1, 0.15 * log(2), False)],
    )


def test_rolling_window_includes_start_and_excludes_end(run):
    start = REPORT_TIME - 24 * HOUR
    rows = results(
        (9, start - TICK, price(0)),
        (3, start, price(1)),
        (1, start, price(2)),
        (9, start, price(-1)),
    )
    rows += results((1, REPORT_TIME - TICK, price(0)), (9, REPORT_TIME, price(0)))
    sentiment_df = run("rolling_net_sentiment", scored_reviews=rows)
    last_window_df = sentiment_df.filter(
        f"aspect = 'price' AND hour_end = TIMESTAMP_NTZ '{REPORT_TIME}'"
    )
    assert sentiment_df.count() == 5_760
    assert_same_rows(last_window_df, [(REPORT_TIME, "price", 5, 3, 1, 0.4)])


def test_week_starts_on_monday_and_is_compared_only_with_previous_week(run):
    monday = datetime(2024, 1, 22)
    rows = results(
        (1, monday - timedelta(days=21), price(0)), (1, monday - TICK, price(0))
    )
    rows += results(
        (1, monday, {"pred_price": 0, "pred_size": 0, "pred_others": 0}),
        (3, monday, price(2)),
    )
    assert_same_rows(
        run("week_over_week_complaints", scored_reviews=rows).filter(
            "aspect = 'price'"
        ),
        [
            (date(2024, 1, 1), "price", 1, 1, 1.0, None, None, 1),
            (date(2024, 1, 15), "price", 1, 1, 1.0, None, None, 1),
            (date(2024, 1, 22), "price", 4, 1, 0.25, 1.0, -0.75, 3),
        ],
    )


def test_rollup_counts_each_review_once_across_aspects(run):
    rows = results(
        (1, NOON - TICK, {"pred_price": 1, "pred_size": 1}),
        (2, NOON, price(0)),
        (1, NOON, price(5)),
    )
    assert_same_rows(
        run(
            "sentiment_rollup", scored_reviews=rows + results((1, None, price(0)))
        ).filter("aspect = 'all'"),
        [
            ("hour", "2024-01-22 11", "all", 1, 1, 2, 0, 0),
            ("hour", "2024-01-22 12", "all", 3, 2, 0, 2, 0),
            ("day", "2024-01-22", "all", 4, 3, 2, 2, 0),
            ("total", "all", "all", 4, 3, 2, 2, 0),
        ],
    )


def test_gap_of_exactly_one_hour_is_not_an_outage(run):
    rows = results(
        (1, NOON, {}),
        (1, NOON + HOUR, {}),
        (2, NOON + 2 * HOUR + TICK, {}),
        (1, None, {}),
    )
    outages_df = run("scoring_outages", scored_reviews=rows)
    assert_same_rows(
        outages_df, [(NOON + HOUR, NOON + 2 * HOUR + TICK, 3_600.000001, 2)]
    )


def test_slang_mapped_to_stopword_triggers_both_rules(run):
    rows = results((1, None, {"review": "DC dc sau"}), (1, None, {"review": "được"}))
    usage_df = run("lexicon_rule_usage", scored_reviews=rows)
    assert usage_df.count() == 70
    expected = [
        ("slang", "dc", 2, 1),
        ("slang", "sau", 1, 1),
        ("stopword", "được", 3, 2),
    ]
    assert_same_rows(usage_df.filter("occurrences > 0"), expected)


def test_confusion_matrix_breaks_ties_by_lowest_code_and_deduplicates_outputs(run):
    outputs = [output(0, [0, 0.5, 0.5, 0])] * 2 + [
        output(review_id, [0, 0, 1, 0]) for review_id in (1, 2, 3, 9)
    ]
    matrix_df = run(
        "confusion_matrix", model_outputs=outputs, test_reviews=labels(0, 0, 1, 1)
    )
    assert matrix_df.count() == 16
    nonzero_df = matrix_df.filter("pairs > 0").drop("model_name", "aspect")
    assert_same_rows(
        nonzero_df, [(0, 0, 1, 0.5, 1.0), (0, 1, 1, 0.5, 1 / 3), (1, 1, 2, 1.0, 2 / 3)]
    )


def test_confidence_bins_include_lower_bound_and_last_bin_includes_one(run):
    probabilities = [
        [1, 0, 0, 0],
        [0.1, 0.9, 0, 0],
        [0.5, 0.25, 0.25, 0],
        [0.49, 0.26, 0.25, 0],
    ]
    outputs = [output(*args) for args in enumerate(probabilities)]
    bins_df = run(
        "confidence_calibration",
        model_outputs=outputs,
        test_reviews=labels(-1, -1, -1, -1),
    )
    expected = [(9, 2, 0.95, 0.5, 0.5), (5, 1, 0.5, 1.0, 0.25), (4, 1, 0.49, 1.0, 0.25)]
    assert_same_rows(bins_df.drop("model_name", "aspect"), expected)


@pytest.mark.parametrize(
    ("wins", "losses", "is_significant"), [(4, 0, True), (10, 3, False)]
)
def test_model_difference_is_significant_when_chi_square_reaches_3_841(
    run, wins, losses, is_significant
):
    correct_probs = [0, 1, 0, 0]
    incorrect_probs = [1, 0, 0, 0]
    total = wins + losses
    outputs = [
        output(i, incorrect_probs if i < wins else correct_probs)
        for i in range(total + 1)
    ]
    outputs += [
        output(i, correct_probs if i < wins else incorrect_probs, "challenger")
        for i in range(total)
    ]
    comparison_df = run(
        "compare_logged_models",
        model_outputs=outputs,
        test_reviews=labels(*[0] * (total + 1)),
    )
    net_wins = wins - losses
    assert_same_rows(
        comparison_df,
        [
            (
                "price",
                total,
                0,
                losses,
                wins,
                0,
                net_wins / total,
                net_wins**2 / total,
                is_significant,
            )
        ],
    )


def test_is_record_requires_higher_accuracy_than_all_previous_runs(run):
    notes = 'Training metrics: {"epochs": 5, "final_loss": "low"}'
    runs = [
        ("d", None, 0.5, notes),
        ("a", NOON, None, notes[:-1]),
        ("b", NOON, 0.5, None),
        ("c", NOON, 0.75, "?"),
    ]
    columns = ("version", "created_at", "avg_accuracy", "notes")
    history_df = run(
        "registry_history",
        model_versions=[{"model_path": "", **dict(zip(columns, row))} for row in runs],
    )
    assert_same_rows(
        history_df.select(
            "version", "run_no", "epochs", "final_loss", "accuracy_change", "is_record"
        ),
        [
            ("d", 1, 5, None, None, True),
            ("a", 2, None, None, None, False),
            ("b", 3, None, None, 0.0, False),
            ("c", 4, None, None, 0.25, True),
        ],
    )


def three_training_reviews():
    train_ids = (
        review_id
        for review_id in count()
        if not brute_force.is_validation({"review_id": review_id})
    )
    validation_id = next(
        review_id
        for review_id in count()
        if brute_force.is_validation({"review_id": review_id})
    )
    examples = [
        (next(train_ids), "rẻ rẻ áo", 1),
        (next(train_ids), None, 1),
        (next(train_ids), "áo", 0),
        (validation_id, "xấu", 2),
    ]
    return [
        {"review_id": review_id, "review": text, "label_price": code}
        for review_id, text, code in examples
    ]


def test_naive_bayes_applies_laplace_smoothing_to_likelihoods_but_not_priors(run):
    assert_same_rows(
        run("fit_naive_bayes", train_reviews=three_training_reviews()),
        [
            ("price", 1, "rẻ", 2, log(3 / 5), log(2 / 3)),
            ("price", 1, "áo", 1, log(2 / 5), log(2 / 3)),
            ("price", 0, "rẻ", 0, log(1 / 3), log(1 / 3)),
            ("price", 0, "áo", 1, log(2 / 3), log(1 / 3)),
        ],
    )


def test_naive_bayes_counts_repeated_tokens_and_falls_back_to_priors(run):
    reviews = [{"review_id": 0, "review": "áo áo"}, {"review_id": 1, "review": "xấu"}]
    scored_df = run(
        "score_naive_bayes",
        train_reviews=three_training_reviews(),
        test_reviews=reviews,
    )
    assert_same_rows(
        scored_df,
        [(0, "price", 0, (4 / 27) / (4 / 27 + 8 / 75)), (1, "price", 1, 2 / 3)],
    )


def test_cross_validation_scores_each_fold_with_model_trained_on_other_four(run):
    def generate_fold_ids(fold):
        return (
            review_id
            for review_id in count()
            if int(md5(f"{review_id}:42".encode()).hexdigest()[:8], 16) % 5 == fold
        )

    reviews = [
        {"review_id": review_id, "review": text, "label_price": code}
        for fold in range(5)
        for review_id, (code, text) in zip(
            generate_fold_ids(fold), enumerate(["đắt", "rẻ"])
        )
    ]
    # Each model trains on four reviews per class, so with smoothing s the true class has posterior (4 + s) / (4 + 2s).
    losses = {
        "0.1": log(4.2 / 4.1),
        "0.3": log(4.6 / 4.3),
        "1": log(6 / 5),
        "3": log(10 / 7),
    }
    expected = [
        ("price", smoothing, 10, loss, smoothing == "0.1")
        for smoothing, loss in losses.items()
    ]
    assert_same_rows(run("cross_validate_smoothing", train_reviews=reviews), expected)
