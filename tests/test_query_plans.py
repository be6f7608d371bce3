"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from aspectflow.models.scoring import score_reviews
from aspectflow.plans.catalog import discover_queries
from aspectflow.plans.defaults import NETWORK
from aspectflow.sources.keyed import result_folder
from aspectflow.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, odd_dir):
    return lambda name: physical_plan(discover_queries()[name](spark, odd_dir))


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_scoring_uses_one_udf_call_and_no_shuffle(spark, odd_dir, store):
    plan = physical_plan(
        score_reviews(read_table(spark, odd_dir, "test_reviews"), store.load(NETWORK))
    )
    assert (count_nodes(plan, "ArrowEvalPython"), count_nodes(plan, "Exchange")) == (
        1,
        0,
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_reviews",
        "fit_vocabulary",
        "lexicon_rule_usage",
        "complaint_phrases",
        "vocabulary_coverage",
    ],
)
def test_text_is_tokenised_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["model_leaderboard", "shadow_score_candidate", "accuracy_by_review_length"]
)
def test_tokenisation_is_shared_across_models(plan_of, name):
    assert plan_of(name).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name", ["decode_review_messages", "reconcile_topic_and_results"]
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_distribution",
        "sentiment_trend",
        "overall_stats",
        "aspect_comparison",
        "sentiment_share",
    ],
)
def test_report_uses_single_scan_with_predicate_pushdown_and_column_pruning(
    plan_of, name
):
    plan = plan_of(name)
    assert count_nodes(plan, "Scan parquet") == 1
    assert "GreaterThanOrEqual(processed_at" in plan
    assert "review:string" not in plan


@pytest.mark.parametrize("name", ["complaint_phrases", "most_confident_errors"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["recent_reviews", "fit_vocabulary"])
def test_top_n_query_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["validation_loss", "confidence_calibration", "compare_logged_models"]
)
def test_logged_outputs_are_deduplicated_without_sort_aggregate(plan_of, name):
    assert "SortAggregate" not in plan_of(name)
