"""Check each built-in query against its DuckDB reference SQL, where available."""

import importlib

import pytest

from aspectflow.cluster import BROADCAST_LIMIT_CONF_KEY
from aspectflow.plans.catalog import discover_queries
from tests.odd_tables import TABLES, WEIGHTLESS_MODEL
from tests.support import assert_matches_sql, session_settings, write_tables

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

PRODUCTION_MODEL_QUERIES = [
    "score_review_table",
    "shadow_score_candidate",
    "find_failed_batches",
    "vocabulary_coverage",
    "accuracy_by_review_length",
    "resolve_registry_models",
    "deployment_decisions",
    "evaluate_and_deploy",
]

BROADCAST_QUERIES = [
    "encode_review_ids",
    "score_review_table",
    "shadow_score_candidate",
    "find_failed_batches",
    "vocabulary_coverage",
    "approx_frequent_unknown_tokens",
    "most_confident_errors",
    "score_naive_bayes",
    "cross_validate_smoothing",
    "stream_event_time_sentiment",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", PRODUCTION_MODEL_QUERIES)
@pytest.mark.parametrize("flagged_path", [None, WEIGHTLESS_MODEL])
def test_query_handles_missing_or_broken_production_model(
    spark, tmp_path, flagged_path, name
):
    versions = [
        {**row, "is_production": row["model_path"] == flagged_path}
        for row in TABLES["model_versions"]
    ]
    data_dir = write_tables(tmp_path, {**TABLES, "model_versions": versions})
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "encode_review_ids",
        "approx_frequent_unknown_tokens",
        "model_leaderboard",
        *PRODUCTION_MODEL_QUERIES[-5:],
    ],
)
def test_query_handles_missing_model_artifacts(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, {**TABLES, "model_artifacts": []})
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", BROADCAST_QUERIES)
def test_query_matches_reference_sql_without_broadcast(
    spark, odd_dir, nothing_fits, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", ["cross_validate_smoothing", "score_naive_bayes"])
def test_query_matches_reference_sql_with_partial_broadcast(spark, small_dir, name):
    with session_settings(spark, {BROADCAST_LIMIT_CONF_KEY: "200000"}):
        assert_matches_sql(
            QUERIES[name](spark, small_dir), small_dir, SQL_STATEMENTS[name]
        )
