import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from aspectflow.llm import queries
from aspectflow.llm.counting import MAX_BATCH_BYTES, ShardLayout
from aspectflow.llm.language_model import (
    fit_ngram_model,
    score_leave_one_out,
    score_with_model,
)
from tests.llm.brute_force import backoff_score, ngram_counts
from tests.llm.support import (
    collect_by_id,
    create_corpus,
    edge_case_texts,
    read_document_texts,
)


def leave_one_out_scores(texts, order):
    counts_by_doc = {
        doc_id: ngram_counts(text, order) for doc_id, text in texts.items()
    }
    corpus_counts = Counter()
    for doc_counts in counts_by_doc.values():
        corpus_counts.update(doc_counts)
    return {
        doc_id: backoff_score(text, corpus_counts, order, counts_by_doc[doc_id])
        for doc_id, text in texts.items()
    }


def test_query_matches_recursive_backoff_definition(spark, small_dir):
    actual = collect_by_id(queries.backoff_scores(spark, small_dir), "log10_score")
    assert actual == pytest.approx(
        leave_one_out_scores(read_document_texts(small_dir), 3)
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_with_many_batches_and_edge_case_rows(spark, order):
    rng = Random(0)
    texts = {
        doc_id: " ".join(rng.choices("aAbcdé", k=rng.randint(1, 30)))
        for doc_id in range(60)
    } | edge_case_texts()
    actual = collect_by_id(
        score_leave_one_out(create_corpus(spark, texts), order, batch_bytes=10_000),
        "log10_score",
    )
    assert actual == pytest.approx(leave_one_out_scores(texts, order))


def test_fitted_model_scores_new_corpus(spark):
    model = fit_ngram_model(create_corpus(spark, {1: "a b c", 2: "a b d b"}))
    scores_df = score_with_model(
        create_corpus(spark, {1: "A b c", 2: "d b c", 3: "a z", 4: None}),
        model,
        batch_bytes=60,
    )
    actual = collect_by_id(
        scores_df, "n_words", "n_unknown", "n_backed_off", "log10_score", "perplexity"
    )
    assert actual[1] == pytest.approx(
        (3, 0, 0, math.log10(2 / 7 * 1 * 1 / 2), 7 ** (1 / 3))
    )
    assert actual[2][:4] == pytest.approx((3, 0, 1, math.log10(1 / 7 * 1 * 0.4 / 3)))
    assert actual[3][:4] == pytest.approx((2, 1, 1, math.log10(2 / 7 * 0.4 * 0.4 / 8)))
    assert actual[4] == (0, 0, 0, 0, None)


def test_empty_corpus_yields_no_scores_and_empty_vocabulary(spark):
    assert score_leave_one_out(create_corpus(spark, {})).count() == 0
    model = fit_ngram_model(create_corpus(spark, {}))
    assert collect_by_id(
        score_with_model(create_corpus(spark, {1: "a b"}), model), "n_unknown"
    ) == {1: 2}


def test_texts_and_ngrams_are_shuffled_once_each(spark, small_dir):
    scores_df = queries.backoff_scores(spark, small_dir)
    scores_df.collect()
    plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 2 and "Broadcast" not in plan


@pytest.mark.parametrize("total_bytes", [1, 10**9, 10**12, 10**14])
def test_shard_layout_bounds_shard_size_and_avoids_tiny_rows_at_any_scale(total_bytes):
    layout = ShardLayout.for_corpus(total_bytes)
    assert (
        total_bytes / layout.number <= MAX_BATCH_BYTES
        and total_bytes / layout.number**2 >= min(total_bytes, 150)
    )
    boundary_shards = (
        layout.keys(np.array([0, 2**64 - 1], np.uint64)) >> layout.key_bits
    )
    assert boundary_shards.tolist() == [0, layout.number - 1]
