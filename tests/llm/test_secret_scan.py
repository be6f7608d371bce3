"""Tests for secret scanning and redaction. All credentials here are fake and grant no access."""

from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from aspectflow.llm import queries
from aspectflow.llm.crf import LinearChainCRF, fit_crf
from aspectflow.llm.secret_examples import inject_secret_or_decoy
from aspectflow.llm.secret_scan import (
    fit_tagger_to_corpus,
    redact_secrets,
    scan_secrets,
)
from tests.llm.brute_force import pattern_spans
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    create_corpus,
    edge_case_texts,
    random_text,
    read_document_texts,
)


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return fit_tagger_to_corpus(queries.read(spark, small_dir, "documents"))


def scan(spark, texts, tagger):
    spans_by_id = collect_by_id(
        scan_secrets(create_corpus(spark, texts), tagger), "spans"
    )
    return {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, spans in spans_by_id.items()
    }


def path_score(tags, scores, transitions):
    emission_score = sum(
        scores[position, tag - 1] for position, tag in enumerate(tags) if tag
    )
    return emission_score + transitions[[0, *tags], [*tags, 0]].sum()


def test_secret_spans_includes_all_pattern_matches_and_rarely_tags_prose(
    spark, medium_dir
):
    spans_df = queries.secret_spans(spark, medium_dir)
    actual = collect_by_id(
        spans_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged"
    )
    for doc_id, text in read_document_texts(medium_dir).items():
        spans = pattern_spans(text, assign_group=0)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[doc_id][:4] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(actual[doc_id][4].split(","))
    assert sum(row[5] > 0 for row in actual.values()) <= 0.005 * len(actual)


def test_secret_spans_starts_assignment_span_at_keyword(spark, tmp_path):
    cases = [
        ("😀é PassWord' : 'abcdefghijkl'", (1, 0, 0), "assign:3:28"),
        ("api_key=" + "0" * 16, (1, 0, 1), "assign:0:24,hex:8:24"),
        ("my_token = AKIA" + "Z" * 14, (1, 1, 0), "assign:3:29,access:11:29"),
        ("password = abcdefghijk", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs = create_corpus(
        spark, {doc_id: text for doc_id, (text, _, _) in enumerate(cases)}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(
        queries.secret_spans(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for doc_id, (_, counts, expected_spans) in enumerate(cases):
        assert (
            ",".join(
                span
                for span in actual[doc_id][4].split(",")
                if not span.startswith("tagged")
            )
            == expected_spans
        )
        assert actual[doc_id][:4] == (
            *counts,
            sha256(expected_spans.encode()).hexdigest(),
        )


def test_patterns_handle_boundaries_unicode_and_edge_cases(spark, tagger):
    samples = [
        "😀é PassWord' : 'abcdefghijkl",
        "token=abcdefghijk",
        "ſecret=abcdefghijklm",
        "token=token=abcdefgh",
    ]
    samples += [
        "AKIA" + "A" * 13,
        "xAKIA" + "A" * 14,
        "a" * 15,
        "é" + "a" * 16 + "G",
        "api_key=" + "0" * 16,
    ]
    texts = dict(enumerate(samples)) | edge_case_texts()
    actual = {
        doc_id: [span for span in spans if span[0] != "tagged"]
        for doc_id, spans in scan(spark, texts, tagger).items()
    }
    assert actual == {doc_id: pattern_spans(text) for doc_id, text in texts.items()}
    assert actual[0] == [("assign", 16, 28)] and actual[8] == [
        ("assign", 8, 24),
        ("hex", 8, 24),
    ]


def test_tagger_detects_held_out_secrets_and_ignores_decoys(spark, tagger):
    rng = Random(1)
    examples = [
        inject_secret_or_decoy(random_text(seed, 30), rng) for seed in range(600)
    ]
    spans_by_id = scan(
        spark, {doc_id: text for doc_id, (text, _) in enumerate(examples)}, tagger
    )
    exact_matches = [
        spans[0] in [span[1:] for span in spans_by_id[doc_id]]
        for doc_id, (_, spans) in enumerate(examples)
        if spans
    ]
    false_positives = [
        "tagged" in [span[0] for span in spans_by_id[doc_id]]
        for doc_id, (_, spans) in enumerate(examples)
        if not spans
    ]
    assert np.mean(exact_matches) > 0.9 and np.mean(false_positives) < 0.02


def test_multi_token_secret_yields_one_span_with_code_point_offsets(spark, tagger):
    secret = "zq-" + "Xk29fLq0Pz" * 2 + "_7Hh3MwQ1nB"
    assert scan(spark, {1: f"😀 é {secret} end"}, tagger) == {
        1: [("tagged", 4, 4 + len(secret))]
    }


def test_redaction_masks_overlapping_spans_once(spark, tagger):
    texts = {1: f"{'0a' * 10} é token = '{'3f' * 20}' end", 2: None, 3: "plain words"}
    redacted_df = redact_secrets(create_corpus(spark, texts), tagger)
    assert collect_by_id(redacted_df, "text") == texts | {
        1: "[SECRET] é token = '[SECRET]' end"
    }
    assert_preserves_columns(redacted_df)


def test_handles_empty_corpus(spark):
    assert (
        scan(spark, {}, fit_tagger_to_corpus(create_corpus(spark, {}), n_examples=50))
        == {}
    )


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-2, 4, (7, 2))
    transitions = rng.normal(0, 1.5, (3, 3))
    best_path = max(
        product(range(3), repeat=7),
        key=lambda tags: path_score(tags, scores, transitions),
    )
    assert (
        tuple(LinearChainCRF(np.zeros((0, 2)), transitions).decode(scores)) == best_path
    )


def test_fit_crf_minimizes_regularized_negative_log_likelihood():
    features = np.array([[0, 1, 2, 1, 0, 2, 2]])
    tags = np.array([0, 1, 2, 1, 0, 0, 1])
    bounds = np.array([0, 3, 3, 7])

    def loss(params):
        weights = params[:6].reshape(3, 2)
        transitions = params[6:].reshape(3, 3)
        total = 0
        for start, end in ((0, 3), (3, 7)):
            scores = weights[features[0, start:end]]
            path_scores = [
                path_score(path, scores, transitions)
                for path in product(range(3), repeat=end - start)
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(
                tags[start:end], scores, transitions
            )
        return total + 0.5 * params @ params / 2

    model = fit_crf(features, tags, bounds, n_features=3, penalty=0.5, iterations=100)
    fitted_params = np.concatenate([model.weights.ravel(), model.transitions.ravel()])
    assert all(
        loss(fitted_params + step) > loss(fitted_params)
        for step in np.vstack([np.eye(15), -np.eye(15)]) / 100
    )
