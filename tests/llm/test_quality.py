import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.llm import queries
from aspectflow.llm.quality import binomial_cdf, drop_low_quality, evaluate_quality
from tests.llm.brute_force import quality_counts
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    create_corpus,
    edge_case_texts,
    random_text,
    read_document_texts,
)
from tests.support import read_records

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def make_text_with_symbols(seed, symbol_pct):
    return random_text(seed, 100).replace(" ", "# ", symbol_pct)


def test_query_matches_reference_counts_and_agrees_with_labels(spark, medium_dir):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    assert collect_by_id(quality_df, *BASE_COLUMNS) == {
        doc_id: quality_counts(text)
        for doc_id, text in read_document_texts(medium_dir).items()
    }
    kept_by_id = collect_by_id(quality_df.filter("NOT base_failed"), "kept")
    confusion = Counter(
        (row["quality"], kept_by_id.get(row["doc_id"]))
        for row in read_records(medium_dir, "labels")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_only_base_rules_apply_without_labels(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = {
        1: random_text(0, 49),
        2: random_text(0, 50),
        3: half_repeated,
        4: half_repeated.replace(f" {random_text(2, 1)} ", " ", 1),
        5: "a a a a",
    }
    texts |= {
        6: "a\n \na\n \nA\na ",
        7: make_text_with_symbols(3, 99),
    } | edge_case_texts()
    quality_df = evaluate_quality(
        create_corpus(spark, texts),
        create_local_dataframe(spark, [(7, None), (None, 1)], LABELS_SCHEMA),
    )
    assert collect_by_id(quality_df, *BASE_COLUMNS) == {
        doc_id: quality_counts(text) for doc_id, text in texts.items()
    }
    assert collect_by_id(quality_df.filter("kept"), "level") == dict.fromkeys(
        [2, 3, 7, -8]
    )


def test_per_stratum_thresholds_retain_good_documents(spark):
    # "code" has three bad documents per good one, so simply minimizing the error count would reject both.
    doc_specs = (
        [("plain", 0, 1)] * 120
        + [("plain", 40, 0)] * 20
        + [("code", 40, 1)] * 120
        + [("code", 40, 0)] * 360
    )
    doc_specs += [("code", 95, 0)] * 20 + [(None, 0, 1)] * 10 + [(None, 95, 0)] * 10
    labels = [
        (doc_id, quality)
        for doc_id, (_, _, quality) in enumerate(doc_specs)
        if doc_id % 10
    ]
    texts = {
        doc_id: make_text_with_symbols(doc_id, symbol_pct)
        for doc_id, (_, symbol_pct, _) in enumerate(doc_specs)
    }
    docs = create_corpus(
        spark, texts, {doc_id: spec[0] for doc_id, spec in enumerate(doc_specs)}
    )
    filtered_df = drop_low_quality(
        docs, create_local_dataframe(spark, labels + labels[:5], LABELS_SCHEMA)
    )
    retained_counts = Counter(
        doc_specs[doc_id][:2] for doc_id in collect_by_id(filtered_df, "lang")
    )
    assert retained_counts == {
        ("plain", 0): 120,
        ("code", 40): 480,
        (None, 0): 10,
        (None, 95): 10,
    }
    assert_preserves_columns(filtered_df)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (4_100, 8_400)]
    result_df = create_local_dataframe(spark, cases, "k long, n long").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.5)
    )
    expected = [
        float(
            Fraction(sum(math.comb(n, successes) for successes in range(k + 1)), 2**n)
        )
        for k, n in cases
    ]
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        expected, rel=1e-8, abs=0
    )
