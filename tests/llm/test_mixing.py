import math
from collections import defaultdict
from itertools import cycle
from random import Random

import pytest

from aspectflow.cluster import create_local_dataframe
from aspectflow.llm import queries
from aspectflow.llm.mixing import apply_mixture, plan_mixture, round_robin_weights
from tests.llm.brute_force import mixture_targets
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    create_corpus,
    edge_case_texts,
    read_document_texts,
    words,
)
from tests.support import records, session_settings


def group_by_source(df):
    groups = defaultdict(list)
    for row in records(df):
        groups[row["source"]].append(row)
    return groups


def assert_meets_targets(groups, weights=None, budget=1.0):
    sizes = {
        source: sum(row["size"] for row in group) for source, group in groups.items()
    }
    default_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    for source, target in mixture_targets(
        sizes, weights or default_weights, budget
    ).items():
        group = groups[source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in group
        )
        assert all(0 <= row["copies"] <= 3 for row in group)
        sampled_words = sum(row["copies"] * row["size"] for row in group)
        assert abs(sampled_words - target) <= max(row["size"] for row in group) / 2 + 1


def test_query_meets_all_source_targets(spark, medium_dir):
    mixture_df = queries.source_mixture(spark, medium_dir)
    assert collect_by_id(mixture_df, "size") == {
        doc_id: len(words(text))
        for doc_id, text in read_document_texts(medium_dir).items()
    }
    assert_meets_targets(group_by_source(mixture_df))


def test_sampling_rates_are_length_weighted_capped_and_independent_of_partitioning(
    spark,
):
    rng = Random(0)
    texts = {
        doc_id: "w " * rng.choice([7, 7, rng.randint(1, 300)]) for doc_id in range(900)
    } | edge_case_texts()
    sources = {
        doc_id: rng.choices(["Z", "a", "b", "é", None], [1, 12, 60, 30, 20])[0]
        for doc_id in range(900)
    }
    docs = create_corpus(spark, texts, sources | {-2: "wordless"})
    groups = group_by_source(plan_mixture(docs, round_robin_weights([5, 2, 1])))
    assert_meets_targets(groups)
    assert {row["copies"] for row in groups["Z"]} == {3} and groups["wordless"][0][
        "copies"
    ] == 0
    for source, group in groups.items():
        assert sum(row["rate"] * row["size"] for row in group) == pytest.approx(
            group[0]["target"], rel=1e-5
        )
        # The null source is exempt: its other documents must offset the rounding error of its very long text.
        assert source is None or all(
            abs(row["copies"] - row["rate"]) < 1 for row in group
        )
        multipliers = [
            math.log(row["rate"]) / row["size"]
            for row in group
            if 1e-9 < row["rate"] < 3
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "200"}):
        repartitioned_copies = collect_by_id(
            plan_mixture(docs.repartition(5), round_robin_weights([5, 2, 1])), "copies"
        )
    assert repartitioned_copies == {
        row["doc_id"]: row["copies"] for group in groups.values() for row in group
    }


def test_supports_weights_table_and_uniform_sampling_rates(spark):
    sources = dict(enumerate(["a"] * 10 + [None] * 10 + ["unlisted"] * 10))
    docs = create_corpus(
        spark, {doc_id: "w " * (doc_id % 10 + 1) for doc_id in sources}, sources
    )
    weights_df = create_local_dataframe(
        spark,
        [("a", 1), ("a", 3), (None, 1), ("absent", 9)],
        "source string, weight int",
    )
    plan_df = plan_mixture(docs, weights_df, budget=2.5 / 3, length_tilt=0)
    groups = group_by_source(plan_df)
    assert_meets_targets(groups, {"a": 4, None: 1}, 2.5 / 3)
    assert [row["rate"] for row in groups[None]] == pytest.approx([0.5] * 10)
    mixed_df = apply_mixture(docs, plan_df)
    sampled_words = {
        source: sum(len(words(row["text"])) for row in group)
        for source, group in group_by_source(mixed_df).items()
    }
    assert sampled_words == pytest.approx({"a": 110, None: 27.5}, abs=0.5)
    assert_preserves_columns(mixed_df)


def test_short_documents_offset_rounding_error_of_long_document(spark):
    texts = {
        doc_id: "w " * (20_000 if doc_id < 2 else 100 + doc_id) for doc_id in range(200)
    }
    docs = create_corpus(spark, texts, {doc_id: "ab"[doc_id % 2] for doc_id in texts})
    for group in group_by_source(
        plan_mixture(docs, round_robin_weights([3, 2]))
    ).values():
        assert sum(row["copies"] * row["size"] for row in group) == pytest.approx(
            group[0]["target"], abs=150
        )
