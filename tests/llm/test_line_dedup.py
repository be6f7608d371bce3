from hashlib import sha256
from random import Random

import pytest

from aspectflow.llm import queries
from aspectflow.llm.line_dedup import drop_common_lines, compute_keep_bitmaps
from tests.llm.brute_force import deduplicate_lines
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    create_corpus,
    edge_case_texts,
    read_document_texts,
)


def test_query_matches_in_memory_reference(spark, medium_dir):
    texts = read_document_texts(medium_dir)
    expected = {
        doc_id: (
            n_lines := texts[doc_id].count("\n") + 1,
            n_lines - len(retained),
            sha256("\n".join(retained).encode()).hexdigest(),
        )
        for doc_id, retained in deduplicate_lines(texts).items()
    }
    assert (
        collect_by_id(
            queries.common_line_removal(spark, medium_dir),
            "n_lines",
            "n_dropped",
            "kept_sha256",
        )
        == expected
    )


@pytest.mark.parametrize("settings", [(10, 1, False), (2, 3, True)])
def test_skewed_line_is_counted_across_range_partitions(spark, settings):
    rng = Random(0)
    lines = ["Menu", " menu\r", "\vMENU\f", "", " ", "É", "é", "\u00a0menu"] * 40 + [
        f"line {n}" for n in range(200)
    ]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(1, 60)))
        for doc_id in range(150)
    } | edge_case_texts()
    deduped_df = drop_common_lines(create_corpus(spark, texts), *settings)
    expected = {
        doc_id: "\n".join(retained)
        for doc_id, retained in deduplicate_lines(texts, *settings).items()
    } | {-1: None}
    assert collect_by_id(deduped_df, "text") == expected
    assert_preserves_columns(deduped_df)


def test_keep_bitmap_uses_document_frequency_and_encodes_runs(spark):
    texts = {1: "a\ntwo\ntwo\nthree\nb\nthree", 2: "two\nthree", 3: "three", 4: None}
    assert collect_by_id(
        compute_keep_bitmaps(create_corpus(spark, texts), min_docs=3),
        "n_lines",
        "n_dropped",
        "keep",
    ) == {
        1: (6, 2, [{"first": 0, "last": 2}, {"first": 4, "last": 4}]),
        2: (2, 1, [{"first": 0, "last": 0}]),
        3: (1, 1, []),
        4: (1, 0, [{"first": 0, "last": 0}]),
    }
