from hashlib import sha256
from random import Random

from aspectflow.cluster import create_local_dataframe
from aspectflow.llm import queries
from aspectflow.llm.decontamination import (
    build_inverted_index,
    measure_contamination,
    drop_contaminated,
    find_matches,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    create_corpus,
    edge_case_texts,
    read_document_texts,
)
from tests.support import read_records

ITEMS_SCHEMA = "item_id long, text string"


def test_query_matches_brute_force_window_scan(spark, medium_dir):
    items = [tuple(row.values()) for row in read_records(medium_dir, "benchmark")]
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in brute_force.contamination(
            read_document_texts(medium_dir), items
        ).items()
    }
    overlap_df = queries.benchmark_overlap(spark, medium_dir)
    assert (
        collect_by_id(
            overlap_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(stats[-1] for stats in expected.values())


def test_handles_short_duplicate_and_edge_case_items_without_broadcast(
    spark, nothing_fits
):
    rng = Random(0)

    def make_text(max_words):
        return "".join(
            rng.choice("abcAé") + rng.choice(" ,_\n")
            for _ in range(rng.randint(1, max_words))
        )

    texts = (
        {doc_id: make_text(60) for doc_id in range(40)}
        | {40: "a " * 500}
        | edge_case_texts()
    )
    items = [(item_id, make_text(9)) for item_id in range(25)]
    items += [
        items[0],
        (3, "a a a a a a"),
        (None, "Ébène"),
        (30, None),
        (31, "?!"),
        (32, "a unheard"),
    ]
    overlap_df = measure_contamination(
        create_corpus(spark, texts),
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
        window_words=5,
        slop=1,
    )
    assert collect_by_id(
        overlap_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(texts, items, 5)


def test_slop_allows_insertions_and_transpositions_but_not_deletions(spark):
    texts = {
        1: "x rare b c d",
        2: "rare b x c d",
        3: "rare c b d",
        4: "rare b c x x x d",
        5: "rare b c",
    }
    index = build_inverted_index(create_corpus(spark, texts | {6: "b c d " * 9}))
    matches_df = find_matches(
        index,
        create_local_dataframe(spark, [(7, "Rare, b c d.")], ITEMS_SCHEMA),
        slop=2,
    )
    actual = collect_by_id(matches_df, "start", "length", "item_ids", "shift")
    assert actual == {1: (1, 4, [7], 0), 2: (0, 4, [7], 1), 3: (0, 4, [7], 1)}


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        create_corpus(spark, {1: "a b", 2: None}),
        create_local_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert collect_by_id(clean_df, "text") == {1: "a b", 2: None}
    assert_preserves_columns(clean_df)
