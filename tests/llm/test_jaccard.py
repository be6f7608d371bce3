from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aspectflow.cluster import create_local_dataframe
from aspectflow.llm import queries
from aspectflow.llm.components import find_connected_components
from aspectflow.llm.jaccard import drop_near_duplicates, jaccard_join
from aspectflow.llm.signatures import prefix_signatures
from tests.llm import brute_force
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    create_corpus,
    edge_case_texts,
    random_text,
    read_document_texts,
)
from tests.support import rows

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Generate texts of varying lengths, with cumulative random edits that produce chains of near duplicates."""
    rng, texts = Random(0), []
    for length in (3, 6, 9, 17, 33, 64, 130):
        variants = [random_text(length, length).split()]
        for _ in range(25):
            variant = list(rng.choice(variants))
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randint(0, 1)] = random_text(
                rng.randrange(99), rng.randint(0, 2)
            ).split()
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return (
        dict(enumerate(texts))
        | edge_case_texts()
        | {doc_id - 100: text for doc_id, text in edge_case_texts().items()}
    )


def test_query_matches_all_pairs_comparison(spark, small_dir):
    actual = collect_by_id(
        queries.near_duplicate_components(spark, small_dir), *RESULT_COLUMNS
    )
    assert actual == brute_force.jaccard_join(read_document_texts(small_dir), 4, "0.85")


@pytest.mark.parametrize(("shingle_words", "threshold"), [(4, "0.85"), (2, "0.6")])
def test_finds_all_pairs_with_multi_token_signatures_small_blocks_and_many_batches(
    spark, shingle_words, threshold
):
    tuning = {"frequency_classes": (3, 12), "block_size": 4, "batch_bytes": 50_000}
    joined_df = jaccard_join(
        create_corpus(spark, make_near_duplicate_texts()),
        shingle_words,
        float(threshold),
        **tuning,
    )
    assert collect_by_id(joined_df, *RESULT_COLUMNS) == brute_force.jaccard_join(
        make_near_duplicate_texts(), shingle_words, threshold
    )


def test_threshold_is_inclusive_and_unique_shingles_reduce_similarity(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = {
        1: make_text("a", 20),
        2: make_text("A", 17),
        3: make_text("b", 20),
        4: make_text("b", 16),
    }
    texts |= {5: make_text("c", 18) + " p q", 6: make_text("c", 18) + " r s"}
    actual = collect_by_id(
        jaccard_join(create_corpus(spark, texts), 1, 0.85), "component_id", "n_links"
    )
    assert actual == {1: (1, 1), 2: (1, 1), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (6, 0)}


def test_keeps_lowest_id_per_cluster_and_all_empty_documents(spark):
    texts = {
        3: random_text(1, 200),
        1: random_text(1, 199),
        2: random_text(2, 200),
        4: None,
        5: "",
    }
    deduped_df = drop_near_duplicates(create_corpus(spark, texts))
    assert collect_by_id(deduped_df, "text").keys() == {1, 2, 4, 5}
    assert_preserves_columns(deduped_df)


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 140),
    st.sampled_from(["0.3", "0.5", "0.8", "0.85", "1"]),
    st.integers(),
)
def test_sets_at_threshold_share_a_signature(overlap, threshold, seed):
    min_similarity = Fraction(threshold)
    rng = Random(seed)
    union = [rng.getrandbits(64) for _ in range(int(overlap / min_similarity))]
    arity = dict(
        zip(
            union,
            sorted(
                rng.choices(
                    [1, 2, 3], [rng.random() ** 4 for _ in range(3)], k=len(union)
                )
            ),
        )
    )
    bias = rng.random()
    exclusive_side = {
        token: rng.random() < bias for token in rng.sample(union, len(union) - overlap)
    }

    def compute_signatures(side):
        tokens = [token for token in union if exclusive_side.get(token, side) == side]
        return prefix_signatures(
            tokens, [arity[token] for token in tokens], len(tokens), min_similarity, 3
        )

    assert compute_signatures(True) & compute_signatures(False)


def test_signature_count_grows_linearly_for_frequent_tokens():
    rng = Random(0)
    tokens = [rng.getrandbits(64) for _ in range(20_000)]
    assert len(
        prefix_signatures(tokens, [3] * len(tokens), len(tokens), Fraction("0.85"), 3)
    ) < 3 * len(tokens)


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    actual = dict(
        rows(
            find_connected_components(
                create_local_dataframe(spark, edges, "one long, other long")
            )
        )
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
