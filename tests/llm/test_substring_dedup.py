from collections import Counter

from aspectflow.llm import queries
from aspectflow.llm.substring_dedup import (
    chunk_digests,
    drop_repeated_passages,
    repeated_spans,
)
from tests.llm.brute_force import ngrams
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    create_corpus,
    edge_case_texts,
    random_text,
    read_document_texts,
    words,
)
from tests.support import records


def find_ids_with_repeated_ngrams(texts, ngram_size):
    counts = Counter(
        ngram for text in texts.values() for ngram in ngrams(words(text), ngram_size)
    )
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(counts[ngram] > 1 for ngram in ngrams(words(text), ngram_size))
    }


def test_query_removes_only_previously_seen_text(spark, small_dir):
    texts = read_document_texts(small_dir)
    actual = collect_by_id(
        queries.repeated_passage_removal(spark, small_dir),
        "has_repeats",
        "removed_spans",
        "text",
    )
    flagged_ids = {
        doc_id for doc_id, (has_repeats, _, _) in actual.items() if has_repeats
    }
    assert (
        set()
        < find_ids_with_repeated_ngrams(texts, 50)
        <= flagged_ids
        <= find_ids_with_repeated_ngrams(texts, 24)
    )
    for doc_id, (_, spans, deduped_text) in actual.items():
        text_bytes = texts[doc_id].encode()
        for start, end in (
            map(int, span.split(":")) for span in reversed(spans.split(",")) if span
        ):
            earlier_texts = [
                *(texts[other_id].encode() for other_id in texts if other_id < doc_id),
                text_bytes[: start + 39],
            ]
            assert any(text_bytes[start : start + 40] in text for text in earlier_texts)
            text_bytes = text_bytes[:start] + text_bytes[end:]
        assert deduped_text == text_bytes.decode()


def test_detects_50_word_duplicates_at_any_offset_and_ignores_20_word_duplicates(spark):
    texts = edge_case_texts()
    for doc_id in range(600):
        passage = random_text(1_000 + doc_id // 2, 50 if doc_id < 400 else 20)
        texts[doc_id] = (
            f"{random_text(2_000 + doc_id, doc_id % 37)} {passage} {random_text(3_000 + doc_id, doc_id % 23)}"
        )
    removed_by_id = collect_by_id(
        repeated_spans(create_corpus(spark, texts)), "removed"
    )
    assert {doc_id: bool(removed) for doc_id, removed in removed_by_id.items()} == {
        doc_id: doc_id % 2 == 1 for doc_id in range(400)
    }


def test_insertion_changes_only_nearby_chunks(spark):
    prefix = random_text(1, 500)
    suffix = random_text(2, 500)
    chunks = records(
        chunk_digests(
            create_corpus(
                spark, {1: f"{prefix} {suffix}", 2: f"{prefix} new {suffix}"}
            ),
            min_words=1,
        )
    )
    counts = Counter(row["digest_high"] for row in chunks)
    assert len(counts) > 100 and sum(count == 1 for count in counts.values()) <= 8


def test_removes_duplicates_across_and_within_documents(spark):
    texts = {
        2: random_text(1, 80),
        1: random_text(1, 80),
        3: f"{random_text(2, 200)} {random_text(2, 200)}",
        4: "la " * 5_000,
        5: None,
    }
    deduped_df = drop_repeated_passages(create_corpus(spark, texts))
    actual = collect_by_id(deduped_df, "text")
    assert (actual[1], actual[2], actual[5]) == (texts[1], "", None)
    assert (
        actual[3].startswith(random_text(2, 200))
        and len(words(actual[3])) < 230
        and 0 < len(words(actual[4])) < 30
    )
    assert_preserves_columns(deduped_df)


def test_handles_empty_corpus(spark):
    assert drop_repeated_passages(create_corpus(spark, {})).count() == 0
