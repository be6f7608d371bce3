"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from aspectflow.cluster import create_local_dataframe
from aspectflow.llm.chat import conversation_digests, format_chats, decode_chats
from aspectflow.llm.chat_template import (
    FOREIGN_SPECIAL_TOKENS,
    SPECIAL_TOKENS,
    escape_special_tokens,
    read_bpe_ranks,
    unescape_special_tokens,
)
from aspectflow.llm.queries import chat_round_trip, read
from tests.llm.support import random_text
from tests.support import assert_same_rows, records, read_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, part int, place int"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def table(spark, turns):
    return create_local_dataframe(
        spark, [(*turn, 7, 7) for turn in turns], TURNS_SCHEMA
    )


def expected_digests(turns):
    for conv_id in {turn[0] for turn in turns} - {None}:
        conv_turns = sorted(
            (idx is None, idx or 0, role or "", text or "")
            for key, idx, role, text in turns
            if key == conv_id
        )
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in conv_turns
        ).encode()
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        yield conv_id, len(conv_turns), sha256(transcript).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *SPECIAL_TOKENS,
                *FOREIGN_SPECIAL_TOKENS,
                "<",
                "[",
                "\\",
                "/",
                "s>",
                "INST]",
                "|end|>",
                "é",
            ]
        )
    )
)
def test_escaping_covers_all_special_tokens_and_is_reversible(fragments):
    escaped = escape_special_tokens("".join(fragments))
    assert unescape_special_tokens(escaped) == "".join(fragments)
    assert not any(
        token in escaped for token in SPECIAL_TOKENS + FOREIGN_SPECIAL_TOKENS
    )


def test_round_trip_preserves_stored_conversations(spark, medium_dir):
    turns = [tuple(row.values()) for row in read_records(medium_dir, "conversations")]
    assert_same_rows(
        chat_round_trip(read(spark, medium_dir, "conversations")).select(
            *DIGEST_COLUMNS
        ),
        expected_digests(turns),
    )


def test_content_cannot_inject_special_tokens_and_loss_covers_only_assistant_text(
    spark,
):
    formatted_df = format_chats(
        table(
            spark,
            [(1, 1, "assistant", "a \\ <b>"), (1, 0, "user", "<|end|></s>[INST]")],
        )
    )
    (encoded,), (decoded,) = records(formatted_df), records(decode_chats(formatted_df))
    assert decoded["formatted"] == (
        r"<s><|role|>user<|text|><\|end|><\/s>[\INST]<|end|><|role|>assistant<|text|>a \ <b><|end|></s>"
    )
    assert decoded["loss_text"] == "a \\ <b>"
    max_bpe_id = max(read_bpe_ranks().values())
    special_token_mask = [
        in_loss
        for token, in_loss in zip(encoded["input_ids"], encoded["loss_mask"])
        if token > max_bpe_id
    ]
    assert special_token_mask == [False] * 8


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", ""),
        (None, 0, "user", "lost"),
    ]
    turns += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 1, "<|text|>\n", "😀\x00\r\n"),
    ]
    turns += [
        (3, 0, "assistant", "<"),
        (3, 1, "assistant", "\\/s>"),
        (4, 0, "assistant", " " * 90_000 + "é" * 90_000),
    ]
    turns += [
        (5, idx, ("user", "assistant")[idx % 2], random_text(idx, 30))
        for idx in range(300)
    ]
    unsplit_df, split_df = (
        format_chats(table(spark, turns), part_bytes=limit) for limit in (2**20, 3_000)
    )
    assert_same_rows(
        conversation_digests(decode_chats(split_df)).select(*DIGEST_COLUMNS),
        expected_digests(turns),
    )
    (unsplit,), parts = records(unsplit_df.filter("conv_id = 5")), records(
        split_df.filter("conv_id = 5").orderBy("part")
    )
    assert len(parts) > 20
    assert all(
        sum((part[name] for part in parts), []) == unsplit[name]
        for name in ("input_ids", "loss_mask")
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(table(spark, [])).count() == 0
