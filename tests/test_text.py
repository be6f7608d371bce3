"""Tests for text normalisation, tokenization, vocabularies and sequence encoding. Malformed texts are synthetic."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.functions import text
from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.functions.splits import assign_holdout_split
from aspectflow.models.features import TextSettings, Vocabulary, fit_vocabulary
from aspectflow.operators.corpus import encode_sequences
from tests import brute_force
from tests.support import rows


def evaluate(spark, column_fn, texts):
    df = create_local_dataframe(spark, [(sample,) for sample in texts], "text string")
    return [value for (value,) in rows(df.select(column_fn("text")))]


def test_normalize_text_examples(spark):
    examples = {
        "Sản phẩm tuyệt vời": "sản phẩm tuyệt vời",
        "Áo ĐẸP quá, mik thik!!!": "áo đẹp mình thích",
        "ko dc": "không",
        "giá 100k": "giá không",
        "a1b": "a b",
        "mn thấy ntn": "mọi_người thấy như_thế_nào",
        "mọi_người thấy như_thế_nào": "mọi người thấy thế",
        " ok\tok\n oke ": "ổn ổn ổn",
        "de\N{COMBINING DOT BELOW}p": "de p",
        "là và của": "",
        "👍 123": "",
        None: "",
    }
    assert evaluate(spark, text.normalize_text, examples) == list(examples.values())


def test_default_lexicon_has_expected_entry_counts():
    assert (
        len(set(VIETNAMESE.alphabet)),
        len(VIETNAMESE.slang),
        len(VIETNAMESE.stopwords),
    ) == (26 + 67, 27, 43)


TEXT_FRAGMENTS = st.one_of(
    st.sampled_from([*VIETNAMESE.slang, *VIETNAMESE.stopwords, " ", " ", "_", "1"]),
    st.text(VIETNAMESE.alphabet + VIETNAMESE.alphabet.upper(), max_size=3),
    st.text(max_size=2),
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=20, max_size=30
    )
)
def test_tokens_match_reference_implementation(spark, texts):
    assert evaluate(spark, text.tokens, texts) == [
        brute_force.tokens(sample) for sample in texts
    ]


def test_word_splitting_matches_reference_for_all_unicode_characters(spark):
    all_characters = " ".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    assert evaluate(spark, text.words, [all_characters]) == [
        brute_force.words(all_characters)
    ]


def test_long_text_is_tokenized_without_truncation(spark):
    (tokens,) = evaluate(spark, text.tokens, ["Áo ko " * 100_000 + "đẹp"])
    assert (len(tokens), tokens[-1]) == (200_001, "đẹp")


@pytest.mark.parametrize(
    "lexicon",
    [
        Lexicon("ab]^-\\&"),
        Lexicon("абвгя", {"я": "а_б"}, ["в"]),
        Lexicon("ab😀", {"a": "b", "b": "a"}),
    ],
)
def test_tokenizer_supports_custom_alphabets(spark, lexicon):
    sample = "A^b c-\\ ]&& Я В аб a b 😀😁"
    assert evaluate(spark, lambda column: text.tokens(column, lexicon), [sample]) == [
        brute_force.tokens(sample, lexicon)
    ]


def test_lexicon_rejects_multi_word_replacement():
    with pytest.raises(ValueError, match="white space"):
        Lexicon("abc", {"a": "b c"})


def test_tokens_are_truncated_before_building_bigrams(spark):
    text_settings = TextSettings(max_length=3, word_pairs=True, binary=True)
    reviews_df = create_local_dataframe(
        spark, [("ko đẹp ko bền",), ("đẹp",), (None,)], "review string"
    )
    features = rows(
        text_settings.with_features(text_settings.with_tokens(reviews_df)).select(
            "features"
        )
    )
    assert features == [
        (["không", "đẹp", "không đẹp", "đẹp không"],),
        (["đẹp"],),
        ([],),
    ]


def test_vocabulary_keeps_most_frequent_tokens_and_breaks_ties_by_token_descending(
    spark,
):
    tokenized_df = create_local_dataframe(
        spark, [(["a", "a", "b"],), (["đ", "z"],), ([],)], "tokens array<string>"
    )
    assert rows(fit_vocabulary(tokenized_df, size=5)) == [
        ("a", 2, 2),
        ("đ", 3, 1),
        ("z", 4, 1),
    ]


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_sequences_are_truncated_and_padded(spark, fits_broadcast):
    token_ids_df = create_local_dataframe(
        spark, [("đẹp", 2), ("giá", 3)], "token string, token_id int"
    )
    expected = {
        "giá rẻ đẹp": [3, 1, 2, 0],
        "123": [0] * 4,
        None: [0] * 4,
        "đẹp " * 5: [2] * 4,
    }
    reviews_df = create_local_dataframe(
        spark, [(review,) for review in expected], "review string"
    )
    encoded_df = encode_sequences(
        reviews_df, TextSettings(max_length=4), Vocabulary(token_ids_df, fits_broadcast)
    )
    assert dict(rows(encoded_df.select("review", "input_ids"))) == expected


def test_holdout_split_depends_only_on_review_id(spark):
    reviews_df = (
        spark.range(-500, 500).select(F.col("id").alias("review_id")).repartition(7)
    )
    validation_ids = {
        row_id
        for (row_id,) in rows(
            reviews_df.filter(assign_holdout_split("review_id") == "validation")
        )
    }
    assert validation_ids == {
        row_id
        for row_id in range(-500, 500)
        if brute_force.is_validation({"review_id": row_id})
    }
    assert 150 < len(validation_ids) < 250
