"""Text preprocessing for review DataFrames, plus lexicon and vocabulary coverage reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.functions.clock import day_of
from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.functions.text import (
    drop_stopwords,
    expand_slang,
    lowercase_text,
    replace_non_letters,
    pad_sequence,
    normalize_whitespace,
    tokenize,
    tokens,
    words,
)
from aspectflow.models.features import TextSettings, Vocabulary, encode_tokens
from aspectflow.operators.trends import filter_timestamped


def clean_texts(
    df: DataFrame, key_col: str, text_col: str = "review", lexicon: Lexicon = VIETNAMESE
) -> DataFrame:
    """Return each text's words as an array and a space-separated string, without applying slang or stopword rules."""
    words_df = df.select(key_col, words(text_col, lexicon).alias("words"))
    return words_df.select(
        key_col, F.array_join("words", " ").alias("cleaned"), "words"
    )


def normalize_texts(
    df: DataFrame, key_col: str, text_col: str = "review", lexicon: Lexicon = VIETNAMESE
) -> DataFrame:
    """Return each text's tokens as a space-separated string, along with the token count."""
    tokens_df = df.select(key_col, tokens(text_col, lexicon).alias("tokens"))
    return tokens_df.select(
        key_col,
        F.array_join("tokens", " ").alias("normalized"),
        F.size("tokens").alias("token_count"),
    )


def trace_text_steps(
    df: DataFrame, key_col: str, text_col: str = "review", lexicon: Lexicon = VIETNAMESE
) -> DataFrame:
    """Return the output of every normalization step, to debug where a word was dropped or altered."""
    steps = (
        df.select(key_col, lowercase_text(text_col).alias("folded"))
        .withColumn("letters", replace_non_letters("folded", lexicon))
        .withColumn("cleaned", normalize_whitespace("letters"))
        .withColumn("expanded", expand_slang(tokenize("cleaned"), lexicon))
    )
    normalized = F.array_join(drop_stopwords("expanded", lexicon), " ")
    return steps.withColumns(
        {"expanded": F.array_join("expanded", " "), "normalized": normalized}
    )


def encode_sequences(
    reviews: DataFrame, settings: TextSettings, vocabulary: Vocabulary
) -> DataFrame:
    """Add ``input_ids`` (padded token ids for network input), ``token_count`` and ``is_truncated``."""
    encoded = encode_tokens(
        settings.with_features(settings.with_tokens(reviews)), vocabulary
    )
    return encoded.select(
        *reviews.columns,
        pad_sequence(F.col("ids"), settings.max_length).alias("input_ids"),
        F.size("tokens").alias("token_count"),
        (F.size("tokens") > settings.max_length).alias("is_truncated"),
    )


def lexicon_rule_usage(reviews: DataFrame, lexicon: Lexicon = VIETNAMESE) -> DataFrame:
    """Count the matches and matching reviews for each slang and stopword rule. Unused rules get zero counts.

    A slang word that expands to a stopword counts towards both rules.
    """
    rules = [
        *(("slang", word) for word in lexicon.slang),
        *(("stopword", word) for word in lexicon.stopwords),
    ]
    matched_words = F.filter(
        words("review", lexicon),
        lambda word: word.isin([rule_word for _, rule_word in rules]),
    )
    matches = (
        reviews.select(matched_words.alias("words"))
        .select(
            F.filter("words", lambda word: word.isin(list(lexicon.slang))).alias(
                "slang"
            ),
            F.filter(
                expand_slang("words", lexicon),
                lambda word: word.isin(list(lexicon.stopwords)),
            ).alias("stopword"),
        )
        .unpivot([], ["slang", "stopword"], "kind", "hits")
    )
    # Prepend each review's distinct matches to its full match list so a single explode yields both counts.
    exploded = matches.withColumn("once", F.array_distinct("hits")).select(
        "kind",
        F.size("once").alias("distinct_hits"),
        F.posexplode(F.concat("once", "hits")).alias("position", "word"),
    )
    usage = exploded.groupBy("kind", "word").agg(
        F.expr("count_if(position >= distinct_hits) AS occurrences"),
        F.expr("count_if(position < distinct_hits) AS reviews"),
    )
    rules_df = create_local_dataframe(
        reviews.sparkSession, rules, "kind string, word string"
    )
    return rules_df.join(usage, ["kind", "word"], "left").fillna(0)


def vocabulary_coverage(
    results: DataFrame, settings: TextSettings, vocabulary: Vocabulary
) -> DataFrame:
    """Compute daily out-of-vocabulary and truncation statistics.

    If the vocabulary is too large to broadcast, pre-aggregate by day and token to avoid skew in the join.
    """
    truncated = settings.with_tokens(filter_timestamped(results)).select(
        day_of("processed_at").alias("processed_date"),
        F.size("tokens").alias("length"),
        F.slice("tokens", 1, settings.max_length).alias("kept"),
    )
    exploded = truncated.select(
        "processed_date",
        "length",
        F.posexplode_outer("kept").alias("position", "token"),
    )
    # Count review-level metrics on each review's first row to avoid regrouping the tokens by review.
    is_first = F.zeroifnull("position") == 0
    length = F.col("length")
    counters = {
        "reviews": is_first.cast("int"),
        "empty_reviews": (length == 0).cast("int"),
        "truncated_reviews": (is_first & (length > settings.max_length)).cast("int"),
        "kept_tokens": (length > 0).cast("int"),
        "cut_tokens": is_first.cast("int")
        * F.greatest(length - settings.max_length, F.lit(0)),
    }
    totals = [F.sum(name).alias(name) for name in counters]
    counts = exploded.withColumns(counters)
    if not vocabulary.fits_broadcast:
        counts = counts.groupBy("processed_date", "token").agg(*totals)
    unknown_count = F.expr(
        "sum(if(token_id IS NULL, kept_tokens, 0)) AS unknown_tokens"
    )
    daily = (
        counts.join(vocabulary.for_join(), "token", "left")
        .groupBy("processed_date")
        .agg(*totals, unknown_count)
    )
    return daily.withColumn(
        "unknown_share", F.try_divide("unknown_tokens", "kept_tokens")
    )


def find_frequent_unknown_tokens(
    reviews: DataFrame,
    settings: TextSettings,
    vocabulary: Vocabulary,
    support_denominator: int = 1000,
) -> DataFrame:
    """Return out-of-vocabulary tokens that make up at least ``1 / support_denominator`` of all such occurrences.

    Counts are exact because counting is cheap compared with tokenization. Tokens are aggregated before the
    vocabulary lookup, so the join processes each distinct token once.
    """
    occurrences = reviews.select(
        F.explode(tokens("review", settings.lexicon)).alias("token")
    )
    token_counts = occurrences.groupBy("token").agg(F.count("*").alias("occurrences"))
    # Use a left join and null filter because Catalyst would push an anti join below the aggregation.
    oov_counts = (
        token_counts.join(vocabulary.for_join(), "token", "left")
        .filter("token_id IS NULL")
        .drop("token_id")
    )
    with_total = oov_counts.withColumn(
        "total_unknown", oov_counts.select(F.sum("occurrences")).scalar()
    )
    return with_total.filter(
        F.col("occurrences") * support_denominator >= F.col("total_unknown")
    )
