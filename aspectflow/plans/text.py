"""Text preprocessing plans: normalisation, tokenisation, vocabularies, id sequences and label encoding."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import new_work_dir
from aspectflow.functions.lexicon import Lexicon
from aspectflow.jobs.training import export_training_set
from aspectflow.models import features
from aspectflow.models.store import ModelStore
from aspectflow.operators import corpus
from aspectflow.plans.defaults import NETWORK
from aspectflow.sources.tables import read_table, read_repartitioned_table
from aspectflow.training import examples

# A small lexicon for mixed English, German, French and Spanish text.
WESTERN_EUROPEAN = Lexicon(
    alphabet=string.ascii_lowercase + "äöüßçéèêíóñ",
    slang={"u": "you", "und": "and", "et": "and", "er": "he", "he": "that_person"},
    stopwords=("the", "of", "and", "to", "in", "a", "de", "la", "le", "der", "die"),
)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the training reviews and split them into words, dropping characters outside the alphabet."""
    return corpus.clean_texts(
        read_repartitioned_table(spark, data_dir, "train_reviews"), "review_id"
    )


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the stored reviews for model input: clean the text, expand slang and remove stopwords."""
    return corpus.normalize_texts(
        read_repartitioned_table(spark, data_dir, "scored_reviews"), "id"
    )


def normalize_with_custom_lexicon(
    spark: SparkSession, data_dir: str, lexicon: Lexicon = WESTERN_EUROPEAN
) -> DataFrame:
    """Normalise documents in other languages using a custom alphabet, slang mapping and stopword list."""
    return corpus.normalize_texts(
        read_repartitioned_table(spark, data_dir, "documents"),
        "doc_id",
        "text",
        lexicon,
    )


def trace_text_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of each normalisation step for every test review, to help debug model input."""
    return corpus.trace_text_steps(
        read_repartitioned_table(spark, data_dir, "test_reviews"), "review_id"
    )


def lexicon_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches of each slang and stopword rule in the stored reviews."""
    return corpus.lexicon_rule_usage(
        read_repartitioned_table(spark, data_dir, "scored_reviews")
    )


def vocabulary_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each saved model's token list to a token-to-id lookup table."""
    return features.vocabulary_table(read_table(spark, data_dir, "model_artifacts"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled reviews by id into roughly 80% training and 20% validation."""
    return examples.holdout_split(
        read_table(spark, data_dir, "train_reviews").select("review_id")
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary from the most frequent tokens in the training split."""
    train_df = examples.filter_training_split(
        read_repartitioned_table(spark, data_dir, "train_reviews")
    )
    return features.fit_vocabulary(features.TextSettings().with_tokens(train_df))


def encode_review_ids(
    spark: SparkSession, data_dir: str, model_path: str = NETWORK
) -> DataFrame:
    """Encode the test reviews as fixed-length token id sequences for the served network."""
    encoder = ModelStore.from_tables(spark, data_dir).encoder(model_path)
    reviews = (
        read_repartitioned_table(spark, data_dir, "test_reviews")
        .select("review_id", "review")
        .filter(F.lit(encoder.exists))
    )
    return corpus.encode_sequences(reviews, encoder.text, encoder.vocabulary).drop(
        "review"
    )


def encode_label_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training labels as class indices and one-hot targets."""
    return examples.build_label_targets(read_table(spark, data_dir, "train_reviews"))


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export network training data: id sequences and classes for both splits, plus the vocabulary and settings."""
    output = output or new_work_dir(spark, "training-set")
    return export_training_set(
        read_repartitioned_table(spark, data_dir, "train_reviews"), output
    )
