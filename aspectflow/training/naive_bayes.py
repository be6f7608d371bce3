"""Multinomial naive Bayes for all eight aspects at once, fitted in closed form from token counts."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import materialize
from aspectflow.models.classifiers import (
    OUTPUT_SHAPE,
    N_OUTPUTS,
    LinearModel,
    WeightTable,
)
from aspectflow.models.features import (
    VOCABULARY_SIZE,
    TextSettings,
    explode_tokens,
    rank_vocabulary,
)
from aspectflow.models.scoring import predict_aspect_probabilities
from aspectflow.schema import ASPECTS, CODES, LABEL_COLUMNS, require_labels
from aspectflow.training.examples import label_counters, compute_log_priors


def fit_naive_bayes(
    train_df: DataFrame,
    text: TextSettings = TextSettings(),
    smoothing: float = 1.0,
    vocab_size: int = VOCABULARY_SIZE,
) -> WeightTable:
    """Fit naive Bayes on all input reviews. The result also stores each token's ``occurrences`` per aspect and code.

    A single aggregation by token produces both the vocabulary and the class counts. Vocabulary frequencies use the
    full text of each review, while class counts use only the first ``max_length`` tokens.
    """
    if text.word_pairs or text.binary:
        raise ValueError("naive Bayes is fitted on plain token counts")
    tokens_df = explode_tokens(
        text.with_tokens(require_labels(train_df)), "tokens", LABEL_COLUMNS
    )
    masked_labels = {
        name: F.expr(f"if(position < {text.max_length:d}, {name}, NULL)")
        for name in LABEL_COLUMNS
    }
    counts_df = (
        tokens_df.withColumns(masked_labels).groupBy("token").agg(*label_counters())
    )
    vocab_df = materialize(
        rank_vocabulary(counts_df.toDF("token", "freq", "occurrences"), vocab_size)
    )

    totals_sql = ", ".join(
        f"sum(occurrences[{output}] + double({smoothing}))"
        for output in range(N_OUTPUTS)
    )
    weights = F.zip_with(
        "occurrences", "totals", lambda count, total: F.ln((count + smoothing) / total)
    )
    with_totals_df = vocab_df.withColumn(
        "totals", vocab_df.selectExpr(f"array({totals_sql})").scalar()
    )
    log_priors = compute_log_priors(
        np.array(train_df.agg(*label_counters()).first().counts)
    )
    return WeightTable(
        text,
        with_totals_df.select(
            "token_id", "token", weights.alias("weights"), "occurrences"
        ),
        log_priors,
    )


def list_weights(model: WeightTable) -> DataFrame:
    """Explode a fitted model's weights into one row per aspect, trained code and token."""
    aspects = F.lit([aspect for aspect in ASPECTS for _ in CODES])
    codes = F.lit(list(CODES * len(ASPECTS)))
    outputs = F.inline(
        F.arrays_zip(
            aspects, codes, "occurrences", "weights", F.lit(model.bias.tolist())
        )
    )
    value_columns = ["occurrences", "log_likelihood", "log_prior"]
    exploded_df = model.table.select(
        "token", outputs.alias("aspect", "code", *value_columns)
    )
    return exploded_df.filter(F.col("log_prior") > -np.inf).select(
        "aspect", "code", "token", *value_columns
    )


def classify(reviews_df: DataFrame, model: LinearModel | WeightTable) -> DataFrame:
    """Return the predicted code and its posterior probability for each review and trained aspect."""
    trained_aspects = [
        aspect
        for aspect, priors in zip(ASPECTS, model.bias.reshape(OUTPUT_SHAPE))
        if np.isfinite(priors).any()
    ]
    predictions_df = predict_aspect_probabilities(reviews_df, model).filter(
        F.col("aspect").isin(trained_aspects)
    )
    return predictions_df.select(
        "review_id", "aspect", "pred", F.array_max("probabilities").alias("confidence")
    )
