"""Score batch or streaming DataFrames that have a ``review`` column.

Text is tokenized in the JVM. A model that fits in memory is then broadcast and applied to Arrow batches, so that
scoring is a single map stage. A weight table too large to broadcast is joined to the features instead.
"""

import functools
import itertools
from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import join_skewed_keys, share
from aspectflow.functions.codes import (
    decode_scores,
    expand_predictions,
    explode_aspects,
)
from aspectflow.models.batches import UNKNOWN_ID, TokenIdBatch, pack_features
from aspectflow.models.classifiers import (
    OUTPUT_SHAPE,
    N_OUTPUTS,
    LinearModel,
    Model,
    ModelLoadError,
    NetworkModel,
    WeightTable,
    to_arrow_lists,
    fill_untrained_bias,
)
from aspectflow.models.features import explode_tokens, add_row_key

OnError = Literal["raise", "fallback"]

_PREDICTION = "struct<codes: array<int>, probs: array<array<double>>, error: string>"

# Chunk size in fallback mode, which caps the number of reviews retried after a single failure.
_FALLBACK_CHUNK_ROWS = 32


@functools.lru_cache(maxsize=2)
def _get_model_broadcast(
    context: SparkContext, model: LinearModel | NetworkModel
) -> Broadcast:
    """Return a cached broadcast, so a stream sends and initializes its model once rather than per micro-batch."""
    return share(context, model)


def _argmax_codes(scores: np.ndarray) -> np.ndarray:
    return scores.argmax(axis=-1).astype(np.int32) - 1


def _iter_scores_with_errors(
    model: LinearModel | NetworkModel, batch: TokenIdBatch
) -> Iterator[tuple[np.ndarray, str | None]]:
    """Yield ``(scores, error)`` for each review, retrying reviews individually if the batch fails.

    A failed review gets zero scores, which decode to "not mentioned".
    """
    try:
        yield from zip(model.scores(batch), itertools.repeat(None))
    except (ModelLoadError, ImportError, MemoryError):
        raise
    except Exception as error:
        if len(batch) == 1:
            yield np.zeros(OUTPUT_SHAPE), f"{type(error).__name__}: {error}"
        else:
            for review in batch.chunks(1):
                yield from _iter_scores_with_errors(model, review)


def _scores_with_fallback(
    model: LinearModel | NetworkModel, batch: TokenIdBatch
) -> tuple[np.ndarray, list[str | None]]:
    """Score a batch in chunks and return the scores and per-review errors in input order.

    Networks mostly fail on ids outside their embedding table, so sorting by maximum id groups failures together.
    """
    order = np.argsort(batch.max_of(batch.ids))
    chunks = TokenIdBatch.from_arrow(batch.to_arrow().take(order)).chunks(
        _FALLBACK_CHUNK_ROWS
    )
    results = [
        result for chunk in chunks for result in _iter_scores_with_errors(model, chunk)
    ]
    scores, errors = zip(*(results[index] for index in np.argsort(order)))
    return np.array(scores), list(errors)


def predict_packed(
    spark: SparkSession,
    model: LinearModel | NetworkModel,
    features: Column,
    probabilities: bool = False,
    on_error: OnError = "raise",
) -> Column:
    """Score packed features with an in-memory model, returning the struct described in ``add_predictions``."""
    model_broadcast = _get_model_broadcast(spark.sparkContext, model)

    @F.arrow_udf(_PREDICTION)
    def predict_batch(packed: pa.Array) -> pa.Array:
        local_model = model_broadcast.value
        # Boilerplate reviews are common, so score each distinct feature list only once per batch.
        encoded = packed.dictionary_encode()
        batch = TokenIdBatch.look_up(encoded.dictionary, local_model.vocab)
        if on_error == "fallback":
            scores, errors = _scores_with_fallback(local_model, batch)
        else:
            scores = local_model.scores(batch)
            errors = [None] * len(batch)
        codes = to_arrow_lists(_argmax_codes(scores))
        if probabilities:
            probs = to_arrow_lists(local_model.probabilities(scores))
        else:
            probs = pa.nulls(len(batch), pa.list_(pa.list_(pa.float64())))
        fields = [codes, probs, pa.array(errors, pa.string())]
        return pa.StructArray.from_arrays(fields, ["codes", "probs", "error"]).take(
            encoded.indices
        )

    return predict_batch(features)


def _softmax(scores: Column) -> Column:
    exp_scores = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    return F.transform(
        exp_scores,
        lambda value: value
        / F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x),
    )


def _predict_by_join(df: DataFrame, model: WeightTable) -> DataFrame:
    """Add ``prediction`` by joining the exploded ``features`` to the weight table and summing per row."""
    keyed_df = add_row_key(df)
    weights = model.table.select("token", "token_id", "weights")
    weight_sums = (
        join_skewed_keys(
            explode_tokens(keyed_df, "features", ["row_key"]), weights, ["token"]
        )
        .groupBy("row_key")
        .agg(
            F.count("*").alias("known"),
            F.array(
                *(F.expr(f"sum(weights[{output}])") for output in range(N_OUTPUTS))
            ).alias("sums"),
        )
    )
    unknown_row = weights.filter(F.col("token_id") == UNKNOWN_ID).first()
    unknown_weights = unknown_row.weights if unknown_row else [0.0] * N_OUTPUTS
    unknown_count = F.size("features") - F.coalesce("known", F.lit(0))
    flat_scores = [
        F.expr(f"coalesce(sums[{output}], 0)")
        + unknown_count * unknown_weights[output]
        + bias
        for output, bias in enumerate(fill_untrained_bias(model.bias).tolist())
    ]
    scores = F.array(
        *(
            F.array(*flat_scores[start : start + OUTPUT_SHAPE[1]])
            for start in range(0, N_OUTPUTS, OUTPUT_SHAPE[1])
        )
    )
    prediction = F.struct(
        decode_scores("scores"), F.transform("scores", _softmax), F.lit(None)
    ).cast(_PREDICTION)
    scored_df = (
        keyed_df.join(weight_sums, "row_key", "left")
        .withColumn("scores", scores)
        .withColumn("prediction", prediction)
    )
    return scored_df.drop("row_key", "known", "sums", "scores")


def add_predictions(
    reviews: DataFrame,
    model: Model | None,
    probabilities: bool = False,
    on_error: OnError = "raise",
) -> DataFrame:
    """Add ``tokens`` and ``prediction``, a struct of ``codes``, ``probs`` (if requested) and ``error``.

    With ``on_error="fallback"``, a review that fails inference gets "not mentioned" for every aspect and the error
    message; other reviews are unaffected. Returns an empty DataFrame if ``model`` is None.
    """
    if on_error not in ("raise", "fallback"):
        raise ValueError(f"on_error must be 'raise' or 'fallback', not {on_error!r}")
    if model is None:
        null_columns = {
            "tokens": F.lit(None).cast("array<string>"),
            "prediction": F.lit(None).cast(_PREDICTION),
        }
        return reviews.filter(F.lit(False)).withColumns(null_columns)
    features_df = model.text.with_features(model.text.with_tokens(reviews))
    if isinstance(model, WeightTable):
        return _predict_by_join(features_df, model).drop("features")
    prediction = predict_packed(
        features_df.sparkSession,
        model,
        pack_features("features"),
        probabilities,
        on_error,
    )
    return features_df.withColumn("prediction", prediction).drop("features")


def score_reviews(
    reviews: DataFrame, model: Model | None, on_error: OnError = "raise"
) -> DataFrame:
    """Add the eight ``pred_`` columns, plus ``error_message`` when ``on_error="fallback"``."""
    error_columns = (
        [F.col("prediction.error").alias("error_message")]
        if on_error == "fallback"
        else []
    )
    scored_df = add_predictions(reviews, model, on_error=on_error)
    return scored_df.select(
        *reviews.columns, *expand_predictions("prediction.codes"), *error_columns
    )


def predict_aspect_probabilities(
    reviews: DataFrame, model: Model | None, key: str = "review_id"
) -> DataFrame:
    """Return one row per review and aspect, with its four ``probabilities`` and the most likely code, ``pred``."""
    exploded_aspects = explode_aspects(
        probabilities="prediction.probs", pred="prediction.codes"
    )
    return add_predictions(reviews, model, probabilities=True).select(
        key, exploded_aspects
    )


def _predict_codes_per_model(
    spark: SparkSession, models: Sequence[LinearModel | NetworkModel], features: Column
) -> Column:
    """Score the same packed features with each in-memory model, returning one array of codes per model."""
    models_broadcast = share(spark.sparkContext, models)

    @F.arrow_udf("array<array<int>>")
    def predict_batch(packed: pa.Array) -> pa.Array:
        encoded = packed.dictionary_encode()
        scores = (
            model.scores(TokenIdBatch.look_up(encoded.dictionary, model.vocab))
            for model in models_broadcast.value
        )
        return to_arrow_lists(
            np.stack([_argmax_codes(model_scores) for model_scores in scores], axis=1)
        ).take(encoded.indices)

    return predict_batch(features)


def predict_with_models(reviews: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add ``codes``, a map from each model's name to its eight codes, in one pass over the reviews.

    Models with the same lexicon share tokenization, and in-memory models with the same text settings share a UDF call.
    """
    sorted_names = sorted(
        models,
        key=lambda name: (repr(models[name].text.lexicon), repr(models[name].text)),
    )
    df, lexicon, codes = reviews, None, {}
    for group_index, (text_settings, group) in enumerate(
        itertools.groupby(sorted_names, lambda name: models[name].text)
    ):
        if text_settings.lexicon != lexicon:
            df = text_settings.with_tokens(df)
            lexicon = text_settings.lexicon
        df = text_settings.with_features(df)
        in_memory_models = []
        for name in group:
            if isinstance(models[name], WeightTable):
                df = _predict_by_join(df, models[name]).withColumnRenamed(
                    "prediction", f"joined_{len(codes)}"
                )
                codes[name] = F.col(f"joined_{len(codes)}.codes")
            else:
                codes[name] = F.col(f"group_{group_index}")[len(in_memory_models)]
                in_memory_models.append(models[name])
        if in_memory_models:
            df = df.withColumn(
                f"group_{group_index}",
                _predict_codes_per_model(
                    df.sparkSession, in_memory_models, pack_features("features")
                ),
            )
    codes_by_model = F.map_from_arrays(F.lit(list(codes)), F.array(*codes.values()))
    return df.select(
        *reviews.columns, codes_by_model.cast("map<string, array<int>>").alias("codes")
    )
