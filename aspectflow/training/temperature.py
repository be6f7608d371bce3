"""Calibrate probabilities with temperature scaling, using one temperature per model and aspect (Guo et al., 2017)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import cached, fits_broadcast, materialize
from aspectflow.operators.metrics import MIN_PROBABILITY
from aspectflow.schema import CODES

MIN_TEMPERATURE, MAX_TEMPERATURE = 0.1, 10.0

_GRID_STEPS = 16

# One column for each of the three incorrect codes: its log-probability minus that of the true label.
_MARGINS = [f"margin_{offset}" for offset in range(1, len(CODES))]


def _margins() -> list[Column]:
    def get_clipped_probability(label_offset: int) -> Column:
        class_index = (F.col("label") + 1 + label_offset) % len(CODES)
        return F.greatest(F.get("probabilities", class_index), F.lit(MIN_PROBABILITY))

    return [
        F.ln(get_clipped_probability(offset) / get_clipped_probability(0)).alias(name)
        for offset, name in enumerate(_MARGINS, 1)
    ]


def _odds(temperature: Column | float) -> list[Column]:
    return [F.exp(F.col(margin) / temperature) for margin in _MARGINS]


def _loss(temperature: Column | float) -> Column:
    return F.avg(F.log1p(sum(_odds(temperature))))


def _narrow_search_interval(
    margins_df: DataFrame, keys: list[str], factor: float
) -> DataFrame:
    """Evaluate the temperature grid ``low * factor^k`` in one pass and select the interval where the loss starts to rise.

    Return the interval's lower bound, ``low``, and the interpolated ``temperature`` at which the slope is zero.
    """
    odds = _odds(F.col("low") * F.col("multiple"))
    # The derivative of the loss with respect to the temperature, up to a positive factor.
    slope = -F.sum(
        sum(F.col(margin) * class_odds for margin, class_odds in zip(_MARGINS, odds))
        / (1 + sum(odds))
    )
    return (
        margins_df.withColumn(
            "multiple",
            F.explode(F.lit([factor**step for step in range(_GRID_STEPS + 1)])),
        )
        .groupBy(*keys, "low", "multiple")
        .agg(slope.alias("slope"))
        .groupBy(*keys, "low")
        .agg(
            F.expr("sort_array(collect_list(struct(multiple, slope))).slope AS slopes")
        )
        .withColumn(
            "step",
            F.size(
                F.filter(F.slice("slopes", 2, _GRID_STEPS - 1), lambda value: value < 0)
            ),
        )
        .withColumns(
            {"before": F.expr("slopes[step]"), "after": F.expr("slopes[step + 1]")}
        )
        .withColumn(
            "within",
            F.expr("if(before >= 0, 0, if(after <= 0, 1, before / (before - after)))"),
        )
        .select(
            *keys,
            (F.col("low") * factor ** F.col("step")).alias("low"),
            F.least(
                F.col("low") * factor ** F.expr("step + within"), F.lit(MAX_TEMPERATURE)
            ).alias("temperature"),
        )
    )


def fit_temperatures(
    pairs_df: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Return the temperature that minimises cross-entropy per group and aspect, with the loss before and after scaling.

    The loss is unimodal, so a two-pass coarse-to-fine grid search finds the minimum for all groups at once. A third
    pass evaluates the loss. The temperature defaults to 1 unless the fitted value gives a strictly lower loss.
    """
    keys = [*keys, "aspect"]
    factor = (MAX_TEMPERATURE / MIN_TEMPERATURE) ** (1 / _GRID_STEPS)
    with cached(pairs_df.select(*keys, *_margins())) as margins_df:
        coarse_df = materialize(
            _narrow_search_interval(
                margins_df.withColumn("low", F.lit(MIN_TEMPERATURE)), keys, factor
            )
        )
        # The coarse and fine results both have one row per group, so one broadcast size check covers both joins.
        join_hint = "broadcast" if fits_broadcast(coarse_df) else "merge"
        fine_df = _narrow_search_interval(
            margins_df.join(coarse_df.hint(join_hint), keys),
            keys,
            factor ** (1 / _GRID_STEPS),
        )
        losses_df = (
            margins_df.join(fine_df.hint(join_hint), keys)
            .groupBy(*keys, "temperature")
            .agg(
                F.count("*").alias("pairs"),
                _loss(1.0).alias("before"),
                _loss(F.col("temperature")).alias("after"),
            )
        )
        result_exprs = [
            "if(after < before, temperature, 1) AS temperature",
            "before AS loss_before",
        ]
        return materialize(
            losses_df.selectExpr(
                *keys, "pairs", *result_exprs, "least(before, after) AS loss_after"
            )
        )
