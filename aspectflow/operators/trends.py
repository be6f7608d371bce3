"""Hourly, daily and weekly sentiment trends.

Every report first aggregates the result table into counts per time bucket. Window functions then run over those
counts, so their input size depends on the time range rather than the review volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.functions.clock import (
    to_naive_utc,
    day_of,
    floor_hour,
    epoch_hours,
    format_hour,
    timestamp_ntz_literal,
    utc_now,
)
from aspectflow.operators.dashboard import lookback
from aspectflow.operators.tallies import (
    CODE_COUNTERS,
    COUNTER_CONDITIONS,
    OPINIONS,
    count_by_aspect,
    build_wide_counters,
)
from aspectflow.schema import ASPECTS


def filter_timestamped(results: DataFrame) -> DataFrame:
    """Return the results with a non-null ``processed_at``."""
    return results.filter(F.col("processed_at").isNotNull())


def compute_daily_summary(results: DataFrame) -> DataFrame:
    """Count reviews and opinions per day and aspect, and include each day's maximum id."""
    day = day_of("processed_at").alias("processed_date")
    counts = count_by_aspect(
        filter_timestamped(results), [day], OPINIONS, also=[F.max("id").alias("max_id")]
    )
    return counts.select("processed_date", "aspect", "reviews", *OPINIONS, "max_id")


def sentiment_rollup(results: DataFrame) -> DataFrame:
    """Roll up opinion counts by hour, day and grand total, for each aspect and for ``'all'`` aspects combined."""
    mentions_any = " OR ".join(
        f"pred_{aspect} {COUNTER_CONDITIONS['mentions']}" for aspect in ASPECTS
    )
    hourly_counts = (
        filter_timestamped(results)
        .groupBy(floor_hour("processed_at").alias("hour"))
        .agg(
            *build_wide_counters(OPINIONS),
            F.expr(f"count_if({mentions_any}) AS mentioning"),
        )
    )
    sums = [F.expr(f"sum({name}) AS {name}") for name in hourly_counts.columns[1:]]
    period_counts = (
        hourly_counts.withColumn("day", day_of("hour"))
        .rollup("day", "hour")
        .agg(*sums)
        .filter("reviews > 0")
    )

    def build_counts_struct(
        name: str, aspects: tuple[str, ...], mentions_sql: str
    ) -> str:
        opinion_sums = [
            f"{' + '.join(f'{aspect}_{opinion}' for aspect in aspects)} AS {opinion}"
            for opinion in OPINIONS
        ]
        return f"struct('{name}' AS aspect, reviews, {mentions_sql} AS mentioning_reviews, {', '.join(opinion_sums)})"

    structs = [
        build_counts_struct(
            a, (a,), " + ".join(f"{a}_{opinion}" for opinion in OPINIONS)
        )
        for a in ASPECTS
    ]
    structs.append(build_counts_struct("all", ASPECTS, "mentioning"))
    is_hour = F.col("hour").isNotNull()
    is_day = F.col("day").isNotNull()
    return period_counts.select(
        F.when(is_hour, "hour").when(is_day, "day").otherwise("total").alias("grain"),
        F.when(is_hour, format_hour("hour"))
        .when(is_day, F.col("day").cast("string"))
        .otherwise("all")
        .alias("period"),
        F.expr(f"inline(array({', '.join(structs)}))"),
    )


def week_over_week_complaints(results: DataFrame) -> DataFrame:
    """Compute the negative share of mentions per week and aspect, with its week-over-week change and rank."""
    week_start = F.date_sub(
        day_of("processed_at"), F.weekday(day_of("processed_at"))
    ).alias("week_start")
    weekly_counts = count_by_aspect(
        filter_timestamped(results), [week_start], ["mentions", "negative"]
    ).drop("reviews")
    previous_week_window = (
        Window.partitionBy("aspect")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc_nulls_last("negative_share")
    )
    return (
        weekly_counts.withColumn("negative_share", F.try_divide("negative", "mentions"))
        .withColumn(
            "previous_share", F.max("negative_share").over(previous_week_window)
        )
        .withColumn("share_change", F.col("negative_share") - F.col("previous_share"))
        .withColumn(
            "complaint_rank",
            F.when(F.col("negative_share").isNotNull(), F.rank().over(rank_window)),
        )
    )


def rolling_net_sentiment(
    results: DataFrame,
    hours: int = 720,
    window_hours: int = 24,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute (positive - negative) / mentions over a trailing window.

    Reports each of the last ``hours`` complete hours, including those with no data.
    """
    end_time = to_naive_utc(as_of or utc_now()).replace(
        minute=0, second=0, microsecond=0
    )
    counters = ["mentions", "positive", "negative"]
    one_hour = F.expr("INTERVAL 1 HOUR")
    recent_results = lookback(results, hours + window_hours - 1, end_time).filter(
        F.col("processed_at") < timestamp_ntz_literal(end_time)
    )
    hourly_counts = count_by_aspect(
        recent_results,
        [(floor_hour("processed_at") + one_hour).alias("hour_end")],
        counters,
    ).drop("reviews")
    time_spine = results.sparkSession.range(hours).select(
        (
            timestamp_ntz_literal(end_time - timedelta(hours=hours - 1))
            + F.col("id") * one_hour
        ).alias("hour_end"),
        F.lit(True).alias("is_reported"),
        F.explode(F.lit(list(ASPECTS))).alias("aspect"),
        *(F.lit(0).alias(counter) for counter in counters),
    )
    trailing_window = (
        Window.partitionBy("aspect")
        .orderBy(epoch_hours("hour_end"))
        .rangeBetween(1 - window_hours, 0)
    )
    return (
        time_spine.unionByName(hourly_counts, allowMissingColumns=True)
        .withColumns(
            {counter: F.sum(counter).over(trailing_window) for counter in counters}
        )
        .filter("is_reported")
        .select(
            "hour_end",
            "aspect",
            *counters,
            F.expr("try_divide(positive - negative, mentions) AS net_sentiment"),
        )
    )


def prediction_drift(
    results: DataFrame, labelled_reviews: DataFrame, threshold: float = 0.2
) -> DataFrame:
    """Compute the population stability index (PSI) of predictions against training labels, per day and aspect.

    Add-one smoothing keeps the index finite when a code is missing from either distribution.
    """
    counters = list(CODE_COUNTERS.values())
    valid_count_sql = " + ".join(counters)

    def build_distribution(alias: str) -> str:
        return f"array({', '.join(f'({counter} + 1) / ({valid_count_sql} + {len(counters)})' for counter in counters)}) AS {alias}"

    daily_counts = count_by_aspect(
        filter_timestamped(results),
        [day_of("processed_at").alias("processed_date")],
        counters,
    )
    observed = daily_counts.selectExpr(
        "processed_date",
        "aspect",
        f"{valid_count_sql} AS reviews",
        build_distribution("p"),
    ).filter("reviews > 0")
    # Broadcast the label distribution, which has only one row per aspect.
    expected = F.broadcast(
        count_by_aspect(labelled_reviews, [], counters, prefix="label").selectExpr(
            "aspect", build_distribution("q")
        )
    )
    psi = F.expr(
        " + ".join(
            f"(p[{i}] - q[{i}]) * ln(p[{i}] / q[{i}])" for i in range(len(counters))
        )
    )
    return observed.join(expected, "aspect").select(
        "processed_date",
        "aspect",
        "reviews",
        psi.alias("drift"),
        (psi > threshold).alias("is_drifted"),
    )
