"""Detect data loss, gaps and silent failures in the scoring stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.cluster import broadcast_if_small, materialize
from aspectflow.functions.clock import floor_minute, floor_month, seconds_between
from aspectflow.models.classifiers import Model
from aspectflow.models.scoring import add_predictions
from aspectflow.operators.messages import extract_topic_reviews
from aspectflow.operators.ranges import running_total
from aspectflow.operators.sequences import merge_spans, with_previous_end
from aspectflow.operators.trends import filter_timestamped
from aspectflow.schema import NOT_MENTIONED, TOPIC_POSITION_COLUMNS, PRED_COLUMNS


def find_missing_results(deliveries: DataFrame, results: DataFrame) -> DataFrame:
    """Return texts published more often than they were stored, matching on text because there is no shared join key.

    Both inputs are unioned into one aggregation, so frequently repeated texts are combined map-side.
    """
    published = extract_topic_reviews(deliveries).select(
        "review", "sent_at", F.lit(True).alias("is_message")
    )
    combined = published.unionByName(results.select("review"), allowMissingColumns=True)
    published_count = F.count("is_message")
    stored_count = F.count("*") - published_count
    counts = combined.groupBy("review").agg(
        published_count.alias("published"),
        stored_count.alias("stored_rows"),
        (published_count - stored_count).alias("missing"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return counts.filter("missing > 0")


def find_lost_messages(deliveries: DataFrame, results: DataFrame) -> DataFrame:
    """Return messages with no stored result. For a text stored n times, the n earliest messages count as matched.

    Both inputs are read once, eagerly. Only texts with fewer results than messages get row numbers, and the
    numbering is range-partitioned so that a frequently repeated text does not end up in a single task.
    """
    digest = F.unhex(F.sha2("review", 256)).alias("digest")
    messages = materialize(
        extract_topic_reviews(deliveries).select("*", digest, F.lit(1).alias("one"))
    )
    combined = messages.select("digest", "one").unionByName(
        results.select(digest), allowMissingColumns=True
    )
    published_count = F.count("one").alias("published")
    stored_count = F.count_if(F.isnull("one")).alias("stored_rows")
    counts = combined.groupBy("digest").agg(published_count, stored_count)
    # Materialize first: Spark applies skew join optimization only if the join's stage has no aggregation.
    mismatches = materialize(counts.filter("published > stored_rows").drop("published"))
    numbered = running_total(
        materialize(messages.join(mismatches, "digest")),
        "digest",
        ["sent_at", *TOPIC_POSITION_COLUMNS],
        "one",
    )
    return numbered.filter("total > stored_rows").select(
        *TOPIC_POSITION_COLUMNS, "review"
    )


def find_offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    offsets = deliveries.groupBy(*TOPIC_POSITION_COLUMNS).agg(
        F.min("sent_at").alias("resumed_at")
    )
    offset_buckets = [F.shiftright("topic_offset", bits) for bits in (12, 28)]
    offset_spans = offsets.withColumn("end", offsets.topic_offset)
    with_previous = with_previous_end(
        offset_spans, "topic_offset", offset_buckets, ["topic_partition"]
    )
    return with_previous.filter("topic_offset > previous + 1").selectExpr(
        "topic_partition",
        "previous + 1 AS first_missing",
        "topic_offset - 1 AS last_missing",
        "topic_offset - previous - 1 AS lost_offsets",
        "resumed_at",
    )


def scoring_outages(results: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Return intervals longer than ``min_minutes`` in which no results were stored.

    An outage cannot fit within a clock minute, so each minute is reduced to its first and last timestamps.
    """
    if min_minutes < 1:
        raise ValueError("an outage lasts at least a minute")
    batches = (
        filter_timestamped(results)
        .groupBy(F.col("processed_at").alias("resumed_at"))
        .agg(F.count("*").alias("resumed_rows"))
    )
    minute_spans = merge_spans(
        batches.withColumn("end", batches.resumed_at),
        "resumed_at",
        [floor_minute("resumed_at")],
    )
    with_previous = with_previous_end(
        minute_spans, "resumed_at", [floor_month("resumed_at")]
    )
    gaps = with_previous.select(
        F.col("previous").alias("stopped_at"),
        "resumed_at",
        seconds_between("previous", "resumed_at").alias("gap_seconds"),
        "resumed_rows",
    )
    return gaps.filter(F.col("gap_seconds") > 60 * min_minutes)


def detect_failed_batches(
    results: DataFrame, model: Model | None, min_rows: int = 5
) -> DataFrame:
    """Return micro-batches in which every prediction is ``NOT_MENTIONED``, a sign of failed inference.

    ``recoverable`` counts the reviews in which ``model`` finds an opinion, and is null if ``model`` is None. Only
    rows from suspect batches are rescored.
    """
    is_blank = F.expr(
        " AND ".join(f"{name} <=> {NOT_MENTIONED}" for name in PRED_COLUMNS)
    )
    batch_aggs = [
        F.count("*").alias("reviews"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ]
    batches = (
        filter_timestamped(results)
        .groupBy("processed_at")
        .agg(*batch_aggs, F.bool_and(is_blank).alias("is_blank"))
    )
    suspect_batches = batches.filter(
        F.col("is_blank") & (F.col("reviews") >= min_rows)
    ).drop("is_blank")
    if model is None:
        return suspect_batches.withColumn("recoverable", F.lit(None).cast("bigint"))
    suspect_timestamps = broadcast_if_small(
        materialize(suspect_batches.select("processed_at"))
    )
    rescored = add_predictions(
        results.filter(is_blank).join(suspect_timestamps, "processed_at"), model
    )
    has_opinion = F.array_max("prediction.codes") > NOT_MENTIONED
    return rescored.groupBy("processed_at").agg(
        *batch_aggs, F.count_if(has_opinion).alias("recoverable")
    )


def compute_control_totals(results: DataFrame) -> DataFrame:
    """Compute daily control totals for a result store, to reconcile it with its source after a load."""
    null_codes = " + ".join(f"int({name} IS NULL)" for name in PRED_COLUMNS)
    code_sum = " + ".join(f"coalesce({name}, 0L)" for name in PRED_COLUMNS)
    day = F.coalesce(F.col("processed_date").cast("string"), F.lit("undated")).alias(
        "processed_date"
    )
    return results.groupBy(day).agg(
        F.count("*").alias("stored_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.octet_length("review")).alias("review_bytes"),
        F.expr(f"sum({null_codes}) AS null_codes"),
        F.expr(f"sum({code_sum}) AS code_sum"),
        F.max("processed_at").alias("last_processed_at"),
    )
