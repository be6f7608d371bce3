"""Serialize reviews to topic messages and deserialize them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.functions.clock import timestamp_ntz_literal
from aspectflow.functions.messages import encode_message, message_id, parse_message


def encode_messages(reviews: DataFrame) -> DataFrame:
    """Serialize each review to a ``payload``, dropping labels and all other columns."""
    return reviews.select(encode_message("review").alias("payload"))


def decode_messages(deliveries: DataFrame) -> DataFrame:
    """Add the parsed ``review`` and a ``status`` (``ok`` or the failure reason). Supports streaming DataFrames."""
    # The generator blocks predicate pushdown, so downstream filters on the review do not parse the payload again.
    parsed = deliveries.withColumn(
        "message", F.explode(F.array(parse_message(F.col("payload"))))
    )
    status = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "no_payload")
        .when(F.col("message").isNull(), "not_object")
        .when(F.col("message.review").isNull(), "no_review")
        .otherwise("ok")
    )
    return parsed.select(*deliveries.columns, status.alias("status"), "message.review")


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate and decode messages. Redelivered rows are identical, which allows map-side deduplication."""
    return decode_messages(deliveries.distinct())


def extract_topic_reviews(deliveries: DataFrame) -> DataFrame:
    """Return the distinct messages that contain a review."""
    return (
        deduplicate_messages(deliveries)
        .filter(F.col("review").isNotNull())
        .drop("payload", "status")
    )


def add_result_metadata(messages: DataFrame, processed_at: datetime) -> DataFrame:
    """Add the result table's ``id`` and ``processed_at``."""
    row_id = message_id(F.col("topic_partition"), F.col("topic_offset"))
    return messages.withColumns(
        {"id": row_id, "processed_at": timestamp_ntz_literal(processed_at)}
    )
