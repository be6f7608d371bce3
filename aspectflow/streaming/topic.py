"""Streaming jobs that monitor, deduplicate and aggregate the review topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aspectflow.cluster import cached
from aspectflow.functions.clock import floor_hour, epoch_hours, floor_month
from aspectflow.models.classifiers import Model
from aspectflow.models.scoring import score_reviews
from aspectflow.operators.messages import decode_messages, extract_topic_reviews
from aspectflow.operators.tallies import OPINIONS, count_by_aspect
from aspectflow.schema import MESSAGES_SCHEMA, TOPIC_POSITION_COLUMNS, RESULTS_SCHEMA
from aspectflow.sources.keyed import IdempotentTable, open_message_table
from aspectflow.sources.snapshots import SnapshotTable, sum_by, upsert_by
from aspectflow.streaming.runtime import StreamRun, is_batch_merged

# Offset blocks are stored and rewritten in partitions of 2^10 blocks.
_BLOCK_GROUP_BITS = 10


def maintain_event_time_sentiment(
    messages_df: DataFrame, model: Model, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Score the topic and maintain hourly opinion counts by event time, including arbitrarily late reviews.

    Processed offsets are logged to an auxiliary table after the counts are merged. If a failure occurs between the
    two writes, the replayed batch skips the merge and only updates the log.
    """
    offset_log = open_message_table(table.spark, f"{table.path}/counted")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(extract_topic_reviews(batch_df)) as reviews_df, cached(
            offset_log.unseen(reviews_df)
        ) as new_reviews_df:
            if not is_batch_merged(table, batch_id):
                counts_df = count_by_aspect(
                    score_reviews(new_reviews_df, model),
                    [floor_hour("sent_at").alias("hour_start")],
                    OPINIONS,
                )
                table.merge(
                    counts_df,
                    sum_by("hour_start", "aspect"),
                    floor_month("hour_start"),
                    batch_id=batch_id,
                )
            offset_log.insert(new_reviews_df)

    return run.start(messages_df, write_batch)


def open_send_log(spark: SparkSession, path: str) -> IdempotentTable:
    """Open the log of sent reviews, keyed by ``sent_at`` and review text."""
    log_schema = StructType(
        [
            MESSAGES_SCHEMA["sent_at"],
            RESULTS_SCHEMA["review"],
            *(MESSAGES_SCHEMA[name] for name in TOPIC_POSITION_COLUMNS),
        ]
    )
    return IdempotentTable(
        spark, path, log_schema, ["sent_at", "review"], bucket=epoch_hours("sent_at")
    )


def drop_resends(
    messages_df: DataFrame, send_log: IdempotentTable, run: StreamRun
) -> StreamingQuery:
    """Deduplicate by ``sent_at`` and review text, appending each review with its first-seen topic position.

    Duplicates can arrive arbitrarily late, so a state store could never evict a key. Instead, each batch is
    anti-joined against the output table, scanning only the time range that the batch covers.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        first_positions_df = batch_df.groupBy("sent_at", "review").agg(
            F.min(F.struct(*TOPIC_POSITION_COLUMNS)).alias("position")
        )
        with cached(
            first_positions_df.select("sent_at", "review", "position.*")
        ) as deduplicated_df:
            send_log.append(deduplicated_df)

    return run.start(
        decode_messages(messages_df)
        .filter("status = 'ok'")
        .select(*send_log.schema.names),
        write_batch,
    )


def maintain_topic_health(
    messages_df: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Maintain per-partition counts of messages, redeliveries, unreadable messages and missing offsets.

    Offsets are tracked in bitmap blocks of 32,768, which costs two bits per message and spreads a skewed partition
    over many keys. Per-block metrics are stored in an auxiliary table and rolled up by topic partition.
    """
    block_table = SnapshotTable(table.spark, f"{table.path}/blocks")
    bit_position = F.bitmap_bit_position("topic_offset")
    block_metrics_df = (
        decode_messages(messages_df)
        .groupBy(
            "topic_partition", F.bitmap_bucket_number("topic_offset").alias("block")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.bitmap_count(F.bitmap_construct_agg(bit_position)).alias("messages"),
            F.bitmap_count(
                F.bitmap_construct_agg(F.when(F.col("review").isNull(), bit_position))
            ).alias("rejected"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.max("sent_at").alias("latest_sent_at"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # The bitmap aggregation emits sorted rows, and Spark cannot cache a micro-batch that carries a sort order.
        unsorted_df = batch_df.repartition("block")
        block_table.merge(
            unsorted_df,
            upsert_by("topic_partition", "block"),
            F.shiftright("block", _BLOCK_GROUP_BITS),
        )
        agg_exprs = [
            "sum(deliveries) AS deliveries",
            "sum(messages) AS messages",
            "sum(deliveries - messages) AS redeliveries",
            "sum(rejected) AS rejected",
            "min(first_offset) AS first_offset",
            "max(last_offset) AS last_offset",
            "max(last_offset) - min(first_offset) + 1 - sum(messages) AS lost_offsets",
            "max(latest_sent_at) AS latest_sent_at",
        ]
        table.replace(
            block_table.read().groupBy("topic_partition").agg(*map(F.expr, agg_exprs))
        )

    return run.start(block_metrics_df, write_batch, "update", large_state=True)
