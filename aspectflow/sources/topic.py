"""The review topic, backed by Kafka or a Parquet directory. Both return messages as ``MESSAGES_SCHEMA`` rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from aspectflow.functions.clock import timestamp_ntz_literal, utc_now
from aspectflow.functions.messages import MAX_TOPIC_PARTITIONS
from aspectflow.schema import MESSAGES_SCHEMA, table_schema
from aspectflow.sources import files
from aspectflow.sources.tables import stream_parquet

# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_ROW_NUMBER_BITS = 33

_END_OFFSETS_SCHEMA = table_schema(
    file_name=StringType(), topic_partition=IntegerType(), next_offset=LongType()
)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to ``MESSAGES_SCHEMA``, with the record timestamp in UTC."""
    return records_df.selectExpr(
        "partition AS topic_partition",
        "offset AS topic_offset",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(timestamp) * INTERVAL '0.000001' SECOND AS sent_at",
        "value AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are passed to the connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish the ``payload`` column as keyless messages, from all tasks in parallel."""
        writer = payloads_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        )
        writer.options(
            **{
                "kafka.bootstrap.servers": self.servers,
                "topic": self.name,
                **self.options,
            }
        ).save()

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most ``max_per_batch`` messages per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(max_per_batch)
        )
        return from_kafka_records(reader.load())

    def source_options(self, max_per_batch: int | None = None) -> dict[str, str]:
        """Return the Kafka source options. Offsets removed by retention are skipped instead of failing the query."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **(
                {}
                if max_per_batch is None
                else {"maxOffsetsPerTrigger": str(max_per_batch)}
            ),
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic dump, or a directory that emulates a topic without a broker. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str

    def publish(self, payloads_df: DataFrame) -> None:
        """Append the ``payload`` column. Each task writes one topic partition, starting at its next offset."""
        messages_df = payloads_df.coalesce(MAX_TOPIC_PARTITIONS).select(
            F.spark_partition_id().alias("topic_partition"),
            F.monotonically_increasing_id()
            .bitwiseAND(2**_ROW_NUMBER_BITS - 1)
            .alias("topic_offset"),
            timestamp_ntz_literal(utc_now()).alias("sent_at"),
            "payload",
        )
        if files.exists(self.spark, self.path):
            # Safe to broadcast: at most MAX_TOPIC_PARTITIONS rows.
            messages_df = messages_df.join(
                F.broadcast(self._next_offsets()), "topic_partition", "left"
            )
            messages_df = messages_df.withColumn(
                "topic_offset", F.expr("topic_offset + coalesce(next_offset, 0)")
            )
        files.append_parquet(messages_df.select(*MESSAGES_SCHEMA.names), self.path)

    def read(self) -> DataFrame:
        """Read all messages, including redeliveries."""
        return self.spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)

    def stream(self, max_per_batch: int | None = None) -> DataFrame:
        """Stream from the oldest file, with at most ``max_per_batch`` files per micro-batch."""
        return stream_parquet(self.spark, self.path, MESSAGES_SCHEMA, max_per_batch)

    def _next_offsets(self) -> DataFrame:
        """Return the next offset for each topic partition.

        Each file is scanned once and its end offsets are recorded in a hidden log. Log entries remain after the files
        are deleted, so offsets and the result ids derived from them are never reused.
        """
        log_path = f"{self.path}/_log/ends"
        reader = self.spark.read.schema(_END_OFFSETS_SCHEMA)
        files.ensure_directory(self.spark, log_path)
        # Collects one name per file, comparable in size to a directory listing.
        logged_files = {
            row.file_name
            for row in reader.parquet(log_path).select("file_name").distinct().collect()
        }
        if new_paths := [
            path
            for path in files.get_input_paths(self.read())
            if path.rpartition("/")[2] not in logged_files
        ]:
            messages_df = (
                self.spark.read.schema(MESSAGES_SCHEMA)
                .parquet(*new_paths)
                .select("*", "_metadata.file_name")
            )
            next_offset = (F.max("topic_offset") + 1).alias("next_offset")
            files.append_parquet(
                messages_df.groupBy("file_name", "topic_partition").agg(next_offset),
                log_path,
            )
        return (
            reader.parquet(log_path)
            .groupBy("topic_partition")
            .agg(F.max("next_offset").alias("next_offset"))
        )


Topic = KafkaTopic | FolderTopic
