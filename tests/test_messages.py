"""Tests for the review topic and message serialization. The malformed payloads are synthetic test data."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.functions.messages import message_id
from aspectflow.operators.messages import decode_messages, encode_messages
from aspectflow.schema import MESSAGES_SCHEMA, TOPIC_POSITION_COLUMNS
from aspectflow.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import rows

DECODE_CASES = {
    b'{"review":"a","x":1}': ("ok", "a"),
    b' { "review" : "\\u0111\\u1eb9p \\ud83d\\ude0d" }\n': ("ok", "đẹp 😍"),
    b'{"review":""}': ("ok", ""),
    b'{"review":5}': ("ok", "5"),
    b'{"review":1.50}': ("ok", "1.50"),
    b'{"review":12345678.5 }': ("ok", "12345678.5"),
    b'{"a":"1,","review":-1e400}': ("ok", "-1e400"),
    b'{"review":[0.1234567890123456789012,{"a":-0}]}': (
        "ok",
        '[0.1234567890123456789012,{"a":-0}]',
    ),
    b'{"review":"\\" 1, 2}","x":' + b"9" * 1_200 + b"}": ("ok", '" 1, 2}'),
    b'{"review":01}': ("not_object", None),
    b'{"review":"a",1:2}': ("not_object", None),
    b'{"review":true}': ("ok", "true"),
    b'{"review":["a",1]}': ("ok", '["a",1]'),
    b'{"review":"first","review":"last"}': ("ok", "last"),
    b'{"review":"first","review":null}': ("no_review", None),
    b'{"Review":"a"}': ("no_review", None),
    b'{"inner":{"review":"a"}}': ("no_review", None),
    b"{}": ("no_review", None),
    b'[{"review":"a"}]': ("not_object", None),
    b'"a"': ("not_object", None),
    b'""': ("not_object", None),
    b"null": ("not_object", None),
    b" ": ("not_object", None),
    b'{"review":"a"': ("not_object", None),
    b'{"review":"a",}': ("not_object", None),
    b'{"review":"a"},{"review":"b"}': ("not_object", None),
    b'{"review":"a"}],"checksum":0}': ("not_object", None),
    b"{'review':'a'}": ("not_object", None),
    b'{"review":"\xe0"}': ("not_object", None),
    '{"review":"a"}'.encode("utf-16-le"): ("not_object", None),
    b"": ("no_payload", None),
    None: ("no_payload", None),
}


def test_decode_messages_returns_review_or_error_status(spark):
    messages_df = create_local_dataframe(
        spark, [(payload,) for payload in DECODE_CASES], "payload binary"
    )
    assert {
        payload: (status, review)
        for payload, status, review in rows(decode_messages(messages_df))
    } == DECODE_CASES


def test_encoded_message_contains_only_review_and_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, "\x00\N{LINE SEPARATOR}", None]
    payloads = encode_messages(
        create_local_dataframe(
            spark, [(text, 1) for text in texts], "review string, label_price int"
        )
    )
    assert [json.loads(payload) for (payload,) in rows(payloads)] == [
        {"review": text or ""} for text in texts
    ]
    assert rows(decode_messages(payloads).select("review")) == [
        (text or "",) for text in texts
    ]


def test_message_ids_are_unique_for_extreme_partitions_and_offsets(spark):
    packed_ids = {
        (0, 2**48 - 1): 2**48 - 1,
        (1, 0): 2**48,
        (2**15 - 1, 2**48 - 1): 2**63 - 1,
    }
    out_of_range = [
        (0, 2**48),
        (0, 2**63 - 1),
        (2**15, 0),
        (2**31 - 1, 2**63 - 1),
        (-1, 0),
        (0, -1),
    ]
    positions = create_local_dataframe(
        spark, [*packed_ids, *out_of_range], "partition int, offset bigint"
    )
    ids = [
        row_id
        for (row_id,) in rows(
            positions.select(message_id(F.col("partition"), F.col("offset")))
        )
    ]
    assert ids[: len(packed_ids)] == list(packed_ids.values())
    assert len({row_id for row_id in ids if row_id < 0}) == len(out_of_range)


def test_folder_topic_offsets_are_contiguous_across_publishes(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    payloads = encode_messages(
        spark.range(0, 6, numPartitions=2).select(F.lit("same").alias("review"))
    )
    topic.publish(payloads)
    topic.publish(payloads)
    assert sorted(rows(topic.read().select(*TOPIC_POSITION_COLUMNS))) == [
        (part, offset) for part in (0, 1) for offset in range(6)
    ]


def test_folder_topic_scans_each_file_for_offsets_only_once(spark, tmp_path):
    topic_dir = tmp_path / "review topic"
    topic = FolderTopic(spark, str(topic_dir))
    payloads = encode_messages(
        spark.range(0, 6, numPartitions=2).select(F.lit("same").alias("review"))
    )
    topic.publish(payloads)
    first_batch_files = {
        path: path.read_bytes() for path in topic_dir.glob("*.parquet")
    }
    topic.publish(payloads)
    # Corrupt the first batch's files so that the publisher fails if it rereads them.
    for path, content in first_batch_files.items():
        path.write_bytes(bytes(len(content)))
    topic.publish(payloads)
    for path, content in first_batch_files.items():
        path.write_bytes(content)

    expected_positions = [(part, offset) for part in (0, 1) for offset in range(9)]
    assert (
        first_batch_files
        and sorted(rows(topic.read().select(*TOPIC_POSITION_COLUMNS)))
        == expected_positions
    )
    writer = (
        topic.stream()
        .writeStream.trigger(availableNow=True)
        .option("checkpointLocation", f"{tmp_path}/progress")
    )
    writer.start(f"{tmp_path}/streamed").awaitTermination()
    assert (
        sorted(
            rows(
                spark.read.parquet(f"{tmp_path}/streamed").select(
                    *TOPIC_POSITION_COLUMNS
                )
            )
        )
        == expected_positions
    )


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    assert KafkaTopic(
        spark, "broker:9092", "reviews", {"minPartitions": "64"}
    ).source_options(10) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "reviews",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10",
        "minPartitions": "64",
    }


def test_kafka_records_map_to_message_schema_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, timestamp_micros(1000001) AS timestamp, X'61' AS value"
    )
    assert (
        from_kafka_records(kafka_df).schema.simpleString()
        == MESSAGES_SCHEMA.simpleString()
    )
    assert rows(from_kafka_records(kafka_df)) == [
        (3, 7, datetime(1970, 1, 1, 0, 0, 1, 1), b"a")
    ]
