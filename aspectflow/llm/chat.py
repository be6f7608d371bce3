"""Convert conversations to token sequences with loss masks for fine-tuning.

Each role and text is encoded separately, with the template's special token ids inserted in between. No token crosses a
segment boundary, so the mask, computed as a prefix sum over the boundaries, covers exactly the training targets.

Each conversation is one row, except that oversized ones are split at turn boundaries into *parts* that separate tasks
can format.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aspectflow.cluster import share
from aspectflow.llm.chat_template import (
    BEGIN,
    END,
    END_TURN,
    ROLE,
    TEXT,
    ChatTokenizer,
    read_bpe_ranks,
    unescape_special_tokens,
)
from aspectflow.llm.frames import store
from aspectflow.llm.hashing import find_runs
from aspectflow.operators.ranges import running_total

_BYTES_PER_TURN = 64
_PART_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "is_last": pa.bool_()}
_FORMATTED_SCHEMA = pa.schema(
    {
        **_PART_FIELDS,
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_DECODED_SCHEMA = pa.schema(
    {
        **_PART_FIELDS,
        "turns": pa.list_(_TURN_TYPE),
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")
_DIGEST_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", *_SUM_COLUMNS), pa.int64()),
        **dict.fromkeys(_HASH_COLUMNS, pa.string()),
    }
)
_ROWS_PER_CHUNK = 256


def format_chats(
    turns_df: DataFrame,
    vocabulary_path: str | None = None,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 2**20,
) -> DataFrame:
    """Encode (``conv_id``, ``turn``, ``role``, ``text``) rows as ``input_ids`` and a ``loss_mask`` per conversation.

    The mask is true for text from the roles in ``loss_roles``. A conversation larger than ``part_bytes`` is split
    across rows; concatenate them in ``part`` order, from 0 to the row flagged ``is_last``, to get the full sequence.
    Nothing is truncated. ``vocabulary_path`` is passed to ``read_bpe_ranks``.

    A null role or text is treated as empty. Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate
    rows are kept as separate turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    broadcast_tokenizer = _broadcast_codec(turns_df.sparkSession, vocabulary_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _iter_row_chunks(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    _encode_part(part, broadcast_tokenizer.value, loss_roles)
                    for part in parts
                ],
                _FORMATTED_SCHEMA,
            )

    return _group_turns_into_parts(turns_df, part_bytes).mapInArrow(
        encode_batches, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def decode_chats(
    formatted_df: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Decode each part's ``turns``, ``loss_text`` and ``formatted`` text using only its token ids and loss mask."""
    broadcast_tokenizer = _broadcast_codec(formatted_df.sparkSession, vocabulary_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = zip(
                batch.select(list(_PART_FIELDS)).to_pylist(),
                batch["input_ids"],
                batch["loss_mask"],
            )
            rows = [
                part
                | _decode_part(
                    np.array(ids.values),
                    np.array(mask.values),
                    broadcast_tokenizer.value,
                )
                for part, ids, mask in sequences
            ]
            yield pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)

    return formatted_df.select(*_FORMATTED_SCHEMA.names).mapInArrow(
        decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )


def conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Aggregate ``decode_chats`` output per conversation, to reconcile it with the source without moving either dataset.

    Returns ``conv_id``, ``n_turns``, ``loss_chars``, ``formatted_chars``, ``loss_sha256`` and ``turns_sha256``, which
    hashes each role and text followed by a line feed. Text is shuffled only for multi-part conversations. It is hashed
    incrementally, one part at a time, because SHA-256 cannot be computed in parallel.
    """

    def hash_if_single_part(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    def aggregate_parts(parts: Iterator[dict]) -> dict:
        totals = dict.fromkeys(_SUM_COLUMNS, 0)
        hashers = {name: hashlib.sha256() for name in _HASH_COLUMNS}
        for part in parts:
            if part["is_whole"]:
                return part
            for name in _SUM_COLUMNS:
                totals[name] += part[name]
            for name in _HASH_COLUMNS:
                hashers[name].update(part[name].encode())
        return totals | {name: hasher.hexdigest() for name, hasher in hashers.items()}

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in _iter_row_chunks(batches) for row in chunk)
        digests = (
            {"conv_id": conv_id} | aggregate_parts(group)
            for conv_id, group in groupby(rows, lambda row: row["conv_id"])
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), _DIGEST_SCHEMA)
            for chunk in batched(digests, _ROWS_PER_CHUNK)
        )

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part_stats_df = parts_df.withColumn(
        "is_whole", (F.col("part") == 0) & F.col("is_last")
    ).select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        hash_if_single_part(F.array_join(lines, "")).alias("turns_sha256"),
        hash_if_single_part(F.col("loss_text")).alias("loss_sha256"),
    )
    sorted_df = part_stats_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(aggregate_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _broadcast_codec(spark: SparkSession, vocabulary_path: str | None) -> Broadcast:
    ranks = read_bpe_ranks(vocabulary_path)
    return share(spark.sparkContext, ChatTokenizer(ranks, max(ranks.values()) + 1))


def _group_turns_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Return one row per conversation part, with its ``turns`` in order."""
    content_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    sort_key = F.struct(F.col("turn").isNull().alias("is_null"), "turn").alias("place")
    df = turns_df.select(F.col("conv_id").cast("long"), sort_key, *content_cols).where(
        F.col("conv_id").isNotNull()
    )

    size_bytes = F.sum(
        F.octet_length("role") + F.octet_length("text") + _BYTES_PER_TURN
    )
    oversized_df = store(
        df.groupBy("conv_id")
        .agg(size_bytes.alias("whole"))
        .where(F.col("whole") > part_bytes),
        "long-chats",
    )
    if oversized_df.isEmpty():
        df = df.withColumns({"part": F.lit(0).cast("long"), "is_last": F.lit(True)})
    else:
        turn_sizes_df = (
            df.join(oversized_df, "conv_id")
            .groupBy("conv_id", "whole", "place")
            .agg(size_bytes.alias("size"))
        )
        cumulative_df = running_total(
            store(turn_sizes_df, "turn-sizes"), "conv_id", ["place"], "size"
        )
        parts_df = cumulative_df.selectExpr(
            "conv_id",
            "place",
            f"(total - size) div {part_bytes} part",
            "total = whole is_last",
        )
        df = df.join(parts_df, ["conv_id", "place"], "left").fillna(
            {"part": 0, "is_last": True}
        )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    turns_col = F.transform(sorted_turns, lambda turn: turn.dropFields("place")).alias(
        "turns"
    )
    return df.groupBy("conv_id", "part").agg(
        F.max("is_last").alias("is_last"), turns_col
    )


def _encode_part(
    part: dict, tokenizer: ChatTokenizer, loss_roles: Sequence[str]
) -> dict:
    def encode_special_token(offset: int, include: bool = True) -> np.ndarray:
        return np.full(int(include), tokenizer.first_reserved + offset, np.int32)

    segments = [encode_special_token(BEGIN, part["part"] == 0)]
    loss_indices = []
    for turn in part["turns"]:
        segments += [
            encode_special_token(ROLE),
            tokenizer.encode(turn["role"]),
            encode_special_token(TEXT),
        ]
        if turn["role"] in loss_roles:
            loss_indices.append(len(segments))
        segments += [tokenizer.encode(turn["text"]), encode_special_token(END_TURN)]
    segments.append(encode_special_token(END, part["is_last"]))

    segment_offsets = np.cumsum([0, *map(len, segments)])
    mask_deltas = np.zeros(segment_offsets[-1], np.int8)
    mask_deltas[segment_offsets[loss_indices]] += 1
    mask_deltas[segment_offsets[1:][loss_indices]] -= 1
    return part | {
        "input_ids": np.concatenate(segments),
        "loss_mask": np.cumsum(mask_deltas) > 0,
    }


def _decode_part(ids: np.ndarray, mask: np.ndarray, tokenizer: ChatTokenizer) -> dict:
    def decode_span(start: int, end: int) -> str:
        return unescape_special_tokens(tokenizer.decode(ids[start:end]))

    delimiter_positions = (
        np.flatnonzero(ids == tokenizer.first_reserved + offset)
        for offset in (ROLE, TEXT, END_TURN)
    )
    turns = [
        {
            "role": decode_span(role_pos + 1, text_pos),
            "text": decode_span(text_pos + 1, end_pos),
        }
        for role_pos, text_pos, end_pos in zip(*delimiter_positions)
    ]
    return {
        "turns": turns,
        "loss_text": "".join(map(decode_span, *find_runs(mask))),
        "formatted": tokenizer.decode(ids),
    }


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield batch.slice(start, _ROWS_PER_CHUNK).to_pylist()
