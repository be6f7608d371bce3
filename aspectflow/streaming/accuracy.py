"""Model accuracy, kept current while outputs and labels arrive on separate streams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aspectflow.operators.logged import OUTPUT_KEY, decode_complete_outputs
from aspectflow.operators.metrics import compute_aspect_metrics, build_labelled_pairs
from aspectflow.schema import LABEL_COLUMNS
from aspectflow.sources.snapshots import SnapshotTable, sum_by
from aspectflow.streaming.runtime import StreamRun, is_batch_merged


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop the copies within a batch and of the batch before, so that a flood of one key leaves a task only once.

    Streaming deduplication has no partial step of its own.
    """
    previous = None
    for batch in batches:
        numbered = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        firsts = numbered.group_by(OUTPUT_KEY, use_threads=False).aggregate(
            [("row", "min")]
        )
        fresh = (
            firsts.join(previous, OUTPUT_KEY, join_type="left anti", use_threads=False)
            if previous
            else firsts
        )
        yield batch.take(fresh["row_min"].combine_chunks())
        previous = firsts


def maintain_live_accuracy(
    outputs: DataFrame, labelled: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Keep ``pairs``, ``correct`` and ``accuracy`` per model and aspect.

    Either side may come first by any margin, so the join never drops a row from its state. Outputs are reduced to
    codes and reviews to labels before they get there.
    """

    def with_accuracy(stored: DataFrame, arrived: DataFrame) -> DataFrame:
        totals = sum_by("model_name", "aspect")(stored, arrived)
        return totals.withColumn("accuracy", F.col("correct") / F.col("pairs"))

    def write(matches: DataFrame, batch_id: int) -> None:
        if is_batch_merged(table, batch_id):
            # The join commits its state only when the whole batch is read.
            matches.write.format("noop").mode("append").save()
            return
        scores = compute_aspect_metrics(
            build_labelled_pairs(matches, ["model_name"], pred="codes"), ["model_name"]
        )
        table.merge(scores.drop("f1_score"), with_accuracy, batch_id=batch_id)

    codes = decode_complete_outputs(outputs)
    # Both stateful steps work on this one partitioning.
    by_review = codes.mapInArrow(
        _deduplicate_within_partition, codes.schema
    ).repartition("review_id")
    matches = by_review.dropDuplicates(list(OUTPUT_KEY)).join(
        labelled.select("review_id", *LABEL_COLUMNS), "review_id"
    )
    return run.start(matches, write, large_state=True)
