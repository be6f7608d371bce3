"""Tests for the cluster helpers that manage parallelism, resource limits and fault tolerance."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from aspectflow import cluster
from aspectflow.models.features import TextSettings
from aspectflow.operators.ranges import RangePartitioner, running_total
from aspectflow.sources.tables import read_table
from aspectflow.training.epochs import LinearLearner, train_epochs
from aspectflow.training.examples import prepare_examples
from tests.support import assert_same_rows, physical_plan, session_settings


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    materialized_df = cluster.materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert cluster.new_work_dir(spark, "job").startswith(checkpoint_dir)


def test_repartitions_only_scans_with_too_few_partitions(spark, tmp_path):
    for num_files, expect_shuffle in ((1, True), (4, False)):
        spark.range(0, 1_000, numPartitions=num_files).write.parquet(
            f"{tmp_path}/in {num_files} files"
        )
        df = spark.read.parquet(f"{tmp_path}/in {num_files} files")
        assert (
            "Exchange" in physical_plan(cluster.repartition_if_needed(df, "id"))
        ) == expect_shuffle


def test_skew_join_broadcasts_only_hot_keys_when_lookup_exceeds_limit(spark):
    skewed_df = spark.range(600).select("id", F.expr("if(id % 3 = 0, 0, id) AS key"))
    lookup_df = cluster.materialize(
        spark.range(1_000).select(F.expr("id DIV 2 AS key"), F.col("id").alias("value"))
    )
    broadcast_conf = {
        cluster.BROADCAST_LIMIT_CONF_KEY: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf):
        joined_df = cluster.join_skewed_keys(skewed_df, lookup_df, ["key"], head_keys=5)
        plan = physical_plan(joined_df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))


@pytest.mark.parametrize("partitions", [2, 12])
def test_partition_sums_are_exact_after_worker_failure(spark, partitions):
    def compute_partial_sum(length, batches):
        task_context = TaskContext.get()
        if (task_context.partitionId(), task_context.attemptNumber()) == (1, 0):
            os._exit(1)
        return sum(batch["id"].to_numpy().sum() for batch in batches) * np.arange(
            length
        )

    total = cluster.sum_partitions(
        spark.range(0, 10, numPartitions=partitions),
        partitions,
        compute_partial_sum,
        10_000,
    )
    assert np.array_equal(total, 45 * np.arange(10_000))


def test_training_is_reproducible_after_cache_eviction(spark, medium_dir):
    with prepare_examples(
        read_table(spark, medium_dir, "train_reviews"), TextSettings()
    ) as examples:
        (cached_result,) = train_epochs(examples, LinearLearner(), epochs=1)
        examples.rows.unpersist(blocking=True)
        (recomputed_result,) = train_epochs(examples, LinearLearner(), epochs=1)
    assert examples.shards > 1
    assert recomputed_result.weights == pytest.approx(cached_result.weights)


def test_running_total_is_exact_when_hot_key_spans_partitions(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "struct(if(id % 3 = 0, NULL, id % 50)) AS key", "id", "id % 7 AS amount"
    )
    expected_df = skewed_df.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(running_total(skewed_df, "key", ["id"], "amount"), expected_df)
    partition_sizes_df = skewed_df.groupBy(
        RangePartitioner.of(skewed_df, "key", "id").number()
    ).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 300
