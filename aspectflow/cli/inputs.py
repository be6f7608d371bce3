"""Resolve command-line options to the tables, topics and models they refer to."""

import argparse
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aspectflow import schema
from aspectflow.cluster import repartition_if_needed
from aspectflow.functions.clock import to_naive_utc, utc_now
from aspectflow.jobs.training import RECIPES, Recipe
from aspectflow.models.store import ModelStore
from aspectflow.sources import annotations, files
from aspectflow.sources.database import Database, ResultDatabase
from aspectflow.sources.keyed import IdempotentTable, result_folder
from aspectflow.sources.registry import DatabaseRegistry, FolderRegistry, Registry
from aspectflow.sources.snapshots import SnapshotTable
from aspectflow.sources.tables import read_validated_parquet, stream_parquet
from aspectflow.sources.topic import FolderTopic, KafkaTopic, Topic
from aspectflow.streaming import scoring
from aspectflow.streaming.runtime import StreamRun

_JDBC_PREFIX = "jdbc:"


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: argparse.Namespace

    def run_time(self) -> datetime:
        return to_naive_utc(self.args.as_of or utc_now())

    def review_files(self) -> DataFrame:
        paths = {"train": self.args.train_csv, "test": self.args.test_csv}
        csv_dfs = [
            annotations.read_csv_files(self.spark, path, dataset)
            for dataset, path in paths.items()
            if path
        ]
        if bool(self.args.files) == bool(csv_dfs):
            raise UsageError("give either --files, or --train-csv and/or --test-csv")
        if self.args.files:
            return repartition_if_needed(
                read_validated_parquet(
                    self.spark, self.args.files, schema.REVIEW_FILES_SCHEMA
                ),
                "file_id",
            )
        return reduce(DataFrame.union, csv_dfs)

    def labelled_reviews(self) -> DataFrame:
        if self.args.reviews.endswith(".csv"):
            return repartition_if_needed(
                annotations.read_reviews_csv(self.spark, self.args.reviews), "review_id"
            )
        return repartition_if_needed(
            read_validated_parquet(
                self.spark, self.args.reviews, schema.LABELLED_REVIEWS_SCHEMA
            ),
            "review_id",
        )

    def result_database(self) -> ResultDatabase | None:
        """Return the database table specified by ``--results``, or None if it specifies a directory."""
        if not self.args.results.startswith(_JDBC_PREFIX):
            return None
        return ResultDatabase(
            Database.from_session(self.spark),
            self.args.results.removeprefix(_JDBC_PREFIX),
        )

    def result_folder(self) -> IdempotentTable:
        """Open the ``--results`` directory, detecting whether it has the scorer or ``store-results`` layout."""
        path = self.args.results
        names = (
            files.list_directory(self.spark, path)
            if files.exists(self.spark, path)
            else []
        )
        has_scorer_layout = any(name.startswith("bucket=") for name in names)
        return (scoring.scored_message_folder if has_scorer_layout else result_folder)(
            self.spark, path
        )

    def results(self) -> DataFrame:
        if result_db := self.result_database():
            return result_db.read()
        if self._is_compacted():
            return self.result_folder().read()
        return schema.require_columns(
            self.spark.read.parquet(self.args.results), schema.RESULTS_SCHEMA.names
        )

    def result_stream(self) -> DataFrame:
        if self._is_compacted() and not files.exists(self.spark, self.args.checkpoint):
            raise UsageError(
                "a new stream would miss the compacted rows; start live reports before compacting"
            )
        return stream_parquet(
            self.spark,
            self.args.results,
            schema.RESULTS_SCHEMA,
            self.args.max_per_batch,
        )

    def _is_compacted(self) -> bool:
        return (
            result_folder(self.spark, self.args.results).compactions.current().number
            > 0
        )

    def output_table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.args.output)

    def topic(self) -> Topic:
        if self.args.kafka:
            return KafkaTopic(self.spark, self.args.kafka, self.args.topic)
        return FolderTopic(self.spark, self.args.topic)

    def deliveries(self) -> DataFrame:
        return self.topic().stream(self.args.max_per_batch)

    def stream_run(self) -> StreamRun:
        return StreamRun(self.args.checkpoint, self.args.interval, self.args.drain)

    def store(self) -> ModelStore:
        if self.args.models:
            return ModelStore.from_tables(self.spark, self.args.models)
        return ModelStore.of_folders(self.spark)

    def registry(self) -> Registry:
        if self.args.registry.startswith(_JDBC_PREFIX):
            return DatabaseRegistry(
                Database.from_session(self.spark),
                self.args.registry.removeprefix(_JDBC_PREFIX),
            )
        return FolderRegistry(self.spark, self.args.registry)

    def model_source(self) -> scoring.ModelSource:
        if bool(self.args.model) == bool(self.args.registry):
            raise UsageError("give either --model or --registry")
        if self.args.model:
            return scoring.static_model_source(self.store(), self.args.model)
        return scoring.ProductionModelSource(self.registry(), self.store())

    def scorer(self) -> scoring.MessageScorer:
        result_table = self.result_database() or scoring.scored_message_folder(
            self.spark, self.args.results
        )
        dead_letter_table = scoring.open_dead_letter_table(
            self.spark, self.args.rejects
        )
        return scoring.MessageScorer(
            self.model_source(), result_table, dead_letter_table, self.args.on_error
        )

    def recipe(self) -> Recipe:
        overrides = {"epochs": self.args.epochs, "batch_size": self.args.batch_size}
        return replace(
            RECIPES[self.args.recipe],
            **{name: value for name, value in overrides.items() if value is not None},
        )
