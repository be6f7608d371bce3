"""Score messages from the review topic and write them to the result table."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField

from aspectflow.cluster import cached
from aspectflow.functions.clock import utc_now
from aspectflow.models.classifiers import Model, ModelLoadError
from aspectflow.models.scoring import OnError, score_reviews
from aspectflow.models.store import ModelStore
from aspectflow.operators.messages import deduplicate_messages, add_result_metadata
from aspectflow.operators.registry import production_version
from aspectflow.schema import MESSAGES_SCHEMA, RESULTS_SCHEMA
from aspectflow.sources.database import ResultDatabase
from aspectflow.sources.keyed import IdempotentTable, open_message_table
from aspectflow.sources.registry import Registry
from aspectflow.streaming.runtime import StreamRun

# Called before each micro-batch to get the (version, model) pair used for scoring.
ModelSource = Callable[[], tuple[str, Model]]


def static_model_source(store: ModelStore, path: str) -> ModelSource:
    """Return a source for a fixed model, using its path as the version. Fails fast if the model cannot be loaded."""
    model = store.load(path)
    return lambda: (path, model)


@dataclass
class ProductionModelSource:
    """A source for the registry's production model, reloaded only when the production version changes."""

    registry: Registry
    store: ModelStore
    _serving: tuple[str, Model] | None = field(default=None, init=False)

    def __call__(self) -> tuple[str, Model]:
        production_entry = production_version(self.registry.read()).first()
        if production_entry is None:
            raise ModelLoadError("the registry has no production model")
        if self._serving is None or self._serving[0] != production_entry.version:
            self._serving = production_entry.version, self.store.load(
                production_entry.model_path
            )
        return self._serving


def scored_message_folder(spark: SparkSession, path: str) -> IdempotentTable:
    """Open the result table with topic position, model version and inference error columns, partitioned by day."""
    provenance_fields = (
        StructField(name, StringType()) for name in ("model_version", "error_message")
    )
    return open_message_table(
        spark, path, *RESULTS_SCHEMA, *provenance_fields, by_day=True
    )


def open_dead_letter_table(spark: SparkSession, path: str) -> IdempotentTable:
    """Open the dead-letter table, which stores the payload and rejection reason of messages without a review."""
    return open_message_table(
        spark,
        path,
        MESSAGES_SCHEMA["sent_at"],
        MESSAGES_SCHEMA["payload"],
        StructField("status", StringType()),
    )


@dataclass(frozen=True)
class MessageScorer:
    """Appends one result per message that contains a review and routes the rest to the dead-letter table.

    Both tables skip topic positions they already contain, which deduplicates redeliveries and replays without a state
    store. A failed write or model load stops the stream before the batch is committed, so no data is lost.
    """

    models: ModelSource
    results: IdempotentTable | ResultDatabase
    rejects: IdempotentTable
    on_error: OnError = "raise"
    clock: Callable[[], datetime] = utc_now

    def start(self, messages_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start scoring a stream of ``MESSAGES_SCHEMA`` rows."""
        return run.start(messages_df, lambda batch_df, _: self.score_batch(batch_df))

    def score_batch(self, messages_df: DataFrame) -> None:
        """Score a micro-batch or a topic dump, using the same model and ``processed_at`` for all rows."""
        version, model = self.models()
        with cached(deduplicate_messages(messages_df)) as deduplicated_df:
            reviews_df = add_result_metadata(
                deduplicated_df.filter("status = 'ok'"), self.clock()
            )
            scored_df = score_reviews(
                reviews_df.withColumn("model_version", F.lit(version)),
                model,
                self.on_error,
            )
            if self.on_error == "raise":
                scored_df = scored_df.withColumn(
                    "error_message", F.lit(None).cast("string")
                )
            self.results.append(scored_df)
            self.rejects.append(deduplicated_df.filter("status != 'ok'"))
