"""Helpers for declaring CLI commands, and shared option definitions."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from aspectflow.cli.inputs import CommandContext
from aspectflow.jobs.training import RECIPES
from aspectflow.streaming.runtime import StreamRun

Option = tuple[str, dict[str, Any]]
Handler = Callable[[CommandContext], DataFrame | None]


class Command(NamedTuple):
    run: Handler
    options: Sequence[Option]


def command(*options: Option) -> Callable[[Handler], Command]:
    """Expose a function as a CLI command of the same name. The DataFrame it returns, if any, is printed."""
    return lambda handler: Command(handler, options)


def option(flag: str, description: str, **kwargs: Any) -> Option:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": description + default_suffix, **kwargs}


_JDBC_HELP_SUFFIX = ", or jdbc:<table> for a table of the session's database"

FILES = (
    option("--files", "Parquet table of whole CSV files (file_id, dataset, content)"),
    option("--train-csv", "CSV file or folder of training data, in place of --files"),
    option("--test-csv", "CSV file or folder of test data, in place of --files"),
)
TOPIC = (
    option(
        "--topic",
        "Kafka topic, or without --kafka the folder that stands in for it",
        required=True,
    ),
    option("--kafka", "Kafka bootstrap servers"),
)
STREAM = (
    option("--checkpoint", "folder from which the stream resumes", required=True),
    option("--interval", "time between micro-batches", default=StreamRun.interval),
    option(
        "--drain", "work through the input that is there, then end", action="store_true"
    ),
    option(
        "--max-per-batch", "most Kafka messages, or files, in a micro-batch", type=int
    ),
)
MODELS = option(
    "--models",
    "folder with the model_artifacts and model_weights tables of imported models",
)
MODEL = option(
    "--model", "path of a model, in the artifact table or as a folder", required=True
)
SERVED_MODEL = (
    MODELS,
    option("--model", "path of the model to use"),
    option(
        "--registry",
        "in place of --model, use whichever model this registry has in production",
    ),
)
ON_ERROR = option(
    "--on-error",
    "what to do if the network fails",
    choices=["raise", "fallback"],
    default="raise",
)
TRAINING = (
    option("--recipe", "kind of model", choices=list(RECIPES), default="linear"),
    option("--epochs", "passes over the training data", type=int),
    option("--batch-size", "reviews per gradient step", type=int),
)
RESULTS = option("--results", f"Parquet result table{_JDBC_HELP_SUFFIX}", required=True)
RESULT_FILES = option("--results", "Parquet result table", required=True)
REJECTS = option("--rejects", "folder for messages without a review", required=True)
REVIEWS = option(
    "--reviews",
    "labelled reviews: a Parquet table, or CSV files if the path ends in .csv",
    required=True,
)
REGISTRY = option(
    "--registry", f"folder of the model registry{_JDBC_HELP_SUFFIX}", required=True
)
REFUSED = option("--refused", "folder in which refused files are listed", required=True)
OUTPUT = option("--output", "folder to write to", required=True)
AS_OF = option(
    "--as-of",
    "the run's time, in UTC unless it has a zone (default: now)",
    type=datetime.fromisoformat,
)
