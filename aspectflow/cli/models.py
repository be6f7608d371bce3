"""Commands that train, import, register, evaluate and promote models."""

import logging

from pyspark.sql import DataFrame

from aspectflow.cli import options
from aspectflow.cli.inputs import CommandContext
from aspectflow.cli.options import command, option
from aspectflow.jobs import deployment
from aspectflow.jobs.training import train_and_register
from aspectflow.models import folders
from aspectflow.models.features import TextSettings
from aspectflow.operators.evaluation import evaluate_model
from aspectflow.operators.registry import build_registry_entry

logger = logging.getLogger(__name__)


@command(*options.FILES)
def check_datasets(given: CommandContext) -> None:
    """Count the training and test records; fail if either dataset is empty."""
    logger.info("records: %s", deployment.require_records(given.review_files()))


@command(
    options.REGISTRY,
    option("--versions", "Parquet table of model versions to start from"),
)
def init_registry(given: CommandContext) -> None:
    """Create the model registry."""
    given.registry().create(
        given.spark.read.parquet(given.args.versions) if given.args.versions else None
    )


@command(
    options.REVIEWS, options.REGISTRY, options.OUTPUT, options.AS_OF, *options.TRAINING
)
def train(given: CommandContext) -> DataFrame:
    """Train a model, save it to the output directory and register it as a candidate."""
    labelled_df = given.labelled_reviews()
    registry = given.registry()
    version = train_and_register(
        labelled_df, registry, given.args.output, given.run_time(), given.recipe()
    )
    return registry.entry(version).select(
        "version", "model_path", "avg_accuracy", "avg_f1_score"
    )


@command(
    option(
        "--network",
        "ONNX file with one input of token ids and eight outputs",
        required=True,
    ),
    option(
        "--vocabulary", "JSON file that lists the network's tokens by id", required=True
    ),
    option("--max-length", "ids per review", type=int, default=750),
    options.OUTPUT,
)
def import_network(given: CommandContext) -> None:
    """Import an externally trained ONNX network and save it as a model directory."""
    text_settings = TextSettings(given.args.max_length)
    model = folders.import_network(
        given.spark, given.args.network, given.args.vocabulary, text_settings
    )
    folders.save_model(given.spark, model, given.args.output)


@command(options.REVIEWS, options.MODELS, options.MODEL)
def evaluate(given: CommandContext) -> DataFrame:
    """Evaluate a saved model on labelled reviews."""
    return evaluate_model(
        given.labelled_reviews(), given.store().load(given.args.model)
    )


@command(
    options.REVIEWS, options.MODELS, options.MODEL, options.REGISTRY, options.AS_OF
)
def register(given: CommandContext) -> None:
    """Evaluate a saved model and register it as a candidate."""
    metrics_df = evaluate_model(
        given.labelled_reviews(), given.store().load(given.args.model)
    )
    given.registry().register(
        build_registry_entry(metrics_df, given.args.model, given.run_time())
    )


@command(
    options.REVIEWS,
    options.REGISTRY,
    options.MODELS,
    option(
        "--candidate", "registered version or model path to test (default: the newest)"
    ),
    option("--auto-deploy", "promote the candidate if it wins", action="store_true"),
)
def deploy(given: CommandContext) -> DataFrame:
    """Evaluate a candidate against the production model and optionally promote it."""
    return deployment.evaluate_and_deploy(
        given.labelled_reviews(),
        given.registry(),
        given.store(),
        given.args.candidate,
        given.args.auto_deploy,
    )


@command(options.REGISTRY, options.MODEL)
def promote(given: CommandContext) -> None:
    """Promote a registered model to production, replacing any current production model."""
    given.registry().promote_path(given.args.model)


@command(
    *options.FILES,
    options.REGISTRY,
    options.MODELS,
    options.OUTPUT,
    options.AS_OF,
    *options.TRAINING
)
def retrain(given: CommandContext) -> DataFrame:
    """Validate the data, train, register, compare and promote. Pass the same --as-of to retry an interrupted run."""
    return deployment.retrain(
        given.review_files(),
        given.registry(),
        given.store(),
        given.args.output,
        given.run_time(),
        given.recipe(),
    )
