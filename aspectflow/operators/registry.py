"""Queries on the model registry (``schema.MODEL_VERSIONS``) and the deployment gate."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from aspectflow.cluster import materialize
from aspectflow.functions.clock import to_naive_utc, timestamp_ntz_literal
from aspectflow.functions.messages import parse_json_object
from aspectflow.models.classifiers import Model
from aspectflow.models.store import ModelStore
from aspectflow.operators.evaluation import evaluate_models
from aspectflow.schema import METRIC_COLUMNS
from aspectflow.sources.registry import RegistryError

NOTES_PREFIX = "Training metrics: "

# The figures of a training run that its notes carry, besides the metrics.
RUN_METRIC_TYPES = {
    "training_samples": "bigint",
    "validation_samples": "bigint",
    "epochs": "int",
    "final_loss": "double",
}


def format_version_name(trained_at: datetime) -> str:
    """``v_yyyyMMdd_HHmmss``, from the run's time in UTC."""
    return f"v_{to_naive_utc(trained_at):%Y%m%d_%H%M%S}"


def build_candidate_path(model_dir: str, trained_at: datetime) -> str:
    """Where the model of a run is saved."""
    return f"{model_dir.rstrip('/')}/model_{format_version_name(trained_at)}"


def build_registry_entry(
    summary: DataFrame, model_path: str, trained_at: datetime
) -> DataFrame:
    """The unflagged registry row for a one-row summary with the 18 metrics. All of the summary goes into the notes."""
    notes = F.concat(
        F.lit(NOTES_PREFIX),
        F.to_json(F.struct(*summary.columns), {"ignoreNullFields": "false"}),
    )
    return summary.select(
        F.lit(format_version_name(trained_at)).alias("version"),
        F.lit(model_path).alias("model_path"),
        *METRIC_COLUMNS,
        F.lit(False).alias("is_production"),
        notes.alias("notes"),
        timestamp_ntz_literal(trained_at).alias("created_at"),
    )


def get_latest_candidate(versions: DataFrame) -> DataFrame:
    """The newest row: latest ``created_at``, null being oldest, then greatest ``version``."""
    return versions.orderBy(F.desc_nulls_last("created_at"), F.desc("version")).limit(1)


def production_version(versions: DataFrame) -> DataFrame:
    """The newest of the rows flagged as production, if there is any."""
    return get_latest_candidate(versions.filter("is_production"))


def load_production_model(
    versions: DataFrame, store: ModelStore
) -> tuple[str | None, Model | None]:
    """The production version and its model; None for what is absent or does not load."""
    champion = production_version(versions).first()
    return (
        (champion.version, store.find(champion.model_path))
        if champion
        else (None, None)
    )


def resolve_roles(versions: DataFrame, store: ModelStore) -> DataFrame:
    """The newest candidate and the production row, each with whether its model is there. An empty registry raises."""
    candidate = get_latest_candidate(versions).withColumn("role", F.lit("candidate"))
    roles = candidate.unionByName(
        production_version(versions).withColumn("role", F.lit("production"))
    )
    paths = {row.model_path for row in roles.select("model_path").collect()}
    if not paths:
        raise RegistryError("the registry holds no candidate")
    loads = F.col("model_path").isin(store.present(paths))
    return roles.select(
        "role", "version", "model_path", "created_at", loads.alias("loads")
    )


def with_run_metrics(versions: DataFrame) -> DataFrame:
    """Add the ``RUN_FIGURES`` from the notes; null where the notes are not a complete record or lack the number."""
    body = F.when(
        F.col("notes").startswith(NOTES_PREFIX),
        F.regexp_replace("notes", f"^{NOTES_PREFIX}", ""),
    )
    fields = ", ".join(f"{name}: variant" for name in RUN_METRIC_TYPES)
    figures = {}
    for name, data_type in RUN_METRIC_TYPES.items():
        value = F.col(f"figures.{name}")
        json_types = "^(BIGINT|DECIMAL|DOUBLE)" if data_type == "double" else "^BIGINT"
        figures[name] = F.when(
            F.schema_of_variant(value).rlike(json_types), value.try_cast(data_type)
        )
    return (
        versions.withColumn("figures", parse_json_object(body, fields))
        .withColumns(figures)
        .drop("figures")
    )


def registry_history(versions: DataFrame) -> DataFrame:
    """Every training run in order, with its figures and its accuracy against the runs before it.

    The registry has one row per training run, so a single window covers it.
    """
    oldest_first = Window.orderBy(F.asc_nulls_first("created_at"), "version")
    earlier = oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    accuracy = F.col("avg_accuracy")
    return with_run_metrics(versions).select(
        "version",
        F.row_number().over(oldest_first).alias("run_no"),
        *RUN_METRIC_TYPES,
        accuracy,
        (accuracy - F.last(accuracy, ignorenulls=True).over(earlier)).alias(
            "accuracy_change"
        ),
        F.coalesce(
            accuracy > F.max(accuracy).over(earlier), accuracy.isNotNull()
        ).alias("is_record"),
    )


def is_better() -> Column:
    """A candidate wins only if ``accuracy_gain`` and ``f1_gain`` are both above zero; a tie or null loses."""
    return F.coalesce(
        (F.col("accuracy_gain") > 0) & (F.col("f1_gain") > 0), F.lit(False)
    )


def choose_deployment_action(
    has_champion: Column, candidate_loads: Column, auto_deploy: Column
) -> Column:
    """What to do with a candidate, given ``is_better``. One that does not load is never deployed."""
    return (
        F.when(has_champion & ~F.col("is_better"), "keep")
        .when(~candidate_loads, "error")
        .when(auto_deploy, "deploy")
        .when(has_champion, "recommend")
        .otherwise("evaluate_only")
    )


def compare_models(
    labelled: DataFrame, candidate: Model | None, production: Model | None
) -> DataFrame:
    """One row with both models' fresh averages, the candidate's gains and ``is_better``; null for an absent model."""
    roles = {"candidate": candidate, "production": production}
    metrics = evaluate_models(
        labelled, {role: model for role, model in roles.items() if model}
    )
    averages = [
        F.expr(f"max(if(model_path = '{role}', {source}, NULL)) AS {role}_{measure}")
        for role in roles
        for measure, source in (("accuracy", "avg_accuracy"), ("f1", "avg_f1_score"))
    ]
    gains = {
        f"{measure}_gain": F.expr(f"candidate_{measure} - production_{measure}")
        for measure in ("accuracy", "f1")
    }
    return (
        metrics.agg(*averages).withColumns(gains).withColumn("is_better", is_better())
    )


def evaluate_candidate(
    labelled: DataFrame,
    candidate: Row | None,
    champion: Row | None,
    store: ModelStore,
    auto_deploy: bool,
) -> DataFrame:
    """``compare_models`` for two registry rows, with their versions and the ``action``; no row without a candidate."""
    models = store.find_all(row.model_path for row in (candidate, champion) if row)
    candidate_model, champion_model = (
        row and models.get(row.model_path) for row in (candidate, champion)
    )
    action = choose_deployment_action(
        F.lit(champion is not None),
        F.lit(candidate_model is not None),
        F.lit(auto_deploy),
    )
    return (
        compare_models(labelled, candidate_model, champion_model)
        .filter(F.lit(candidate is not None))
        .select(
            F.lit(candidate and candidate.version)
            .cast("string")
            .alias("candidate_version"),
            F.lit(champion and champion.version)
            .cast("string")
            .alias("production_version"),
            "*",
            action.alias("action"),
        )
    )


def deployment_decisions(
    labelled: DataFrame, versions: DataFrame, store: ModelStore
) -> DataFrame:
    """What the gate would do with every version, with and without a champion and automatic deployment."""
    loaded, measured = [], []
    for models in store.find_in_groups(
        [row.model_path for row in versions.select("model_path").distinct().collect()]
    ):
        loaded += models
        metrics = evaluate_models(labelled, models)
        measured.append(
            materialize(metrics.select("model_path", "avg_accuracy", "avg_f1_score"))
        )
    champion = production_version(versions).first()
    is_champion = F.col("model_path") == F.lit(champion and champion.model_path)
    use_champion = F.col("use_champion")

    # One row per model that is loaded.
    averages = reduce(DataFrame.union, measured)

    def gain(measure: str) -> Column:
        return F.when(
            use_champion,
            F.col(measure)
            - averages.filter(is_champion).select(F.max(measure)).scalar(),
        )

    has_champion = use_champion & F.lit(champion is not None)
    loads = F.col("model_path").isin(loaded)
    return (
        versions.select("version", "model_path")
        .join(F.broadcast(averages), "model_path", "left")
        .withColumn("use_champion", F.explode(F.lit([True, False])))
        .withColumn("auto_deploy", F.explode(F.lit([True, False])))
        .withColumns(
            {"accuracy_gain": gain("avg_accuracy"), "f1_gain": gain("avg_f1_score")}
        )
        .withColumn("is_better", is_better())
        .withColumn(
            "action",
            choose_deployment_action(has_champion, loads, F.col("auto_deploy")),
        )
        .drop("model_path", "avg_accuracy", "avg_f1_score")
    )
