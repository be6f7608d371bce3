"""Aspect names, sentiment codes and table schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The aspects a review is rated on. Order matters: model outputs map to result columns by position.
ASPECTS = (
    "price",
    "shipping",
    "outlook",
    "quality",
    "size",
    "shop_service",
    "general",
    "others",
)

# Stored sentiment codes and their labels. "None" means not mentioned and is treated as a regular class.
SENTIMENT_LABELS = {-1: "None", 0: "Negative", 1: "Positive", 2: "Neutral"}
NOT_MENTIONED, NEGATIVE, POSITIVE, NEUTRAL = CODES = tuple(SENTIMENT_LABELS)

# Required header names for a labelled CSV file: the review text, then the aspects in order.
CSV_COLUMNS = (
    "Review",
    "Price",
    "Shipping",
    "Outlook",
    "Quality",
    "Size",
    "Shop_Service",
    "General",
    "Others",
)

PRED_COLUMNS = tuple(f"pred_{aspect}" for aspect in ASPECTS)
LABEL_COLUMNS = tuple(f"label_{aspect}" for aspect in ASPECTS)
WEIGHT_COLUMNS = ("w_none", "w_negative", "w_positive", "w_neutral")
PROBABILITY_COLUMNS = ("p_none", "p_negative", "p_positive", "p_neutral")
ACCURACY_COLUMNS = tuple(f"accuracy_{aspect}" for aspect in ASPECTS)
F1_COLUMNS = tuple(f"f1_score_{aspect}" for aspect in ASPECTS)
METRIC_COLUMNS = (*ACCURACY_COLUMNS, "avg_accuracy", *F1_COLUMNS, "avg_f1_score")


def table_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RESULTS_SCHEMA = table_schema(
    id=LongType(),
    review=StringType(),
    **dict.fromkeys(PRED_COLUMNS, IntegerType()),
    processed_at=TimestampNTZType(),
)
MESSAGES_SCHEMA = table_schema(
    topic_partition=IntegerType(),
    topic_offset=LongType(),
    sent_at=TimestampNTZType(),
    payload=BinaryType(),
)
REVIEW_FILES_SCHEMA = table_schema(
    file_id=LongType(), dataset=StringType(), content=StringType()
)
LABELLED_REVIEWS_SCHEMA = table_schema(
    review_id=LongType(),
    review=StringType(),
    **dict.fromkeys(LABEL_COLUMNS, IntegerType()),
)
MODEL_OUTPUTS_SCHEMA = table_schema(
    review_id=LongType(),
    model_name=StringType(),
    probs=ArrayType(ArrayType(DoubleType())),
)
MODEL_VERSIONS_SCHEMA = table_schema(
    version=StringType(),
    model_path=StringType(),
    **dict.fromkeys(METRIC_COLUMNS, DoubleType()),
    is_production=BooleanType(),
    notes=StringType(),
    created_at=TimestampNTZType(),
)
MODEL_ARTIFACTS_SCHEMA = table_schema(
    model_path=StringType(),
    max_length=IntegerType(),
    vocab=ArrayType(StringType()),
    network_file=BinaryType(),
)
MODEL_WEIGHTS_SCHEMA = table_schema(
    model_path=StringType(),
    aspect=StringType(),
    token_index=IntegerType(),
    **dict.fromkeys(WEIGHT_COLUMNS, IntegerType()),
)
DOCUMENTS_SCHEMA = table_schema(doc_id=LongType(), text=StringType())

TOPIC_POSITION_COLUMNS = ("topic_partition", "topic_offset")


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise if a required column is missing. Case-sensitive; extra columns are allowed."""
    actual_columns = set(df.columns)
    missing = [name for name in required if name not in actual_columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def require_labels(reviews: DataFrame) -> DataFrame:
    """Return ``reviews`` unchanged, or raise if the ``review`` column or any label column is missing."""
    return require_columns(reviews, ["review", *LABEL_COLUMNS])


def require_aspects(aspects: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct aspect names in lower case, or raise if one is unknown."""
    names = tuple(dict.fromkeys(aspect.lower() for aspect in aspects))
    unknown = [name for name in names if name not in ASPECTS]
    if unknown:
        raise ValueError(
            f"unknown aspect {', '.join(unknown)}; choose from {', '.join(ASPECTS)}"
        )
    return names
