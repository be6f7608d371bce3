"""Conversions between sentiment codes, labels, class indices and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aspectflow.schema import ASPECTS, CODES, SENTIMENT_LABELS


def is_valid(code: Column) -> Column:
    """Return whether a value is one of the four sentiment codes, preserving nulls."""
    return code.between(CODES[0], CODES[-1])


def null_if_unmentioned(code: Column) -> Column:
    """Return the code if it is non-negative, otherwise null."""
    return F.when(code >= 0, code)


def sentiment_label(code: Column) -> Column:
    """Map a code to its label, or to null if the code is invalid."""
    map_entries = ", ".join(
        f"{valid_code}, '{label}'" for valid_code, label in SENTIMENT_LABELS.items()
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), code)


def code_to_class(code: Column) -> Column:
    """Map a code to its class index (0 to 3), or to null if the code is invalid."""
    return F.when(is_valid(code), code + 1)


def one_hot(class_index: Column) -> Column:
    """One-hot encode a class index as an array of four floats, preserving nulls."""
    indicators = [(class_index == index).cast("float") for index in range(len(CODES))]
    return F.when(class_index.isNotNull(), F.array(*indicators))


def likeliest_code(scores: Column) -> Column:
    """Return the code with the highest of the four scores, breaking ties by lowest code."""
    return (F.array_position(scores, F.array_max(scores)) - 2).cast("int")


def decode_scores(scores: Column | str) -> Column:
    """Return the highest-scoring code for each aspect, given one array of scores per aspect."""
    return F.transform(scores, likeliest_code)


def expand_predictions(codes_col: str) -> list[Column]:
    """Expand an array column of eight codes into one ``pred_`` column per aspect."""
    return [
        F.expr(f"get({codes_col}, {index}) AS pred_{aspect}")
        for index, aspect in enumerate(ASPECTS)
    ]


def explode_aspects(**arrays: Column | str | Sequence[Column | str]) -> Column:
    """Explode each row into one row per aspect, with an ``aspect`` column and one column for each of ``arrays``.

    Each argument is either an array column or a sequence of eight columns, in aspect order. For example:
    ``explode_aspects(pred="codes", label=LABEL_COLUMNS)``.
    """
    columns = [
        values if isinstance(values, Column | str) else F.array(*values)
        for values in arrays.values()
    ]
    return F.inline(F.arrays_zip(F.lit(list(ASPECTS)), *columns)).alias(
        "aspect", *arrays
    )
