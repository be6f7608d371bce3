"""Deterministic, key-based assignment of rows to holdout splits and folds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TRAIN, VALIDATION = "train", "validation"


def hash_bucket(key_col: str, num_buckets: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the first 32 bits of the MD5 of ``<key>:<seed>`` modulo ``num_buckets``; reproducible in any SQL engine."""
    digest = F.md5(F.concat(F.col(key_col).cast("string"), F.lit(f":{seed}")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets
    ).cast("int")


def assign_holdout_split(
    key_col: str, fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Assign about ``fraction`` of the keys (rounded to a whole percent) to ``'validation'``, the rest to ``'train'``."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the validation fraction must be between 0 and 1, not {fraction}"
        )
    return F.when(
        hash_bucket(key_col, 100, seed) < round(100 * fraction), VALIDATION
    ).otherwise(TRAIN)
