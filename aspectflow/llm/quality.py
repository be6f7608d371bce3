"""Filter low-quality documents with thresholds calibrated to bound the false rejection rate (Angelopoulos et al., 2021).

Two fixed base rules reject short and repetitive texts. Every other rule has a grid of thresholds from lenient to
strict. A *level* selects the same index in every grid, so each level rejects a superset of the previous one.
In each stratum, such as a language, the levels are tested in order on a labelled holdout set, using the exact binomial
test with a Bonferroni correction across strata. Of the levels that pass, the one with the fewest holdout errors is used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.llm.frames import (
    WORD_PATTERN,
    let,
    store,
    select_texts,
    exclude_documents,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_TERMS_PER_CHUNK = 4_096
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if the ratio ``count / per`` of two ``COUNT_COLUMNS`` crosses a threshold.

    The threshold is an upper bound if ``lenient`` is greater than ``strict``, and a lower bound if it is less.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and their calibration settings.

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good documents in every
    stratum, as a fraction of those that pass the base rules. Strata with too few good labels to pass any test are
    pooled, and the guarantee holds for the pool. If the pool is also too small, only the base rules apply to it.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    levels: int = 20
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[QualityRule] = (
        QualityRule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.05),
        QualityRule(
            "duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.5
        ),
        QualityRule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.25),
        QualityRule(
            "digits_and_punctuation", "n_marks", "word_chars", lenient=0.8, strict=0.25
        ),
        QualityRule("long_words", "word_chars", "n_words", lenient=30.0, strict=10.0),
        QualityRule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.0),
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Calibrate the quality rules on ``labels`` and evaluate every document against them.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, the ``level`` used and the ``broken_rules``.

    ``labels`` assigns some ids a ``quality`` of 1 (good) or 0 (bad). Other values are ignored, and an id with both
    labels is good. Without labels, ``level`` is null and only the base rules apply. A null text has no words, so it
    fails them. A null stratum is treated like any other. Rows with a null id are dropped, and the rest are deduplicated
    by id.
    """
    metrics = store(_compute_quality_metrics(docs, policy), "quality-counts")
    stratum_levels, pool_level = _choose_levels(
        _count_holdout_labels(metrics, labels, policy), policy
    )
    level = F.when(F.col("stands_alone"), F.col("level")).otherwise(
        F.lit(pool_level).cast("int")
    )
    rule_names = [
        F.when(_first_rejection_level(rule, policy) <= level, rule.name)
        for rule in policy.rules
    ]
    failed_rules = F.array_compact(F.array(*rule_names))
    return metrics.join(stratum_levels, "stratum", "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        level.alias("level"),
        failed_rules.alias("broken_rules"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Drop the documents that ``evaluate_quality`` rejects."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, policy).filter("NOT kept")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` successes, summing in log space to avoid underflow."""

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["term"] + F.log(
            (trials - count + 1) / count * (probability / (1 - probability))
        )
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.when(count == 0, acc).otherwise(
            F.struct(log_term.alias("term"), log_total.alias("total"))
        )

    def add_chunk(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + _TERMS_PER_CHUNK - 1, successes)),
            acc,
            add_term,
        )

    log_p_zero = trials * math.log1p(-probability)
    chunk_starts = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_CHUNK))
    return F.exp(
        F.aggregate(
            chunk_starts,
            F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_chunk,
        )["total"]
    )


def _compute_quality_metrics(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    text = F.col("text")

    def compute_word_stats(words: Column) -> Column:
        return F.array(
            F.size(words),
            F.length(F.array_join(words, "")),
            _count_repeated_trigram_words(words),
        )

    def compute_line_stats(lines: Column) -> Column:
        return F.array(F.size(lines), F.size(lines) - F.size(F.array_distinct(lines)))

    stratum = F.to_json(F.struct(*policy.strata)).alias("stratum")
    text_stats = select_texts(docs, stratum).withColumns(
        {
            "words": let(
                F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_word_stats
            ),
            "lines": let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                compute_line_stats,
            ),
            "unusual": F.regexp_replace(text, f"[ {ascii_lowercase}]+", ""),
        }
    )
    counts = {
        "n_words": F.col("words")[0],
        "word_chars": F.col("words")[1],
        "n_repeat_words": F.col("words")[2],
        "n_lines": F.col("lines")[0],
        "n_dup_lines": F.col("lines")[1],
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("unusual", F.lit("[A-Z]")),
        "n_marks": F.regexp_count("unusual", F.lit(r"[\p{Punct}0-9]")),
    }
    metrics = text_stats.select(
        "doc_id",
        "stratum",
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < policy.min_words) | is_repetitive
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. Integers sort fastest, so candidates are found by sorting hashes with the
    trigram's start index in their low 32 bits, and only those candidates are sorted as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def find_duplicates(
        values: Column, are_equal: Callable[[Column, Column], Column]
    ) -> Column:
        def find_adjacent_duplicates(sorted_values: Column) -> Column:
            match_indices = F.filter(
                F.sequence(F.lit(1), F.size(sorted_values)),
                lambda i: are_equal(*get_adjacent_pair(sorted_values, i)),
            )
            return F.flatten(
                F.transform(
                    match_indices,
                    lambda i: F.array(*get_adjacent_pair(sorted_values, i)),
                )
            )

        return let(F.sort_array(values), find_adjacent_duplicates)

    def get_adjacent_pair(values: Column, index: Column) -> tuple[Column, Column]:
        return F.get(values, index - 1), F.get(values, index)

    def build_hash_key(start: Column) -> Column:
        return F.xxhash64(*get_trigram(start)).bitwiseAND(~_LOW_32_BITS_MASK) + start

    def build_text_key(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_hash_key)
    hash_matches = find_duplicates(
        hashes, lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    candidates = F.array_distinct(
        F.transform(
            hash_matches, lambda value: value.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        )
    )
    starts = find_duplicates(
        F.transform(candidates, build_text_key),
        lambda left, right: left["window"] == right["window"],
    )["start"]
    covered = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _first_rejection_level(rule: QualityRule, policy: QualityPolicy) -> Column:
    """Return the first level at which the rule rejects a document, or ``policy.levels`` if it never does."""
    fractional_level = (
        (F.try_divide(rule.count, rule.per) - rule.lenient)
        / (rule.strict - rule.lenient)
        * (policy.levels - 1)
    )
    return F.greatest(
        F.least(F.floor(fractional_level) + 1, F.lit(policy.levels)), F.lit(0)
    )


def _count_holdout_labels(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count the good and bad labelled documents by stratum and first rejection level."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("quality").alias("quality")
    )
    first_level = F.array_min(
        F.array(*(_first_rejection_level(rule, policy) for rule in policy.rules))
    ).alias("first_level")
    holdout = (
        metrics.filter("NOT base_failed")
        .join(deduplicated_labels, "doc_id")
        .groupBy("stratum", first_level)
    )
    return store(
        holdout.agg(
            F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")
        ),
        "holdout",
    )


def _choose_levels(
    holdout: DataFrame, policy: QualityPolicy
) -> tuple[DataFrame, int | None]:
    """Return the level of each individually calibrated stratum, and the shared level of the pooled strata."""
    max_risk = policy.max_false_rejection
    alpha = 1 - policy.confidence
    strata = holdout.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    min_good_labels = math.log(alpha / max(strata.count(), 1)) / math.log1p(-max_risk)
    effective_stratum = F.when(
        F.col("n_good") >= min_good_labels, F.col("stratum")
    ).alias("stratum")
    pooled = holdout.join(strata, "stratum").select(
        effective_stratum, "first_level", "good", "bad"
    )
    n_tests = max(pooled.select("stratum").distinct().count(), 1)

    is_rejected = F.col("first_level") <= F.col("level")
    by_level = pooled.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(policy.levels - 1)))
    )
    outcomes = by_level.groupBy("stratum", "level").agg(
        F.sum("good").alias("n_good"),
        F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias("good_rejected"),
        F.sum(F.when(is_rejected, F.col("good")).otherwise(F.col("bad"))).alias(
            "errors"
        ),
    )
    # The p-value increases with the level, so testing each level separately is equivalent to fixed-sequence testing.
    is_significant = (
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_risk)
        <= alpha / n_tests
    )
    passing_levels = F.sort_array(
        F.collect_list(F.when(is_significant, F.struct("errors", "level")))
    )
    ranked = outcomes.groupBy("stratum").agg(passing_levels.alias("ranked"))
    # Break ties with the median level, which has the widest margin from the holdout's good and bad documents.
    best_levels = F.filter(
        "ranked", lambda outcome: outcome["errors"] == F.get("ranked", 0)["errors"]
    )
    median_level = F.get(best_levels, (F.size(best_levels) / 2).cast("int"))["level"]
    levels = store(
        ranked.select("stratum", median_level.alias("level")), "quality-levels"
    )
    pool_level = levels.filter(F.col("stratum").isNull()).agg(F.max("level")).first()[0]
    return levels.withColumn("stands_alone", F.lit(True)), pool_level
