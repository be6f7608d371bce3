"""Build a training mix from raw documents: quality filtering, line dedup, fuzzy dedup, decontamination and mixing.

Each stage consumes the full output of the previous one and preserves its columns. Rows with a null id are dropped,
duplicate ids count once, null text is treated as empty, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.llm import decontamination, jaccard, line_dedup, mixing, quality
from aspectflow.llm.command import main
from aspectflow.llm.frames import WORD_PATTERN, delete_stored_tables, store
from aspectflow.llm.queries import SOURCE_WEIGHTS, read, read_documents


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or fail the quality thresholds calibrated on the labels."""
    return quality.drop_low_quality(docs, read(spark, sf_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, drop documents with no words left, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_common_lines(docs)
    return deduped_df.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source reaches its target share of the words."""
    return mixing.apply_mixture(
        docs, mixing.plan_mixture(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
        delete_stored_tables(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    main([run])
