"""Read and write the Parquet tables in a data directory. Each is a file or directory named ``<name>.parquet``."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aspectflow import schema
from aspectflow.cluster import repartition_if_needed
from aspectflow.sources import files

SCHEMAS = {
    "scored_reviews": schema.RESULTS_SCHEMA,
    "review_messages": schema.MESSAGES_SCHEMA,
    "review_files": schema.REVIEW_FILES_SCHEMA,
    "train_reviews": schema.LABELLED_REVIEWS_SCHEMA,
    "test_reviews": schema.LABELLED_REVIEWS_SCHEMA,
    "model_outputs": schema.MODEL_OUTPUTS_SCHEMA,
    "model_versions": schema.MODEL_VERSIONS_SCHEMA,
    "model_artifacts": schema.MODEL_ARTIFACTS_SCHEMA,
    "model_weights": schema.MODEL_WEIGHTS_SCHEMA,
    "documents": schema.DOCUMENTS_SCHEMA,
}

# An explicit schema reads missing columns as null, which would be mistaken for "unlabelled" or "no production model".
_TABLES_VALIDATED_ON_READ = ("train_reviews", "test_reviews", "model_versions")

_BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_validated_parquet(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read Parquet files, validating that they contain the expected columns."""
    return schema.require_columns(spark.read.parquet(path), expected_schema.names).to(
        expected_schema
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    if name in _TABLES_VALIDATED_ON_READ:
        return read_validated_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning by its key (the first column) if needed so costly per-row work uses all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), SCHEMAS[name].names[0]
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Raises if ``path`` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stream_parquet(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory.

    Each micro-batch reads at most ``max_files`` files, or by default about one input split per core. Files are read
    regardless of modification time to support backfills; Spark's default skips those over a week older than the newest.
    """
    reader = spark.readStream.schema(read_schema).options(
        recursiveFileLookup="true", maxFileAge="365000d"
    )
    if max_files is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not files.is_directory(spark, path):
        # The file source accepts a single file only as a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table with ``stream_parquet``, using its schema from ``SCHEMAS``."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], max_files)
