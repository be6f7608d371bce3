"""Read and validate CSV files of labelled reviews submitted by annotators.

Files are loaded one per row (``schema.REVIEW_FILES_SCHEMA``) so that each is validated and parsed using its own
header. A file is valid if its header contains an exact match for every name in ``CSV_COLUMNS``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.functions.csv_text import (
    parse_csv_line,
    parse_csv_header,
    split_csv_lines,
    parse_code,
)
from aspectflow.schema import CSV_COLUMNS, LABEL_COLUMNS, require_columns

DATASETS = ("train", "test")


def read_csv_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read each CSV file at ``path`` as one row tagged with ``dataset``. ``file_id`` hashes the path and dataset."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.xxhash64("_metadata.file_path", F.lit(dataset)).alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("value").alias("content"),
        "_metadata.file_path",
    )


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled reviews from CSV files that share a header and may be too large to load as single rows.

    ``review_id`` is derived from the file name, file size and record number, so the holdout split is reproducible
    on any cluster. Raises if a required column is missing.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    require_columns(raw_df, CSV_COLUMNS)
    file_hash = F.xxhash64("_metadata.file_name", "_metadata.file_size")
    # Multiline CSV files are not splittable, so a single task reads each file's records in order.
    indexed_df = raw_df.withColumns(
        {"_file": file_hash, "_place": F.monotonically_increasing_id()}
    )
    record_no = F.row_number().over(Window.partitionBy("_file").orderBy("_place"))
    text, *labels = (indexed_df[name] for name in CSV_COLUMNS)
    return indexed_df.select(
        F.xxhash64("_file", record_no).alias("review_id"),
        text.alias("review"),
        *(parse_code(label).alias(name) for label, name in zip(labels, LABEL_COLUMNS)),
    )


def _missing_columns(header: Column) -> Column:
    return F.array_except(F.lit(list(CSV_COLUMNS)), F.coalesce(header, F.array()))


def _has_required_columns(content_col: str) -> Column:
    return F.size(_missing_columns(parse_csv_header(content_col))) == 0


def check_headers(review_files: DataFrame) -> DataFrame:
    """Validate each file's header, replacing ``content`` with a status, missing columns and an extra column count."""
    header = F.col("header")
    status = (
        F.when(F.col("content").isNull(), "absent")
        .when(header.isNull(), "empty")
        .when(F.size(_missing_columns(header)) > 0, "missing_columns")
        .otherwise("ok")
    )
    extra_count = F.size(
        F.filter(F.coalesce(header, F.array()), lambda name: ~name.isin(*CSV_COLUMNS))
    )
    # The explode blocks predicate pushdown, so a downstream filter on status does not parse the header again.
    return (
        review_files.withColumn(
            "header", F.explode(F.array(parse_csv_header("content")))
        )
        .withColumns(
            {
                "status": status,
                "missing_columns": _missing_columns(header),
                "extra_columns": extra_count,
            }
        )
        .drop("content", "header")
    )


def find_rejected_files(review_files: DataFrame) -> DataFrame:
    """Return the ``check_headers`` results for files that fail validation."""
    return check_headers(review_files).filter(F.col("status") != "ok")


def parse_labelled_records(review_files: DataFrame) -> DataFrame:
    """Parse the valid files into one typed row per record.

    Empty or missing reviews and invalid labels become null. ``is_valid`` is true if all eight labels are non-null.
    """
    positions = F.array(
        *(F.expr(f"int(array_position(header, '{name}')) - 1") for name in CSV_COLUMNS)
    )
    lines = (
        review_files.withColumn("header", parse_csv_header("content"))
        .withColumn("positions", positions)
        .select(
            "file_id",
            "dataset",
            "positions",
            F.posexplode(
                F.when(F.array_min("positions") >= 0, split_csv_lines("content"))
            ).alias("record_no", "line"),
        )
    )
    text, *labels = (
        F.expr(f"get(cells, positions[{index}])") for index in range(len(CSV_COLUMNS))
    )
    records = lines.filter("record_no > 0").withColumn("cells", parse_csv_line("line"))
    return records.select(
        "file_id",
        "record_no",
        "dataset",
        F.nullif(text, F.lit("")).alias("review"),
        *(parse_code(label).alias(name) for label, name in zip(labels, LABEL_COLUMNS)),
    ).withColumn(
        "is_valid",
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in LABEL_COLUMNS)),
    )


def summarize_datasets(review_files: DataFrame) -> DataFrame:
    """Count files, valid files and records in the train and test datasets. A dataset is ready if it has records."""
    record_counts = review_files.filter(F.col("dataset").isin(*DATASETS)).select(
        "dataset",
        "file_id",
        F.when(
            _has_required_columns("content"), F.size(split_csv_lines("content")) - 1
        ).alias("records"),
    )
    placeholders = create_local_dataframe(
        review_files.sparkSession, [(name,) for name in DATASETS], "dataset string"
    )
    return (
        record_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.count("file_id").alias("files"),
            F.count("records").alias("usable_files"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        )
        .withColumn("is_ready", F.col("records") > 0)
    )
