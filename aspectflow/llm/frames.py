"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.cluster import fits_broadcast, new_work_dir
from aspectflow.sources import files

# In Java regexes, whitespace is ASCII only: the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z, so that keys do not depend on the locale or Unicode version."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside an array function."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the shared work directory and read it back.

    This truncates the lineage, so upstream shuffle files are released immediately. It also gives Spark accurate size
    statistics and lets it split skewed partitions in a later join, which it cannot do directly after an aggregation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"{name}-{files.OWN_MARK}")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def delete_stored_tables(*tables: DataFrame) -> None:
    """Delete tables created by ``store`` in this run. They must no longer be in use."""
    for table in tables:
        for directory in {
            path.rpartition("/")[0] for path in files.get_input_paths(table)
        }:
            files.remove_if_owned(table.sparkSession, directory)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose text sorts last.

    The ids are checked first to avoid shuffling the texts when there are no duplicates.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    ranked = docs.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(dedup_window)
    )
    return ranked.filter("rank = 1").select("row.*")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a unique ``doc_id``, ``text`` with nulls replaced by empty strings, and any ``extra_columns``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), text, *extra_columns
    )


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left-join documents, packed into a ``row`` struct, to ``decisions``. A shuffle hash join avoids sorting texts."""
    return _pack_rows(docs).join(decisions.hint("shuffle_hash"), "doc_id", "left")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ids are in ``excluded``. The join shuffles texts only if the ids cannot be broadcast."""
    ids = store(excluded.select("doc_id"), "unwanted")
    # An id takes about eight times its raw size in a hash table.
    strategy = "broadcast" if fits_broadcast(ids, one_of=8) else "shuffle_hash"
    return (
        _pack_rows(docs).join(ids.hint(strategy), "doc_id", "left_anti").select("row.*")
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
