"""Remove boilerplate lines shared by many documents, such as menus and footers, without sorting any text.

Only a digest of each line is shuffled. The digests are range-partitioned and sorted by document and position, so one
pass finds the first occurrence of a line in each document and in the corpus. The result is one bitmap per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.llm.frames import ascii_lower, let, store, select_texts, join_decisions
from aspectflow.operators.ranges import RangePartitioner

_WHITESPACE = " \t\n\v\f\r"


def compute_keep_bitmaps(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Compute a run-length encoded bitmap of the lines to keep in each document.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep``, the inclusive runs (``first``, ``last``) of kept lines.

    Texts are split at line feeds; a null or empty text is one empty line. A line's key is the line with whitespace
    trimmed and A-Z lower-cased. If a key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents, all its occurrences are dropped; ``keep_first`` retains the first one, ordered by id and position. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    lines = store(_hash_lines(select_texts(docs), min_chars), "line-digests")
    occurrences = _count_line_occurrences(lines.filter(F.col("digest").isNotNull()))
    is_exempt = F.col("is_first") if keep_first else F.lit(False)
    dropped = occurrences.filter((F.col("n_docs") >= min_docs) & ~is_exempt)
    dropped_by_doc = dropped.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("position")).alias("gaps")
    )
    line_counts = lines.groupBy("doc_id").agg(F.count("*").alias("n_lines"))

    positions = F.coalesce("gaps", F.array())
    lower_bounds = F.array_prepend(positions, -1)
    upper_bounds = F.array_append(positions, F.col("n_lines").cast("int"))
    runs = F.zip_with(
        lower_bounds,
        upper_bounds,
        lambda low, high: F.struct((low + 1).alias("first"), (high - 1).alias("last")),
    )
    return line_counts.join(dropped_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_lines",
        F.size(positions).cast("long").alias("n_dropped"),
        F.filter(runs, lambda run: run["first"] <= run["last"]).alias("keep"),
    )


def apply_keep_bitmap(text: Column, keep: Column) -> Column:
    """Return the lines of ``text`` selected by the ``keep`` bitmap, joined by line feeds."""
    positions = F.flatten(
        F.transform(keep, lambda run: F.sequence(run["first"], run["last"]))
    )
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(
        lines,
        lambda line_array: F.array_join(
            F.transform(positions, lambda position: line_array[position]), "\n"
        ),
    )


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Remove the common lines identified by ``compute_keep_bitmaps``.

    A text with no dropped lines is unchanged, even if null. A text with all its lines dropped becomes an empty string.
    """
    changed = (
        compute_keep_bitmaps(docs, min_docs, min_chars, keep_first)
        .filter("n_dropped > 0")
        .select("doc_id", "keep")
    )
    text = F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(
        apply_keep_bitmap(F.col("row.text"), F.col("keep"))
    )
    return (
        join_decisions(docs, changed)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
    digest = F.when(
        F.length("line") >= min_chars, F.unhex(F.md5(ascii_lower(F.col("line"))))
    )
    return stripped.select("doc_id", "position", digest.alias("digest"))


def _count_line_occurrences(lines: DataFrame) -> DataFrame:
    """For each line, return the document frequency of its key and whether it is that key's first occurrence.

    A hot key is spread over several range partitions by document id. The few keys that may span a partition boundary
    are aggregated separately.
    """
    partitioner = RangePartitioner.of(lines, "digest", "doc_id")
    location = F.struct("doc_id", "position")
    boundary_groups = lines.join(
        partitioner.split_keys(lines.sparkSession), "digest", "semi"
    ).groupBy("digest")
    boundary_stats = boundary_groups.agg(
        F.count_distinct("doc_id").alias("docs_across"),
        F.min(location).alias("first_across"),
    )

    key_window = Window.partitionBy("range", "digest").orderBy("doc_id", "position")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = lines.withColumn("range", partitioner.number()).repartition("range")
    windowed = partitioned.withColumn("previous_doc", F.lag("doc_id").over(key_window))
    is_first_in_doc = ~F.col("previous_doc").eqNullSafe(F.col("doc_id"))
    windowed = windowed.withColumn(
        "docs_here", F.count_if(is_first_in_doc).over(unbounded_window)
    )
    return windowed.join(F.broadcast(boundary_stats), "digest", "left").select(
        "doc_id",
        "position",
        F.coalesce("docs_across", "docs_here").alias("n_docs"),
        F.coalesce(
            F.col("first_across") == location, F.col("previous_doc").isNull()
        ).alias("is_first"),
    )
