"""Corpus queries over the tables in a data directory, each exposed as a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe, repartition_if_needed
from aspectflow.llm import (
    chat,
    decontamination,
    jaccard,
    language_model,
    line_dedup,
    mixing,
    quality,
    secret_scan,
)
from aspectflow.llm.frames import join_decisions
from aspectflow.llm.substring_dedup import repeated_spans, remove_spans
from aspectflow.llm.url_filter import evaluate_url_rules
from aspectflow.sources.tables import table_path

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read(spark, data_dir, "documents"), "doc_id")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard.jaccard_join(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_url_rules(read(spark, data_dir, "pages"), rules)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return language_model.score_leave_one_out(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by kind, a digest of the regex spans, and all spans as ``kind:start:end``.

    Regex spans cover the full match, so an assignment's span runs from the name to the end of the value.
    """
    docs = read_documents(spark, data_dir)
    findings = secret_scan.scan_secrets(
        docs, secret_scan.fit_tagger_to_corpus(docs), whole_matches=True
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    regex_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.PATTERNS)
    )
    return findings.select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("tagged"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and benchmark items in exact 10-gram matches, plus items with only near matches."""
    contamination = decontamination.measure_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark"), slop=2
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a digest of the remaining text."""
    docs = read_documents(spark, data_dir)
    kept_sha256 = F.sha2(
        line_dedup.apply_keep_bitmap(F.col("row.text"), F.col("keep")), 256
    ).alias("kept_sha256")
    return join_decisions(docs, line_dedup.compute_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using per-language thresholds calibrated on the labels."""
    evaluated_docs = quality.evaluate_quality(
        read_documents(spark, data_dir), read(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluated_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "level", broken_rules
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, assigning ``SOURCE_WEIGHTS`` round-robin to the ordered sources."""
    plan = mixing.plan_mixture(
        read_documents(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's token ids, with a loss mask over the assistant messages."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and masks, and return counts and digests of the result."""
    digests = chat.conversation_digests(chat.decode_chats(chat.format_chats(turns)))
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each passage's first occurrence; return per-document repeated and removed byte counts and remaining text."""
    docs = read_documents(spark, data_dir)

    def sum_span_bytes(spans_column: str) -> Column:
        total = F.aggregate(
            spans_column,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return F.zeroifnull(total).alias(f"{spans_column}_bytes")

    formatted_spans = F.concat_ws(
        ",",
        F.transform(
            "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
        ),
    )
    return join_decisions(docs, repeated_spans(docs)).select(
        "doc_id",
        F.col("repeated").isNotNull().alias("has_repeats"),
        sum_span_bytes("repeated"),
        sum_span_bytes("removed"),
        formatted_spans.alias("removed_spans"),
        remove_spans(F.col("row.text"), F.col("removed")).alias("text"),
    )
