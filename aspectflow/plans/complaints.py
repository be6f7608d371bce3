"""Complaint analysis queries for sellers."""

from pyspark.sql import DataFrame, SparkSession

from aspectflow.operators import complaints, opinion_sets, themes
from aspectflow.sources.tables import read_table, read_repartitioned_table


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an aspect's complaint rate was at least three times the previous week's rate."""
    return complaints.complaint_spikes(read_table(spark, data_dir, "scored_reviews"))


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 bigrams most typical of each aspect's negative reviews."""
    return complaints.complaint_phrases(
        read_repartitioned_table(spark, data_dir, "scored_reviews")
    )


def frequent_opinion_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of opinions, with their support and lift."""
    return opinion_sets.frequent_opinion_sets(
        read_table(spark, data_dir, "scored_reviews")
    )


def discover_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each aspect's negative reviews into themes and list their top terms."""
    return themes.discover_complaint_themes(
        read_repartitioned_table(spark, data_dir, "scored_reviews")
    )
