"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow.llm.frames import store


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The number of steps is logarithmic, even for a chain. Each step is a partial aggregation and a join whose skewed
    keys Spark can split, so a node's neighbours are never collected in a single task.
    """
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    current_edges_df = store(oriented_df.filter("node != root").distinct(), "links")
    while not _is_star_forest(current_edges_df):
        current_edges_df = _small_star(_large_star(current_edges_df))
    return current_edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees_df.filter("has_root = 1 AND degree > 1").count() == 0


def _compute_min_roots(edges_df: DataFrame) -> DataFrame:
    return store(
        edges_df.groupBy("node").agg(F.min("root").alias("least")), "least-roots"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges_df.join(
        _compute_min_roots(edges_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return store(
        joined_df.select("node", F.coalesce("least", "root").alias("root")), "links"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    updated_edges_df = edges_df.join(_compute_min_roots(edges_df), "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )
    return store(updated_edges_df.distinct(), "links")
