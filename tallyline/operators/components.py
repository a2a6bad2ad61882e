"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of passes
is polylogarithmic even for long chains, and the number of edges never grows. To avoid skew, a
node's neighbours are only ever aggregated to their minimum, and high-degree nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.group_totals import with_group_totals
from tallyline.storage import materialise


def with_connected_component(
    df: DataFrame, node_col: str, input_edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column holding the smallest node in each row's connected component.

    ``input_edges`` must have two non-null columns of the same type as ``node_col``. An isolated
    node is its own component.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = _materialise_edges(edges)
    while not _is_star_forest(edges):
        edges = _materialise_edges(_small_star(_large_star(edges)))
    roots_df = edges.select(
        F.col("high").alias(node_col), F.col("low").alias("component")
    )
    return df.join(roots_df, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _materialise_edges(edges: DataFrame) -> DataFrame:
    return materialise(edges.filter(F.col("high") != F.col("low")).distinct(), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
    )
    aggs = {"lowest": F.min(F.least("node", "neighbour"))}
    return (
        with_group_totals(
            edges.select(F.inline(both_directions)), "node", "neighbour", aggs
        )
        .filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("high"), F.col("lowest").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_group_totals(
        edges.distinct(), "high", "low", {"lowest": F.min("low")}
    ).select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
