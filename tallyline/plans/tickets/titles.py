"""Clustering of title variants and typos that split a movie's sales across several summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import folded
from tallyline.operators.components import with_connected_component
from tallyline.operators.group_totals import with_group_totals
from tallyline.operators.near_matches import find_single_edit_edges, text_digest
from tallyline.plans.tickets.records import valid_sales
from tallyline.sources.files import read_table
from tallyline.storage import materialise


def cluster_titles(sales: DataFrame, min_length: int = 8) -> DataFrame:
    """Return each raw title with its cluster's best-selling title and totals.

    Two titles are linked if they match after normalising case, whitespace and Unicode form, or if
    their normalised forms are at least ``min_length`` code points long and at edit distance 1.
    Clusters are the connected components of the resulting graph.
    """
    titles_df = materialise(
        sales.groupBy("movie_title")
        .agg(F.sum("ticket_count").alias("tickets"))
        .withColumn("form", folded(F.col("movie_title"))),
        "titles",
    )
    candidates_df = titles_df.select("form").filter(F.length("form") >= min_length)
    components_df = with_connected_component(
        titles_df.select(
            "movie_title", "tickets", text_digest(F.col("form")).alias("form_id")
        ),
        "form_id",
        find_single_edit_edges(candidates_df, "form"),
    )
    aggregations = {
        "main_title": F.min_by(
            "movie_title", F.struct(-F.col("tickets"), "movie_title")
        ),
        "cluster_titles": F.count("*"),
        "cluster_tickets": F.sum("tickets"),
    }
    clusters_df = with_group_totals(
        components_df, "component", "movie_title", aggregations
    )
    return clusters_df.select("movie_title", "tickets", *aggregations)


def ticket_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title variant with its movie's main title and combined ticket total.

    One row per raw title. Variants are clustered if they differ only in case, whitespace or Unicode
    form, or are connected by a chain of single edits. The best-selling variant is the main title.
    """
    return cluster_titles(valid_sales(read_table(spark, data_dir, "ticket_events")))
