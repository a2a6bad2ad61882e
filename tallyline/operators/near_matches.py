"""Match strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import get_shuffle_partitions


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest to use as a fixed-size ID for a string in shuffles."""
    return F.unhex(F.md5(text))


def find_single_edit_edges(df: DataFrame, text_col: str) -> DataFrame:
    """Return enough edges between :func:`text_digest` values to connect all strings that differ
    by one inserted, deleted or substituted code point.

    A string of n code points matches 2n + 1 *patterns*, each made by inserting a wildcard or
    substituting one for a code point. Two strings are one edit apart if and only if they share a
    pattern, so it is enough to link each to the pattern's minimum digest. Strings sharing a pattern
    differ only at the wildcard, so their number is bounded by the alphabet size.
    """
    value = F.col(text_col)
    # Set the partition count explicitly: Spark would size it for the strings, not the patterns.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    distinct_df = df.select(value).repartition(num_partitions, value).distinct()
    # Wildcard 2i is inserted after i code points; wildcard 2i + 1 replaces the next code point.
    wildcards_df = distinct_df.withColumn("id", text_digest(value)).withColumn(
        "blank", F.explode(F.sequence(F.lit(0), 2 * F.length(value)))
    )
    prefix_len = F.shiftright("blank", 1)
    pattern = F.concat_ws(
        ":",
        prefix_len,
        F.left(value, prefix_len),
        F.substr(value, prefix_len + F.col("blank") % 2 + 1),
    )
    patterns_df = wildcards_df.select("id", text_digest(pattern).alias("pattern"))
    min_id = F.min("id").over(Window.partitionBy("pattern"))
    return patterns_df.select("id", min_id.alias("lowest")).filter(
        F.col("id") != F.col("lowest")
    )
