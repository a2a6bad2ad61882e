"""Incremental sessionisation, where late records can extend or merge existing sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.local_time import interval_literal

SESSION_COLUMNS = (
    "record_key",
    "session_start",
    "session_last",
    "transaction_count",
    "total_amount",
)


def session_pieces(transactions: DataFrame, gap: str) -> DataFrame:
    """Aggregate to one partial session per key and tumbling window of length ``gap``.

    Records in the same window cannot be further apart than the gap. The output has at most one row
    per key and window, regardless of how many records the key had.
    """
    windowed = transactions.groupBy("record_key", F.window("transaction_time", gap))
    return windowed.agg(
        F.min("transaction_time").alias("session_start"),
        F.max("transaction_time").alias("session_last"),
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
    ).select(*SESSION_COLUMNS)


def compute_session_changes(
    stored_df: DataFrame, partials_df: DataFrame, gap: str
) -> DataFrame:
    """Compute the changes from merging new partial sessions into their keys' stored sessions.

    Returns a complete row for each new or updated session, and a row flagged ``superseded`` for
    each stored session that was merged into one with a different start time.
    """
    combined_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
        partials_df.withColumn("is_new", F.lit(True))
    )
    key_window = Window.partitionBy("record_key").orderBy("session_start", "is_new")
    previous_end = F.max("session_last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = combined_df.withColumn(
        "opens", F.col("session_start") - previous_end > interval_literal(gap)
    ).withColumn("session_no", F.count_if("opens").over(key_window))

    sessions_df = numbered_df.groupBy("record_key", "session_no").agg(
        F.min("session_start").alias("new_start"),
        F.max("session_last").alias("session_last"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_amount").alias("total_amount"),
        F.collect_list(F.when(~F.col("is_new"), F.col("session_start"))).alias(
            "old_starts"
        ),
        F.bool_or("is_new").alias("changed"),
    )
    start_times = F.explode(F.array_union(F.array("new_start"), "old_starts"))
    is_superseded = (F.col("session_start") != F.col("new_start")).alias("superseded")
    changed_df = sessions_df.filter("changed").withColumn("session_start", start_times)
    return changed_df.select(*SESSION_COLUMNS, is_superseded)
