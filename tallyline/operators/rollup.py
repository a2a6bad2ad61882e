"""Per-key rollup of the most recent name, exact total, count and latest time.

A single transaction is a summary with count 1, and merging summaries is commutative and
associative. The same aggregation therefore serves batch rebuilds, streaming state and incremental
table updates, and Spark partially aggregates a hot key's rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = (
    "record_key",
    "client_name",
    "total_amount",
    "transaction_count",
    "latest_time",
)


def to_summary_columns(
    *, key: Column, name: Column, amount: Column, time: Column, order: Column
) -> list[Column]:
    """Return the columns that map a row of any keyed feed to a single-record summary.

    ``order``, stored as ``arrival``, determines the most recent name. ``amount`` must not be null.
    """
    return [
        key.alias("record_key"),
        name.alias("client_name"),
        amount.alias("total_amount"),
        F.lit(1).cast("bigint").alias("transaction_count"),
        time.alias("latest_time"),
        order.alias("arrival"),
    ]


def total_aggregates() -> list[Column]:
    """Return the order-independent aggregates: total, count and latest time."""
    total = F.sum("total_amount")
    count = F.sum("transaction_count")
    # With ANSI mode off, a sum that overflows is null and must not be reported as a valid total.
    overflow = F.raise_error(F.lit("A total amount is too large for its decimal type."))
    return [
        F.when(total.isNull() & count.isNotNull(), overflow)
        .otherwise(total)
        .alias("total_amount"),
        count.alias("transaction_count"),
        F.max("latest_time").alias("latest_time"),
    ]


def summary_aggregates() -> list[Column]:
    """Return all summary aggregates: the most recent name, even if null, and the totals."""
    return [
        F.max_by("client_name", "arrival").alias("client_name"),
        *total_aggregates(),
    ]


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries into one per key. Supports streaming."""
    return summaries_df.groupBy("record_key").agg(*summary_aggregates())
