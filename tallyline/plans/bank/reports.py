"""Exact batch reports on clients and their transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.local_time import month_start
from tallyline.functions.money import abs_difference, from_units, to_units, zero
from tallyline.operators.components import with_connected_component
from tallyline.operators.group_totals import with_group_totals
from tallyline.operators.hot_keys import find_hot_keys
from tallyline.operators.medians import (
    with_median_by_bracketing,
    with_median_by_sorting,
)
from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.screening import filter_valid_records
from tallyline.plans.bank.records import (
    archived_transactions,
    decode_transactions,
    read_archived_transactions,
)
from tallyline.schemas import POSITION_COLUMNS
from tallyline.sources.files import read_table
from tallyline.storage import materialise


def totals_by_name(records: DataFrame) -> DataFrame:
    """Aggregate by the client name in the payload, which recovers records with a wrong or null key."""
    transactions = filter_valid_records(decode_transactions(records)).filter(
        F.col("client_name").isNotNull()
    )
    return transactions.groupBy("client_name").agg(
        F.sum("amount").alias("total_amount"),
        F.count("*").alias("transaction_count"),
        F.max("transaction_time").alias("latest_time"),
        F.count_distinct("record_key").alias("key_count"),
    )


def daily_statements(transactions: DataFrame) -> DataFrame:
    """Compute opening balance, credits, debits and closing balance per key and transaction date."""
    amount = F.col("amount")
    statement_date = F.col("transaction_time").cast("date").alias("statement_date")
    daily_totals = transactions.groupBy("record_key", statement_date).agg(
        F.count("*").alias("transaction_count"),
        F.sum(F.greatest(amount, zero())).alias("credits"),
        F.sum(F.least(amount, zero())).alias("debits"),
        F.sum(amount).alias("net"),
    )
    # After aggregation, each key has at most one row per calendar day.
    date_window = Window.partitionBy("record_key").orderBy("statement_date")
    opening_balance = F.sum("net").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    closing_balance = F.sum("net").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_totals.select(
        "record_key",
        "statement_date",
        "transaction_count",
        F.coalesce(opening_balance, zero()).alias("opening_balance"),
        "credits",
        "debits",
        closing_balance.alias("closing_balance"),
    )


def rank_top_clients(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` keys by total amount in each month, breaking ties by ascending key."""
    monthly_totals = transactions.groupBy(
        month_start("transaction_time"), "record_key"
    ).agg(
        F.sum("amount").alias("total_amount"), F.count("*").alias("transaction_count")
    )
    order_by = [F.desc("total_amount"), F.asc("record_key")]
    return top_n_per_group(monthly_totals, ["month_start"], order_by, top_n).select(
        "month_start", "rank_no", "record_key", "total_amount", "transaction_count"
    )


def cluster_linked_clients(transactions: DataFrame) -> DataFrame:
    """Return each non-empty key with the totals of its connected component.

    Each transaction forms an edge between its key and its client name.
    """
    key_name_totals = materialise(
        transactions.filter(F.col("record_key") != "")
        .groupBy("record_key", "client_name")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("transactions")),
        "client-names",
    )
    edges = key_name_totals.filter(F.col("client_name") != "").select(
        "record_key", "client_name"
    )
    key_totals = key_name_totals.groupBy("record_key").agg(
        F.sum("amount").alias("amount"), F.sum("transactions").alias("transactions")
    )
    aggregates = {
        "group_key": F.min("record_key"),
        "group_keys": F.count("*"),
        "group_total_amount": F.sum("amount"),
        "group_transaction_count": F.sum("transactions"),
    }
    components = with_connected_component(key_totals, "record_key", edges)
    component_totals = with_group_totals(
        components, "component", "record_key", aggregates
    )
    return component_totals.select("record_key", *aggregates)


def amount_outliers(
    archive: DataFrame, factor: int = 20, min_transactions: int = 20
) -> DataFrame:
    """Return transactions whose absolute amount is over ``factor`` MADs above their key's median.

    MAD is the median absolute deviation. Keys with too few transactions or a zero MAD are skipped.
    """
    transactions = archived_transactions(archive, "amount").withColumn(
        "size", abs_difference(to_units(F.col("amount")), F.lit(0))
    )

    def with_median_and_mad(
        df: DataFrame, with_median: Callable[..., DataFrame]
    ) -> DataFrame:
        medians = with_median(df, "record_key", "size", "centre")
        deviations = medians.withColumn(
            "deviation", abs_difference(F.col("size"), F.col("centre"))
        )
        return with_median(deviations, "record_key", "deviation", "spread")

    hot_keys = find_hot_keys(archive, "record_key")
    if hot_keys is None:
        scored = with_median_and_mad(transactions, with_median_by_sorting)
    else:
        hot_transactions = materialise(
            transactions.filter(hot_keys.is_hot), "hot-transactions"
        )
        scored = with_median_and_mad(
            transactions.filter(~hot_keys.is_hot), with_median_by_sorting
        ).unionByName(with_median_and_mad(hot_transactions, with_median_by_bracketing))
    # On overflow the threshold is null, so no amount exceeds it.
    threshold = F.try_multiply("spread", F.lit(factor))
    return scored.filter(
        (F.col("row_count") >= min_transactions)
        & (F.col("spread") > 0)
        & (F.col("size") - F.col("centre") > threshold)
    ).select(
        *POSITION_COLUMNS,
        "record_key",
        "amount",
        from_units(F.col("centre")).alias("median_size"),
        from_units(F.col("spread")).alias("median_deviation"),
    )


def bank_rollup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by client name instead of by record key.

    One row per name in the well-formed values, including those of records with a null key.
    ``key_count`` is the number of distinct keys that the rollup splits the client across.
    """
    return totals_by_name(read_table(spark, data_dir, "bank_records"))


def bank_daily_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement per client and active day, booking late transactions by event date.

    One row per key and transaction date in the archive. Debits are negative. The opening balance
    is the previous closing balance, or 0 on the first day.
    """
    return daily_statements(
        read_archived_transactions(spark, data_dir, "amount", "transaction_time")
    )


def bank_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by total amount in each month of the archive.

    One row per transaction month and rank. Debits reduce the total, and ties are broken by
    ascending key.
    """
    return rank_top_clients(
        read_archived_transactions(spark, data_dir, "amount", "transaction_time")
    )


def bank_linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keys linked by renames, spelling variants and joint accounts, with combined totals.

    One row per non-empty key in the archive. Each transaction links its key to its client name.
    A group is a connected component of those links, identified by its lowest key.
    """
    return cluster_linked_clients(
        read_archived_transactions(spark, data_dir, "client_name", "amount")
    )


def bank_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived transactions that are unusually large for their client.

    One row per transaction whose absolute amount is more than 20 median absolute deviations above
    the client's median, for clients with at least 20 transactions. Unlike means, medians are robust
    to the outliers themselves.
    """
    return amount_outliers(read_table(spark, data_dir, "bank_archive"))
