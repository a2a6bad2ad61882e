"""Single-pass estimates from mergeable sketches, for sizing and monitoring the rollup."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.local_time import month_start
from tallyline.functions.sketches import hll_sketch
from tallyline.plans.bank.records import (
    read_archived_transactions,
    filter_valid_archive,
)
from tallyline.sources.files import read_table

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
_SKETCH_MERGE_BUCKETS = 64


def estimate_active_clients(
    transactions: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Return each day's exact transaction count and approximate distinct key counts for that day,
    the last ``trailing_days`` days and all days to date.

    Duplicate rows are counted once without being shuffled, because both the HLL sketch and the
    offset bitmap ignore repeated values.
    """
    day = F.col("record_time").cast("date").alias("activity_date")
    offset_bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("record_offset"))
    buckets = transactions.groupBy(
        day, "partition_no", F.bitmap_bucket_number("record_offset")
    ).agg(
        F.bitmap_count(offset_bitmap).alias("records"),
        hll_sketch("record_key").alias("keys"),
    )
    daily_stats = buckets.groupBy("activity_date").agg(
        F.sum("records").alias("transaction_count"),
        F.hll_union_agg("keys").alias("keys"),
    )
    # An unpartitioned window is safe here: its input is only one sketch per calendar day.
    by_date = Window.orderBy(F.unix_date("activity_date"))

    def estimate_distinct_keys(range_start: int) -> Column:
        merged = F.hll_union_agg("keys").over(
            by_date.rangeBetween(range_start, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged)

    return daily_stats.select(
        "activity_date",
        "transaction_count",
        F.hll_sketch_estimate("keys").alias("clients_day"),
        estimate_distinct_keys(1 - trailing_days).alias(
            f"clients_{trailing_days}_days"
        ),
        estimate_distinct_keys(Window.unboundedPreceding).alias("clients_ever"),
    )


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return each month's exact count, min and max of amounts, and approximate p01, p50 and p99."""
    estimates = F.percentile_approx(
        F.col("amount").cast("double"),
        list(_QUANTILES.values()),
        math.ceil(1 / rank_error),
    )
    return transactions.groupBy(month_start("transaction_time")).agg(
        F.count("*").alias("transaction_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def find_frequent_keys(records: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all keys with at least ``share`` of the keyed records, and none with under half of that.

    Each scan task keeps one fixed-size frequent-items sketch, so shuffle size does not grow with
    key cardinality. The sketches are merged in buckets. A bucket's top-k list only misses keys
    below ``share / 10`` in that bucket, and its count error is under another ``share / 10``.
    """
    top_k = math.ceil(10 / share)
    sketch = F.call_function(
        "approx_top_k", F.col("record_key"), F.lit(top_k), F.lit(3 * top_k)
    )
    buckets = (
        records.filter(F.col("record_key").isNotNull())
        .select(
            "record_key",
            (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger"),
        )
        .groupBy("merger")
        .agg(sketch.alias("frequent"), F.count("*").alias("records"))
    )
    # An unpartitioned window is safe here: at most one row per merge bucket remains.
    keyed_record_count = F.sum("records").over(Window.partitionBy())
    return (
        buckets.withColumn("keyed_records", keyed_record_count)
        .select("keyed_records", F.inline("frequent"))
        .groupBy(F.col("item").alias("record_key"), "keyed_records")
        .agg(F.sum("count").alias("estimated_count"))
        .filter(F.col("estimated_count") >= 0.75 * share * F.col("keyed_records"))
        .select("record_key", "estimated_count", "keyed_records")
    )


def bank_active_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 30-day and all-time active clients; the last is the rollup's state size.

    Returns one row per day of record time in the archive. Transaction counts are exact; the three
    client counts come from sketches with a standard error below 1%.
    """
    return estimate_active_clients(
        filter_valid_archive(read_table(spark, data_dir, "bank_archive"))
    )


def bank_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and the 1st and 99th percentiles of archived amounts.

    Returns one row per month of transaction time, for setting limits and detecting drift. Count,
    minimum and maximum are exact; the rank error is at most 0.05% of the month's rows.
    """
    return estimate_amount_quantiles(
        read_archived_transactions(spark, data_dir, "amount", "transaction_time")
    )


def bank_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for 0.2% or more of the transaction topic, to detect skew early.

    Returns one row per hot key, with its estimated count and the exact number of keyed records.
    Record values are not read. Keys below 0.1% are never returned.
    """
    return find_frequent_keys(read_table(spark, data_dir, "bank_records"))
