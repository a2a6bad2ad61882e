"""Data quality checks for transaction records that the rollup drops, miscounts or would fail on."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.local_time import micros_between
from tallyline.functions.money import exact_multiple, zero
from tallyline.operators import json_records, running
from tallyline.operators.hot_keys import find_hot_keys
from tallyline.operators.screening import unfit_records
from tallyline.plans.bank.records import (
    MALFORMED_REASONS,
    TRANSACTION_FIELDS,
    accepted_transactions,
    validate_records,
)
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.session import new_run_folder
from tallyline.sinks.versioned_table import replace_table
from tallyline.sources.files import read_table
from tallyline.storage import materialise


def quarantine_records(records: DataFrame, output: str) -> DataFrame:
    """Write rejected records and their reasons to the quarantine table for repair and replay."""
    return replace_table(
        unfit_records(validate_records(records)), f"{output}/quarantine"
    )


def strict_stops(records: DataFrame) -> DataFrame:
    """Return each partition's strict-mode failure offset, processed totals and blocked count.

    The second pass decodes only the records before that offset.
    """
    stop_offsets = (
        validate_records(records)
        .filter(F.col("reason").isin(*MALFORMED_REASONS))
        .groupBy("partition_no")
        .agg(F.min("record_offset").alias("stop_offset"))
    )
    is_blocked = F.coalesce(
        F.col("record_offset") >= F.col("stop_offset"), F.lit(False)
    )
    masked = records.join(
        materialise(stop_offsets, "strict-stops"), "partition_no", "left"
    ).withColumn("record_value", F.when(~is_blocked, F.col("record_value")))
    accepted_amount = F.when(F.col("reason").isNull(), F.col("amount"))
    return (
        validate_records(masked)
        .groupBy("partition_no", "stop_offset")
        .agg(
            F.count(accepted_amount).alias("folded_count"),
            F.coalesce(F.sum(accepted_amount), zero()).alias("folded_amount"),
            F.count_if(is_blocked).alias("blocked_count"),
        )
    )


def split_keys(transactions: DataFrame) -> DataFrame:
    """Return per-partition counts and totals for keys that span multiple partitions."""
    partition_totals = transactions.groupBy("record_key", "partition_no").agg(
        F.count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
    )
    # After aggregation, each key has at most one row per topic partition.
    key_window = Window.partitionBy("record_key")
    return partition_totals.withColumns(
        {
            "partition_count": F.count("*").over(key_window).cast("int"),
            "key_total_amount": F.sum("total_amount").over(key_window),
        }
    ).filter(F.col("partition_count") > 1)


def find_out_of_order_transactions(records: DataFrame) -> DataFrame:
    """Return transactions that are out of event-time order per key and partition, with their delay."""
    event_time = F.col("transaction_time")
    previous_max_time = F.col("latest_before")
    with_previous_max = running.with_preceding_measures(
        accepted_transactions(records),
        ["record_key", "partition_no"],
        {"latest_before": running.max_measure(event_time)},
        find_hot_keys(records, "record_key"),
    )
    delay = micros_between(event_time, previous_max_time).alias("behind_micros")
    return with_previous_max.filter(event_time < previous_max_time).select(
        *POSITION_COLUMNS, "record_key", event_time, previous_max_time, delay
    )


def resent_transactions(records: DataFrame) -> DataFrame:
    """Return each accepted key-value pair that has duplicates, at its first position.

    Groups by the raw text first so that only duplicated values need decoding.
    """
    duplicates = (
        records.filter(F.col("record_value").isNotNull())
        .groupBy("record_key", "record_value")
        .agg(F.min(position()).alias("first"), F.count("*").alias("times_sent"))
        .filter(F.col("times_sent") > 1)
    )
    excess_amount = exact_multiple(F.col("amount"), F.col("times_sent") - 1).alias(
        "excess_amount"
    )
    return accepted_transactions(duplicates).select(
        "first.*", "record_key", "amount", "times_sent", excess_amount
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile each top-level JSON field and type: count, time range and whether it is in the schema."""
    expected_fields = [field.name for field in TRANSACTION_FIELDS]
    return (
        json_records.discover_fields(records, TRANSACTION_FIELDS)
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field_name").isin(expected_fields))
    )


def bank_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the transaction topic's rejected records and return them with their reasons.

    One row per record that the rollup rejects, unchanged. The reason is the first match among
    ``null_key``, ``null_value``, ``not_object``, ``bad_amount``, ``bad_time`` and ``bad_name``.
    """
    records = read_table(spark, data_dir, "bank_records")
    return quarantine_records(records, new_run_folder(spark, "bank-rejects")).drop(
        "record_time"
    )


def bank_strict_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first malformed record in each partition and count the records before and after it.

    One row per partition, for assessing the impact of strict mode. Records with a null key or value
    are skipped and do not fail the job. ``blocked_count`` includes the malformed record.
    """
    return strict_stops(read_table(spark, data_dir, "bank_records"))


def bank_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span partitions, for which partition-local state would publish partial sums.

    One row per such key and partition, with its count and total and the key's overall total.
    """
    return split_keys(
        accepted_transactions(read_table(spark, data_dir, "bank_records"))
    )


def bank_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late transactions and their delay, to help choose the allowed lateness.

    One row per accepted record whose event time is before the maximum seen so far for its key and
    partition, with the difference in microseconds.
    """
    return find_out_of_order_transactions(read_table(spark, data_dir, "bank_records"))


def bank_resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transactions and how much they inflate client totals.

    One row per key and raw value that was accepted more than once, at its first position.
    ``excess_amount`` is the sum of all occurrences after the first.
    """
    return resent_transactions(read_table(spark, data_dir, "bank_records"))


def bank_json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the JSON fields and types that producers send.

    One row per top-level field name and JSON type across values that are JSON objects, with its
    count and first and last seen times. Surfaces producer changes before they affect totals.
    """
    return profile_json_fields(read_table(spark, data_dir, "bank_records"))
