"""Consumers of the bank output topic, a changelog of JSON summaries with null tombstones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import exact_difference
from tallyline.operators import running
from tallyline.operators.hot_keys import find_hot_keys
from tallyline.operators.ranking import latest_per_key
from tallyline.operators.rollup import SUMMARY_COLUMNS
from tallyline.plans.bank.records import decode_summaries
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.session import new_run_folder
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.versioned_table import replace_table
from tallyline.sources.files import read_table, stream_table
from tallyline.streaming.distinct import start_deduplicated_sink
from tallyline.streaming.job import StreamJob

_DECODED_COLUMNS = (*POSITION_COLUMNS, "record_key", "status", *SUMMARY_COLUMNS[1:])


def compact_log(summary_log: DataFrame, output: str) -> DataFrame:
    """Write the latest record per non-deleted key, preserving its value, partition and offset."""
    latest = latest_per_key(summary_log, ["record_key"], position())
    compacted = latest.filter(F.col("record_value").isNotNull())
    columns = ("record_key", *POSITION_COLUMNS, "record_time", "record_value")
    return replace_table(compacted.select(*columns), f"{output}/compacted")


def get_latest_summaries(decoded_log: DataFrame) -> DataFrame:
    """Return the latest well-formed summary per key, unless a tombstone follows it."""
    well_formed = decoded_log.filter(F.col("status") != "malformed").select(
        *_DECODED_COLUMNS
    )
    latest = latest_per_key(well_formed, ["record_key"], position())
    return latest.filter(F.col("status") == "summary").select(*SUMMARY_COLUMNS)


def start_monitor(job: StreamJob, summary_log: DataFrame) -> KeyedTable:
    """Stream the output topic from the beginning, writing each record's key and decoded summary."""
    return start_deduplicated_sink(
        job, "published", decode_summaries(summary_log).select(*_DECODED_COLUMNS)
    )


def compute_summary_deltas(summary_log: DataFrame) -> DataFrame:
    """Compute each well-formed summary's delta and check it against the rollup invariants.

    The count must strictly increase and the latest time must never decrease. A tombstone resets
    the key's history.
    """
    well_formed = decode_summaries(summary_log).filter(F.col("status") != "malformed")
    summary = F.when(F.col("status") == "summary", F.struct(*SUMMARY_COLUMNS[1:]))
    with_previous = running.with_preceding_measures(
        well_formed.select(*_DECODED_COLUMNS).distinct(),
        ["record_key"],
        {"before": running.last(summary)},
        find_hot_keys(summary_log, "record_key"),
    )

    previous = F.col("before")
    total = F.col("total_amount")
    count_delta = F.col("transaction_count") - F.coalesce(
        previous["transaction_count"], F.lit(0)
    )
    change_kind = (
        F.when(previous.isNull(), "first")
        .when(summary.eqNullSafe(previous), "repeat")
        .when(count_delta <= 0, "count_not_rising")
        .when(F.col("latest_time") < previous["latest_time"], "time_fell")
        .otherwise("advance")
    )
    return with_previous.filter(F.col("status") == "summary").select(
        *POSITION_COLUMNS,
        "record_key",
        count_delta.alias("count_delta"),
        F.when(previous.isNull(), total)
        .otherwise(exact_difference(total, previous["total_amount"]))
        .alias("amount_delta"),
        change_kind.alias("change_kind"),
    )


def bank_summary_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bank output log to the latest record per key, applying tombstones.

    One row per key whose last record in arrival order has a non-null value. That record keeps its
    value, partition and offset, even if it is malformed.
    """
    summary_log = read_table(spark, data_dir, "bank_summary_log")
    return compact_log(summary_log, new_run_folder(spark, "bank-compaction"))


def bank_summary_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key and summary published to the bank output topic.

    One row per partition and offset, including superseded versions. ``status`` is ``summary`` for
    a decoded value, ``deleted`` for a tombstone or ``malformed`` for an invalid value.
    """
    with StreamJob.one_off(spark, "bank-monitor") as job:
        published = start_monitor(
            job, stream_table(spark, data_dir, "bank_summary_log")
        )
    return published.read()


def bank_summary_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bank output log to deltas, flagging updates that violate rollup invariants.

    One row per well-formed summary, with the change in count and total since the key's previous
    summary. ``change_kind`` is ``first``, ``repeat``, ``count_not_rising``, ``time_fell`` or
    ``advance``.
    """
    return compute_summary_deltas(read_table(spark, data_dir, "bank_summary_log"))
