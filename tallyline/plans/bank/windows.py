"""Windowed streaming aggregations on transaction time: hourly totals, velocity alerts, sessions.

None of them uses a watermark. A single record dated a year ahead would advance it past all valid
traffic, and results would depend on micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.local_time import interval_literal
from tallyline.operators.rollup import total_aggregates
from tallyline.operators.sessions import compute_session_changes, session_pieces
from tallyline.plans.bank.records import accepted_transactions
from tallyline.sinks.keyed_table import DELETED, KeyedTable
from tallyline.sources.files import stream_table
from tallyline.streaming.job import StreamJob
from tallyline.streaming.merge import start_merge
from tallyline.streaming.stateful import StatefulStep

_WINDOW_KEY = ("record_key", "window_start")


def start_hourly_totals(
    job: StreamJob, records: DataFrame, grace: str = "24 hours"
) -> KeyedTable:
    """Maintain totals per client in one-hour tumbling windows of transaction time.

    A record sent ``grace`` or more after its window ends goes to the ``late`` side output instead.
    Each micro-batch is decoded once for both outputs.
    """
    transactions = accepted_transactions(records)
    is_late = F.col("record_time") - F.col("hour.end") >= interval_literal(grace)
    windowed = transactions.withColumn(
        "hour", F.window("transaction_time", "1 hour")
    ).select(
        "record_key",
        F.col("hour.start").alias("window_start"),
        F.when(is_late, F.struct(*transactions.columns)).alias("late"),
        F.col("amount").alias("total_amount"),
        F.lit(1).alias("transaction_count"),
        F.col("transaction_time").alias("latest_time"),
    )

    def aggregate_totals(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*_WINDOW_KEY, *extra_keys).agg(*total_aggregates())

    step = StatefulStep(job, "hourly_totals", aggregate_totals(windowed, "late").schema)
    totals = aggregate_totals(step.stream().filter(F.isnull("late")))
    table = job.table("hourly_totals", totals.schema, _WINDOW_KEY)
    late_log = job.log("late", transactions.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        step.put(aggregate_totals(batch, "late"), batch_id)
        late_log.append(
            step.read(batch_id).filter(F.isnotnull("late")).select("late.*"), batch_id
        )
        step.wait()

    step.start(totals, table.upsert)
    job.each_batch("intake", windowed, process_batch)
    return table


def start_velocity_alerts(
    job: StreamJob,
    records: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    threshold: int = 5,
) -> KeyedTable:
    """Upsert an alert for each client and sliding window with at least ``threshold`` debits."""
    debits = accepted_transactions(records).filter(F.col("amount") < 0)
    window_start = F.window("transaction_time", length, slide)["start"].alias(
        "window_start"
    )
    alerts = (
        debits.select("record_key", window_start, "amount")
        .groupBy(*_WINDOW_KEY)
        .agg(F.count("*").alias("debit_count"), F.sum("amount").alias("debit_amount"))
        .filter(F.col("debit_count") >= threshold)
    )
    return job.upsert("alerts", alerts, _WINDOW_KEY)


def start_sessions(
    job: StreamJob, records: DataFrame, gap: str = "30 minutes"
) -> KeyedTable:
    """Sessionise each client's transactions, grouping consecutive ones at most ``gap`` apart.

    A late record may extend a session or merge two; superseded sessions are deleted.
    """
    transactions = accepted_transactions(records).select(
        "record_key", "transaction_time", "amount"
    )
    schema = session_pieces(transactions, gap).withColumn(DELETED, F.lit(False)).schema
    table = job.table(
        "sessions", schema, ["record_key", "session_start"], group=["record_key"]
    )

    def merge_sessions(stored: DataFrame, incoming: DataFrame, _: int) -> DataFrame:
        return compute_session_changes(stored, incoming, gap).withColumnRenamed(
            "superseded", DELETED
        )

    start_merge(
        job,
        "sessions",
        table,
        transactions,
        partial(session_pieces, gap=gap),
        merge_sessions,
    )
    return table


def bank_hourly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals per client, excluding records sent a day or more after the hour ends.

    One row per key and clock hour of transaction time. Lateness depends only on a record's own
    delay, and late records are written to a side output.
    """
    with StreamJob.one_off(spark, "bank-hourly") as job:
        table = start_hourly_totals(job, stream_table(spark, data_dir, "bank_records"))
    return table.read()


def bank_velocity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten-minute windows in which a client made five or more debits.

    One row per key and window, which may indicate a stolen card or a producer stuck in a loop.
    Windows slide by five minutes of transaction time, and late debits are still counted.
    """
    with StreamJob.one_off(spark, "bank-alerts") as job:
        table = start_velocity_alerts(
            job, stream_table(spark, data_dir, "bank_records")
        )
    return table.read()


def bank_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's sessions, which end after more than 30 minutes of inactivity.

    One row per key and session, with its first and last transaction time, count and total. Late
    records are never dropped and may extend an existing session or merge two.
    """
    with StreamJob.one_off(spark, "bank-sessions") as job:
        table = start_sessions(job, stream_table(spark, data_dir, "bank_records"))
    return table.read()
