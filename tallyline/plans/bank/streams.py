"""Additional streaming jobs on the transaction topic: landing and deduplicated totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.rollup import total_aggregates
from tallyline.operators.screening import (
    PART_COLUMN,
    QUARANTINE,
    QUARANTINE_COLUMNS,
    with_quarantine_partition,
)
from tallyline.plans.bank.records import accepted_transactions, decode_transactions
from tallyline.schemas import POSITION_COLUMNS
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.files import stream_table
from tallyline.streaming.distinct import CHAINED_AGGREGATE_SETTINGS, deduplicate_stream
from tallyline.streaming.job import AppendOnlyTable, StreamJob

_TRANSACTIONS_OUTPUT = "transactions"


@dataclass(frozen=True)
class LandingOutputs:
    """The transaction and quarantine partitions of the landing table."""

    table: AppendOnlyTable

    def read(self) -> DataFrame:
        """Return the decoded transactions."""
        fields = ("client_name", "amount", "transaction_time")
        return self._part(_TRANSACTIONS_OUTPUT).select(
            *POSITION_COLUMNS, "record_key", "record_date", *fields
        )

    def quarantined(self) -> DataFrame:
        """Return the raw quarantined records with their rejection reasons."""
        return self._part(QUARANTINE).select(*QUARANTINE_COLUMNS)

    def _part(self, name: str) -> DataFrame:
        return self.table.read().filter(F.col(PART_COLUMN) == name)


def start_landing(job: StreamJob, records: DataFrame) -> LandingOutputs:
    """Decode the raw topic into a typed table partitioned by date, and quarantine invalid records.

    Writes the ``part=transactions`` and ``part=quarantine`` partitions of the ``landed`` output in
    a single pass and a single commit. The query is stateless and needs no shuffle.
    """
    routed = with_quarantine_partition(
        decode_transactions(records), F.isnull("reason"), _TRANSACTIONS_OUTPUT
    )
    with_date = routed.withColumn("record_date", F.col("record_time").cast("date"))
    return LandingOutputs(
        job.append("landed", with_date, partition_by=[PART_COLUMN, "record_date"])
    )


def start_deduplicated_rollup(job: StreamJob, records: DataFrame) -> KeyedTable:
    """Maintain client totals over deduplicated transactions.

    Transactions are deduplicated by key and a digest of the raw value. The deduplication state
    never expires, since a duplicate may arrive at any time.
    """
    transactions = accepted_transactions(records).select(
        "record_key",
        F.unhex(F.sha2("record_value", 256)).alias("digest"),
        F.col("amount").alias("total_amount"),
        F.col("transaction_time").alias("latest_time"),
    )
    totals = (
        deduplicate_stream(transactions)
        .withColumn("transaction_count", F.lit(1))
        .groupBy("record_key")
        .agg(*total_aggregates())
    )
    return job.with_settings(CHAINED_AGGREGATE_SETTINGS).upsert(
        "summaries", totals, ["record_key"]
    )


def bank_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw stream into a typed landing table and return the well-formed transactions.

    One row per record, including those with a null key, partitioned by record date. Downstream jobs
    can read a day of typed columns instead of parsing the topic again.
    """
    with StreamJob.one_off(spark, "bank-landing") as job:
        landing = start_landing(job, stream_table(spark, data_dir, "bank_records"))
    return landing.read()


def bank_rollup_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total, count and latest time after deduplicating producer retries.

    One row per key. Records with the same key and an identical raw value count once, however far
    apart they arrive.
    """
    with StreamJob.one_off(spark, "bank-dedup") as job:
        table = start_deduplicated_rollup(
            job, stream_table(spark, data_dir, "bank_records")
        )
    return table.read()
