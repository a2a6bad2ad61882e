"""Reconcile a streaming rollup's output against a batch recomputation from its input.

Streaming totals are correct only if the checkpoint is. Run this after a restore, upgrade or manual
repair to verify that no record was lost or double-counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.bank import rollup as bank
from tallyline.plans.bank.records import accepted_transactions
from tallyline.plans.tickets import rollup as tickets
from tallyline.sources.files import read_table, stream_table
from tallyline.streaming.job import StreamJob


def reconcile(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Compare two tables that have the same columns and one row per key.

    Each key gets a ``verdict``: ``match``, ``differs``, ``missing`` (only in ``expected``) or
    ``unexpected`` (only in ``actual``).
    """
    summary = F.struct(*(name for name in expected.columns if name != key))
    joined = expected.select(key, summary.alias("expected")).join(
        actual.select(key, summary.alias("found")), key, "full"
    )
    verdict = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("found") == F.col("expected"), "match")
        .otherwise("differs")
    )
    return joined.select(F.col(key).alias("record_key"), verdict.alias("verdict"))


def reconcile_bank(records: DataFrame, home: str) -> DataFrame:
    """Reconcile a stopped bank rollup's state against its input and count keys per verdict."""
    expected = bank.summarise_transactions(accepted_transactions(records))
    actual = bank.read_saved_state(records.sparkSession, home)
    return _count_verdicts("bank", reconcile(expected, actual, "record_key"))


def reconcile_tickets(events: DataFrame, home: str) -> DataFrame:
    """Reconcile a typed ticket rollup against its input and count titles per verdict."""
    expected = tickets.summarise_events(events)
    job = StreamJob(events.sparkSession, home)
    actual = job.table(
        tickets.SUMMARIES_OUTPUT, expected.schema, ["movie_title"]
    ).read()
    return _count_verdicts("tickets", reconcile(expected, actual, "movie_title"))


def _count_verdicts(rollup_name: str, verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(F.lit(rollup_name).alias("rollup_name"), "verdict").agg(
        F.count("*").alias("key_count"), F.min("record_key").alias("lowest_key")
    )


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between both streaming rollups and a batch recomputation.

    One row per rollup and verdict, with the lowest key as a starting point for debugging.
    """
    with StreamJob.one_off(spark, "reconciled-rollups") as job:
        records = stream_table(spark, data_dir, "bank_records")
        bank.start_summaries(job.part("bank"), accepted_transactions(records))
        events = stream_table(spark, data_dir, "ticket_events")
        tickets.start_typed_rollup(job.part("tickets"), events)
    bank_counts = reconcile_bank(
        read_table(spark, data_dir, "bank_records"), job.path("bank")
    )
    ticket_counts = reconcile_tickets(
        read_table(spark, data_dir, "ticket_events"), job.path("tickets")
    )
    return bank_counts.unionByName(ticket_counts)
