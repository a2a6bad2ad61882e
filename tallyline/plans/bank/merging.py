"""Incremental batch upserts into a stored table of client summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.rollup import SUMMARY_COLUMNS, summary_aggregates
from tallyline.plans.bank.records import decode_summaries, validate_archive
from tallyline.plans.bank.rollup import SUMMARIES_OUTPUT, summarise_archive
from tallyline.plans.bank.summary_log import get_latest_summaries
from tallyline.session import new_run_folder, run_concurrently
from tallyline.sinks.batch_log import (
    BATCH_ID,
    BatchLog,
    fingerprint,
    require_matching_fingerprint,
)
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.files import read_table
from tallyline.storage import materialise


def merge_into_summaries(
    summary_log: DataFrame, archive: DataFrame, output: str, batch_id: int = 0
) -> DataFrame:
    """Merge a batch of newer archived transactions into a previous deployment's summaries.

    The first call seeds the table with the latest valid summary per key in ``summary_log``. Each
    call merges ``archive`` under its ``batch_id``, atomically and idempotently. It is an error to
    reuse an id with different input, or to use a new id lower than an existing one. Returns the
    stored table, where ``outcome`` is the result of the last merge that affected the key.
    """
    if batch_id < 0:
        raise ValueError("Batch ids count from 0.")
    spark = archive.sparkSession
    published = decode_summaries(summary_log)
    initial_summaries = get_latest_summaries(published).withColumn(
        "outcome", F.lit("unchanged")
    )
    malformed = published.filter(F.col("status") == "malformed").select(
        *summary_log.columns
    )
    rejected = validate_archive(archive).filter(F.col("reason").isNotNull())

    # Merge lookups prune snapshot buckets and skip pages in the sorted batches written since.
    table = KeyedTable(
        spark,
        f"{output}/{SUMMARIES_OUTPUT}",
        initial_summaries.schema,
        ["record_key"],
        snapshot_every=1,
    )
    malformed_log = BatchLog(spark, f"{output}/malformed_summaries", malformed.schema)
    rejected_log = BatchLog(spark, f"{output}/unusable_transactions", rejected.schema)
    fingerprint_log = BatchLog(
        spark, f"{output}/merged_inputs", fingerprint(archive).schema
    )
    if fingerprint_log.has(batch_id):
        stored_fingerprint = fingerprint_log.read([batch_id]).drop(BATCH_ID)
        require_matching_fingerprint(
            stored_fingerprint, fingerprint(archive), table.changes.folder(batch_id)
        )
    else:
        fingerprint_log.append(fingerprint(archive), batch_id)

    if not table.changes.has(batch_id):
        run_concurrently(
            spark,
            lambda: table.seed(initial_summaries.orderBy("record_key")),
            lambda: malformed_log.seed(malformed),
            lambda: rejected_log.append(rejected, batch_id),
        )
        incoming = materialise(summarise_archive(archive), "newer-summaries")
        merged = _merge_newer_summaries(
            table.lookup(incoming, as_of=batch_id - 1), incoming
        )
        table.upsert(merged.orderBy("record_key"), batch_id)
    return table.read()


def _merge_newer_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = stored.select(*SUMMARY_COLUMNS, F.lit(0).alias("arrival")).unionByName(
        incoming.withColumn("arrival", F.lit(1))
    )
    outcome = F.when(F.count("*") > 1, "updated").otherwise("inserted").alias("outcome")
    return combined.groupBy("record_key").agg(*summary_aggregates(), outcome)


def bank_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the summaries from the old output log.

    Returns one row per key. ``outcome`` is ``inserted`` for keys only in the archive, ``unchanged``
    for keys only in the log, and ``updated`` otherwise.
    """
    return merge_into_summaries(
        read_table(spark, data_dir, "bank_summary_log"),
        read_table(spark, data_dir, "bank_archive"),
        new_run_folder(spark, "bank-merge"),
    )
