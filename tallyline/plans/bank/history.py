"""Change history of client summaries, which the rollup overwrites in its single row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import running
from tallyline.operators.hot_keys import HotKeys, find_hot_keys
from tallyline.operators.rollup import SUMMARY_COLUMNS, total_aggregates
from tallyline.plans.bank.records import (
    accepted_transactions,
    archived_transactions,
    to_partial_summaries,
    filter_valid_archive,
)
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.sinks.batch_log import BATCH_ID, BatchLog
from tallyline.sources.files import read_table
from tallyline.sources.ordered import stream_table_in_order
from tallyline.storage import materialise
from tallyline.streaming.job import StreamJob
from tallyline.streaming.merge import start_merge

_END_SENTINEL_PARTITION = 2**31


def build_changelog(records: DataFrame) -> DataFrame:
    """Return the key's running summary after each accepted record, with its position and time."""
    return _compute_running_summaries(
        _to_record_summaries(records), find_hot_keys(records, "record_key")
    )


def start_changelog(job: StreamJob, records: DataFrame) -> BatchLog:
    """Publish a key's full summary after every transaction instead of once per commit.

    Within a micro-batch, a key's updates follow arrival order and build on its row in the
    ``summaries`` output. They are appended to the ``updates`` output. The client name always comes
    from the latest record so far by arrival order, even if partitions are delivered out of order.
    """
    record_summaries = _to_record_summaries(records)
    updates = job.log("updates", record_summaries.schema)
    with_last_name = record_summaries.withColumn(
        "last_name", F.struct(*POSITION_COLUMNS, "client_name")
    )
    state_schema = with_last_name.select(*SUMMARY_COLUMNS, "last_name").schema
    summaries = job.table("summaries", state_schema, ["record_key"])
    name_update = {"client_name": F.col("last_name.client_name")}

    def merge_batch(stored: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        # Stored summaries have a null position, which sorts first and separates them from records.
        combined = batch.unionByName(stored, allowMissingColumns=True)
        latest_name = running.max_measure(F.col("last_name"))
        changelog = _compute_running_summaries(
            combined, find_hot_keys(batch, "record_key"), last_name=latest_name
        )
        changelog = changelog.filter(F.col("record_offset").isNotNull()).withColumns(
            name_update
        )
        updates.append(changelog.drop("last_name"), batch_id)
        aggregates = [*total_aggregates(), F.max("last_name").alias("last_name")]
        return combined.groupBy("record_key").agg(*aggregates).withColumns(name_update)

    start_merge(
        job, "updates", summaries, with_last_name, lambda batch: batch, merge_batch
    )
    return updates


def _to_record_summaries(records: DataFrame) -> DataFrame:
    """Convert each accepted record to a single-transaction summary with its position and time."""
    metadata_columns = (*POSITION_COLUMNS, "record_time")
    summaries = to_partial_summaries(accepted_transactions(records), *metadata_columns)
    return summaries.select(*metadata_columns, *SUMMARY_COLUMNS)


def _compute_running_summaries(
    summaries: DataFrame, hot_keys: HotKeys | None, **extra_measures: running.Measure
) -> DataFrame:
    """Compute cumulative summaries per key. Each row keeps its own name, the latest so far."""
    measures = {
        "total_amount": running.total(F.col("total_amount")),
        "transaction_count": running.total(F.col("transaction_count")),
        "latest_time": running.max_measure(F.col("latest_time")),
        **extra_measures,
    }
    return running.with_running_measures(summaries, ["record_key"], measures, hot_keys)


def coalesce_changelog(updates: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Return the latest update and the update count per key and ``interval`` of record time."""
    value_columns = SUMMARY_COLUMNS[1:]
    per_interval = updates.groupBy("record_key", F.window("record_time", interval)).agg(
        F.max_by(F.struct(*POSITION_COLUMNS, *value_columns), position()).alias("last"),
        F.count("*").alias("merged_count"),
    )
    return per_interval.select("*", "last.*").select(
        "record_key",
        F.col("window.start").alias("interval_start"),
        *POSITION_COLUMNS,
        "merged_count",
        *value_columns,
    )


def build_name_history(archive: DataFrame) -> DataFrame:
    """Return one row per key and run of consecutive transactions with the same client name.

    The first pass finds run boundaries: rows where the name changes, plus an end sentinel per key.
    The second pass reads only those rows; each closes the run opened by the previous boundary.
    """
    hot_keys = find_hot_keys(archive, "record_key")
    end_sentinels = (
        filter_valid_archive(archive)
        .select("record_key")
        .distinct()
        .withColumns(
            {"partition_no": F.lit(_END_SENTINEL_PARTITION), "record_offset": F.lit(0)}
        )
    )
    is_sentinel = F.col("partition_no") == _END_SENTINEL_PARTITION
    rows = archived_transactions(archive, "client_name").unionByName(
        end_sentinels, allowMissingColumns=True
    )

    row_measures = {
        "rows_before": running.count(),
        "name_before": running.last(F.col("client_name")),
    }
    name_changed = ~F.col("client_name").eqNullSafe(F.col("name_before"))
    boundaries = (
        running.with_preceding_measures(rows, ["record_key"], row_measures, hot_keys)
        .filter(F.col("rows_before").isNull() | name_changed | is_sentinel)
        .fillna(0, "rows_before")
        .drop("name_before")
    )
    if hot_keys is not None:
        boundaries = materialise(boundaries, "name-changes")

    run_measures = {
        "version_no": running.count(),
        "run": running.last(F.struct("client_name", *POSITION_COLUMNS, "rows_before")),
    }
    runs = running.with_preceding_measures(
        boundaries, ["record_key"], run_measures, hot_keys
    )
    return runs.filter(F.col("version_no").isNotNull()).select(
        "record_key",
        "version_no",
        "run.client_name",
        F.col("run.partition_no").cast("int").alias("partition_no"),
        "run.record_offset",
        (F.col("rows_before") - F.col("run.rows_before")).alias("transaction_count"),
        is_sentinel.alias("is_current"),
    )


def bank_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full changelog: each client's summary after every transaction.

    Returns one row per accepted record, at its position. This is what the rollup would publish if
    it committed after every record, so a key's last row is its final summary.
    """
    return build_changelog(read_table(spark, data_dir, "bank_records")).drop(
        "record_time"
    )


def bank_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full changelog with a streaming job, for consumers that need every update.

    Returns one row per accepted record, at its position. The dump is streamed in arrival order,
    over as many commits as needed, so the result matches the batch changelog.
    """
    with StreamJob.one_off(spark, "bank-changelog") as job:
        updates = start_changelog(
            job, stream_table_in_order(spark, data_dir, "bank_records")
        )
    return updates.read().drop("record_time", BATCH_ID)


def bank_changelog_coalesced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the changelog to one full summary per key and hour.

    For each key and hour of record time, keeps the last update in arrival order; ``merged_count``
    is the number of updates it represents. Shows the savings from a longer commit interval.
    """
    return coalesce_changelog(
        build_changelog(read_table(spark, data_dir, "bank_records"))
    )


def bank_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client name history for each key in the archive.

    Returns one row per consecutive run of a name in arrival order, numbered from 1, with the
    position of its first transaction. A recurring name starts a new run, and null counts as a name.
    """
    return build_name_history(read_table(spark, data_dir, "bank_archive"))
