"""Run both rollups as one service, with either update feeds or per-commit metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.local_time import micros_between
from tallyline.plans.bank import rollup as bank
from tallyline.plans.tickets import rollup as tickets
from tallyline.schemas import BINARY_RECORD_SCHEMA, TEXT_RECORD_SCHEMA
from tallyline.sinks.batch_log import BATCH_ID, BatchLog
from tallyline.sources.files import read_table, stream_table, table_path
from tallyline.sources.kafka import is_kafka_address
from tallyline.sources.registry import Registry
from tallyline.streaming.job import COUNT_STATE_ROWS_SETTING, StreamJob
from tallyline.streaming.progress import ProgressLog, observe_batch_metrics


def start_update_feeds(
    job: StreamJob,
    records: DataFrame,
    frames: DataFrame,
    schemas: Registry,
    bank_topic: str = "",
    ticket_topic: str = "",
) -> dict[str, BatchLog]:
    """Run the JSON bank rollup and the Avro ticket rollup, and publish every committed update.

    Updates are full summaries, published in commit order within the micro-batch that produced them.
    The topics default to ``bank_feed`` and ``tickets_feed`` under the job's home directory. Returns
    the logs of the file-based topics, keyed by rollup name.
    """
    bank_topic = bank_topic or job.path("bank_feed")
    ticket_topic = ticket_topic or job.path("tickets_feed")
    bank.start_text_rollup(job.part("bank"), records, topic=bank_topic)
    tickets.start_avro_rollup(job.part("tickets"), frames, schemas, topic=ticket_topic)
    feeds = {
        "bank": (bank_topic, TEXT_RECORD_SCHEMA),
        "tickets": (ticket_topic, BINARY_RECORD_SCHEMA),
    }
    return {
        name: BatchLog(job.spark, topic, StructType.fromDDL(schema_ddl))
        for name, (topic, schema_ddl) in feeds.items()
        if not is_kafka_address(topic)
    }


def start_measured_rollups(
    job: StreamJob,
    records: DataFrame,
    events: DataFrame,
    records_folder: str = "",
    events_folder: str = "",
) -> ProgressLog:
    """Run the typed bank and ticket rollups and record a progress report for every commit.

    Kafka sources report their own backlog. For a file source, also pass its directory so that each
    report includes the directory's record count at that time.
    """
    progress = ProgressLog(
        job, {"bank/intake": records_folder, "tickets/intake": events_folder}
    )
    instrumented_job = job.with_settings({COUNT_STATE_ROWS_SETTING: "true"})
    bank.start_typed_rollup(
        instrumented_job.part("bank"), observe_batch_metrics(records)
    )
    tickets.start_typed_rollup(
        instrumented_job.part("tickets"), observe_batch_metrics(events)
    )
    return progress


def compute_commit_metrics(progress: DataFrame) -> DataFrame:
    """Compute throughput, latency, backlog and state size for each commit of each rollup.

    ``backlog_records`` counts the records available but still unread after the commit.
    ``delay_seconds`` is the age of the batch's newest record at commit time.
    """
    join_keys = ["rollup_name", BATCH_ID]
    state_columns = ["state_rows", "state_rows_updated", "state_bytes"]
    reports = progress.withColumn(
        "rollup_name", F.substring_index("query_name", "/", 1)
    )
    input_metrics = reports.filter(F.col("query_name").endswith("/intake")).drop(
        *state_columns
    )
    state_metrics = reports.filter(F.col("query_name").endswith("/summaries")).groupBy(
        *join_keys
    )
    state_metrics = state_metrics.agg(
        *(F.max(name).alias(name) for name in state_columns)
    )
    delay_seconds = (
        micros_between(F.col("newest_record_time"), F.col("commit_time")) / 1e6
    )
    return input_metrics.join(state_metrics, join_keys, "left").select(
        *join_keys,
        "commit_time",
        "duration_millis",
        "input_records",
        F.try_divide(F.col("input_records") * 1000, "duration_millis").alias(
            "records_per_second"
        ),
        delay_seconds.alias("delay_seconds"),
        "backlog_records",
        *state_columns,
    )


def rollup_live_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update published by both rollups, with its key, binary value and batch ID.

    One row per rollup, commit and changed key: JSON text for clients and Avro frames for movies.
    This query uses file-based topics; the same job also runs on Kafka topics.
    """
    with StreamJob.one_off(spark, "update-feeds") as job:
        feeds = start_update_feeds(
            job,
            stream_table(spark, data_dir, "bank_records"),
            stream_table(spark, data_dir, "ticket_frames"),
            read_table(spark, data_dir, "writer_schemas"),
        )
    value = F.col("record_value").cast("binary")
    bank_updates, ticket_updates = (
        feed.read().select(
            F.lit(name).alias("rollup_name"), BATCH_ID, "record_key", value
        )
        for name, feed in feeds.items()
    )
    return bank_updates.unionByName(ticket_updates)


def rollup_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, latency, backlog and state size for every commit of both rollups.

    One row per rollup and micro-batch, derived from Spark's progress reports. Useful for alerting
    and cluster sizing.
    """
    with StreamJob.one_off(spark, "measured-rollups") as job:
        progress = start_measured_rollups(
            job,
            stream_table(spark, data_dir, "bank_records"),
            stream_table(spark, data_dir, "ticket_events"),
            table_path(data_dir, "bank_records"),
            table_path(data_dir, "ticket_events"),
        )
    return compute_commit_metrics(progress.read())
