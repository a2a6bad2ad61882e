"""Bootstrap the streaming rollup from an archive, a dump, or another deployment's offsets.

A job's initial state is persisted on its first run and is not recomputed on restart.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.ranking import latest_per_key
from tallyline.operators.rollup import SUMMARY_COLUMNS, summary_aggregates
from tallyline.plans.bank.records import (
    accepted_transactions,
    decode_summaries,
    validate_records,
    with_published_fields,
)
from tallyline.plans.bank.rollup import (
    SUMMARIES_OUTPUT,
    partial_summaries,
    start_rollup,
    summarise_archive,
)
from tallyline.plans.bank.summary_log import get_latest_summaries
from tallyline.plans.operations.consumers import is_unread, get_consumer_offsets
from tallyline.schemas import TEXT_RECORD_SCHEMA, null_position_columns, position
from tallyline.sinks.batch_log import BATCH_ID
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.files import read_dump, read_table, stream_table
from tallyline.streaming.delivery import read_latest_delivered
from tallyline.streaming.intake import RollupOutputs
from tallyline.streaming.job import StreamJob
from tallyline.streaming.stateful import StatefulStep

DEFAULT_CONSUMER_GROUP = "bank_rollup"
DEFAULT_TOPIC_NAME = "bank_records"

# A stream of records, or a function that opens it at the given offset of each partition.
SeekableRecords = DataFrame | Callable[[Mapping[int, int]], DataFrame]


def start_backfilled_rollup(
    job: StreamJob,
    archive: DataFrame,
    records: DataFrame,
    strict: bool = False,
    topic: str = "",
) -> RollupOutputs:
    """Backfill summaries from the archive once, then update them from the live topic.

    The backfill is written to the rollup's state, output and any ``topic`` before the first record.
    """
    return start_rollup(
        job, records, strict, topic, _with_earliest_arrival(summarise_archive(archive))
    )


def start_rebuilt_rollup(
    job: StreamJob,
    dump: DataFrame,
    records: SeekableRecords,
    strict: bool = False,
    topic: str = "",
) -> RollupOutputs:
    """Aggregate a topic dump once in batch, then stream the topic from the dump's end offsets.

    This is efficient for a large backlog because each key's state is written only once. The result
    matches streaming every record. Only invalid records from the stream are quarantined.
    """
    end_offsets = dump.groupBy("partition_no").agg(
        (F.max("record_offset") + 1).alias("next_offset")
    )
    starting_offsets = _get_starting_offsets(job, end_offsets)
    # Filter by the persisted offsets, since the dump may have grown after an interrupted start.
    initial_summaries = partial_summaries(
        accepted_transactions(dump.filter(~is_unread(starting_offsets)))
    )
    return start_rollup(
        job,
        read_from_offsets(records, starting_offsets),
        strict,
        topic,
        initial_summaries,
    )


def start_rollup_from_commits(
    job: StreamJob,
    records: SeekableRecords,
    commits: DataFrame,
    consumer_group: str = DEFAULT_CONSUMER_GROUP,
    topic_name: str = DEFAULT_TOPIC_NAME,
) -> KeyedTable:
    """Resume from a stopped consumer's committed offsets and summarise the unread records.

    The offsets are persisted on the first run; later commits have no effect. The output has two
    row types, committed together: a summary per ``record_key``, and a ``next_offset`` per
    ``partition_no``, from which another consumer can resume.
    """
    committed_offsets = get_consumer_offsets(commits, consumer_group, topic_name)
    validated = validate_records(
        read_from_offsets(records, _get_starting_offsets(job, committed_offsets))
    )
    starting_offsets = (
        job.log("start_positions", committed_offsets.schema).read().drop(BATCH_ID)
    )
    step = StatefulStep(
        job, SUMMARIES_OUTPUT, _aggregate_summaries_and_offsets(validated).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _aggregate_summaries_and_offsets(batch)
        step.put(
            (
                rows
                if batch_id
                else rows.unionByName(starting_offsets, allowMissingColumns=True)
            ),
            batch_id,
        )
        step.wait()

    key_columns = ["record_key", "partition_no"]
    next_offset = F.max("next_offset").alias("next_offset")
    changes = (
        step.stream().groupBy(*key_columns).agg(*summary_aggregates(), next_offset)
    )
    table = job.table(SUMMARIES_OUTPUT, changes.schema, key_columns)
    step.start(changes, table.upsert)
    job.each_batch("intake", validated, process_batch)
    return table


def start_switched_rollup(
    job: StreamJob,
    summary_log: DataFrame,
    commits: DataFrame,
    records: SeekableRecords,
    consumer_group: str = DEFAULT_CONSUMER_GROUP,
    topic_name: str = DEFAULT_TOPIC_NAME,
    topic: str = "",
) -> RollupOutputs:
    """Replace a stopped deployment, resuming from its published summaries and committed offsets.

    Earlier records are not needed, so this works after they expire from the input topic. Changes
    are published as JSON text, and ``topic`` may be the old deployment's own Kafka topic.

    If a key's latest published summary is malformed, the changes since the previous one are lost.
    The key resumes from that older summary, and the malformed record goes to the ``broken_bases``
    output. Totals for these keys are incomplete until they are rebuilt.
    """
    starting_offsets = _get_starting_offsets(
        job, get_consumer_offsets(commits, consumer_group, topic_name)
    )
    latest = decode_summaries(latest_per_key(summary_log, ["record_key"], position()))
    malformed = latest.filter(F.col("status") == "malformed").select(
        *summary_log.columns
    )
    job.log("broken_bases", malformed.schema).seed(malformed)

    initial_summaries = _with_earliest_arrival(
        get_latest_summaries(decode_summaries(summary_log))
    )
    unread = read_from_offsets(records, starting_offsets)
    return start_rollup(
        job, unread, topic=topic, earlier=initial_summaries, as_text=True
    )


def read_from_offsets(
    records: SeekableRecords, starting_offsets: Mapping[int, int]
) -> DataFrame:
    """Read records at or after the given offsets. Parquet statistics allow skipping the rest."""
    stream = records if isinstance(records, DataFrame) else records(starting_offsets)
    return stream.filter(is_unread(starting_offsets))


def _with_earliest_arrival(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("arrival", F.struct(*null_position_columns()))


def _get_starting_offsets(job: StreamJob, offsets: DataFrame) -> dict[int, int]:
    """Return the ``next_offset`` per ``partition_no``, as persisted on the job's first run."""
    offsets_log = job.log("start_positions", offsets.schema)
    offsets_log.seed(offsets)
    return dict(offsets_log.read().drop(BATCH_ID).collect())


def _aggregate_summaries_and_offsets(validated: DataFrame) -> DataFrame:
    """Compute partial summaries and next offsets in one pass; offsets include rejected records."""
    accepted = F.col("accepted")
    flagged = validated.withColumn("accepted", F.isnull("reason"))
    flagged = flagged.withColumn("amount", F.when(accepted, F.col("amount"))).fillna(
        0, "amount"
    )
    row_types = F.when(accepted, F.array(F.lit(True), F.lit(False))).otherwise(
        F.array(F.lit(False))
    )
    rows = partial_summaries(flagged, "accepted").withColumn(
        "is_summary", F.explode(row_types)
    )
    is_summary = F.col("is_summary")
    return rows.select(
        *(
            F.when(is_summary, F.col(name)).alias(name)
            for name in (*SUMMARY_COLUMNS, "arrival")
        ),
        F.when(~is_summary, F.col("arrival.partition_no")).alias("partition_no"),
        F.when(~is_summary, F.col("arrival.record_offset") + 1).alias("next_offset"),
    )


def bank_topic_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest JSON summary per client delivered to a backfilled rollup's output topic.

    One row per key in the archive or the live topic is read back from the output topic, with the
    partition that producers would assign to the key and the parsed JSON fields.
    """
    with StreamJob.one_off(spark, "bank-delivery") as job:
        start_backfilled_rollup(
            job,
            read_table(spark, data_dir, "bank_archive"),
            stream_table(spark, data_dir, "bank_records"),
            topic=job.path("topic"),
        )
    delivered = read_dump(spark, job.path("topic"), TEXT_RECORD_SCHEMA)
    return with_published_fields(read_latest_delivered(delivered))


def bank_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client summaries by backfilling from the archive, then streaming the live topic.

    Returns one row per key. The whole archive is ordered before the topic, so a name from the topic
    always takes precedence. The sources are disjoint and are not deduplicated against each other.
    """
    with StreamJob.one_off(spark, "bank-backfill") as job:
        outputs = start_backfilled_rollup(
            job,
            read_table(spark, data_dir, "bank_archive"),
            stream_table(spark, data_dir, "bank_records"),
        )
    return outputs.summaries.read()


def bank_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the records at or after the bank rollup consumer's committed offsets.

    Returns one row per key. Each partition's latest commit is used, even if it rewound the offset.
    A partition with no committed offset is read from the beginning.
    """
    with StreamJob.one_off(spark, "bank-takeover") as job:
        table = start_rollup_from_commits(
            job,
            stream_table(spark, data_dir, "bank_records"),
            read_table(spark, data_dir, "consumer_commits"),
        )
    return table.read().filter(F.col("record_key").isNotNull()).select(*SUMMARY_COLUMNS)


def bank_switch_over_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client's summary after a cutover from a stopped deployment.

    One row per key: its latest valid summary in the old output log, plus the records at or after
    the bank rollup consumer's committed offsets. If a key's final summary is malformed, that
    update is lost and the key is reported in a side output.
    """
    with StreamJob.one_off(spark, "bank-switch-over") as job:
        outputs = start_switched_rollup(
            job,
            read_table(spark, data_dir, "bank_summary_log"),
            read_table(spark, data_dir, "consumer_commits"),
            stream_table(spark, data_dir, "bank_records"),
        )
    return decode_summaries(outputs.summaries.read()).select(*SUMMARY_COLUMNS)
