"""Repartition the transaction topic while its consumer is stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.numbering import deduplicate_and_number
from tallyline.plans.bank.handover import DEFAULT_CONSUMER_GROUP, DEFAULT_TOPIC_NAME
from tallyline.plans.operations.consumers import is_unread, get_consumer_offsets
from tallyline.schemas import POSITION_COLUMNS, TEXT_RECORD_SCHEMA
from tallyline.session import new_run_folder
from tallyline.sinks.batch_log import (
    BATCH_ID,
    BatchLog,
    fingerprint,
    require_matching_fingerprint,
)
from tallyline.sinks.topic_log import (
    SOURCE_POSITION_COLUMNS,
    restore_source_positions,
    kafka_key_partition,
)
from tallyline.sources.files import read_table

_REPARTITIONED_SCHEMA = f"{TEXT_RECORD_SCHEMA}, source_partition_no int, source_offset bigint, pending boolean"
_ROUTED_COLUMNS = (
    *POSITION_COLUMNS,
    "record_time",
    "record_key",
    "record_value",
    "pending",
    "new_partition",
)


def repartition_topic(
    records: DataFrame,
    commits: DataFrame,
    output: str,
    partitions: int = 18,
    consumer_group: str = DEFAULT_CONSUMER_GROUP,
    topic_name: str = DEFAULT_TOPIC_NAME,
) -> DataFrame:
    """Copy a topic to new partitions, routing each key to the partition that producers will use.

    Each new partition holds the consumed records followed by the ``pending`` ones, both in arrival
    order, so a single offset separates the two. Under ``output``, the topic is written to
    ``records`` and the committed offsets to ``commits``, ready for ``bank-take-over``.
    Returns the records at their source positions, with ``new_partition`` and ``new_offset``.

    Reruns are idempotent, and raise an error if the input has changed.
    """
    spark = records.sparkSession
    committed_offsets = dict(
        get_consumer_offsets(commits, consumer_group, topic_name).collect()
    )
    key_partition = kafka_key_partition(F.col("record_key"), partitions)
    target_partition = F.coalesce(
        key_partition, F.pmod("partition_no", F.lit(partitions))
    )
    routed = records.withColumns(
        {"pending": is_unread(committed_offsets), "new_partition": target_partition}
    )

    log = BatchLog(
        spark, f"{output}/records", StructType.fromDDL(_REPARTITIONED_SCHEMA)
    )
    if log.has(0):
        existing = _read_repartitioned(log).select(*_ROUTED_COLUMNS)
        incoming = routed.select(*_ROUTED_COLUMNS)
        require_matching_fingerprint(
            fingerprint(existing), fingerprint(incoming), log.folder(0)
        )

    consumed_counts = dict(
        routed.filter(~F.col("pending")).groupBy("new_partition").count().collect()
    )
    resume_offsets = F.lit(
        [consumed_counts.get(partition_no, 0) for partition_no in range(partitions)]
    ).cast("array<bigint>")
    if not log.has(0):
        numbered = deduplicate_and_number(routed, ["new_partition", "pending"])
        base_offset = F.when(
            F.col("pending"), resume_offsets[F.col("new_partition")]
        ).otherwise(0)
        repartitioned = numbered.withColumnsRenamed(
            SOURCE_POSITION_COLUMNS
        ).withColumns(
            {
                "partition_no": F.col("new_partition"),
                "record_offset": base_offset + F.col("place") - 1,
            }
        )
        sorted_records = repartitioned.drop(
            "new_partition", "place"
        ).sortWithinPartitions(*POSITION_COLUMNS)
        log.append(sorted_records, 0, partition_by=["partition_no"])

    exploded_offsets = F.posexplode(resume_offsets).alias(
        "partition_no", "committed_offset"
    )
    new_commits = (
        spark.range(1, numPartitions=1)
        .select(exploded_offsets)
        .withColumns(
            {
                "commit_id": F.col("partition_no").cast("bigint"),
                "consumer_group": F.lit(consumer_group),
                "topic_name": F.lit(topic_name),
                "commit_time": F.localtimestamp(),
            }
        )
    )
    BatchLog(spark, f"{output}/commits", new_commits.schema).append(new_commits, 0)
    return _read_repartitioned(log)


def _read_repartitioned(log: BatchLog) -> DataFrame:
    new_position = {
        "new_partition": F.col("partition_no"),
        "new_offset": F.col("record_offset"),
    }
    written = log.read([0]).drop(BATCH_ID).withColumns(new_position)
    return restore_source_positions(written).select(*_ROUTED_COLUMNS, "new_offset")


def bank_topic_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the transaction topic to 18 partitions so that its stopped rollup can resume there.

    One row per record, unchanged, with its new position and whether it is still to be consumed.
    All records of a key go to one partition; null-key records are routed by source partition.
    """
    return repartition_topic(
        read_table(spark, data_dir, "bank_records"),
        read_table(spark, data_dir, "consumer_commits"),
        new_run_folder(spark, "bank-repartition"),
    )
