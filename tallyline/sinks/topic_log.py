"""A sink that publishes keyed records to a partitioned Parquet log in topic dump format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.murmur import murmur2
from tallyline.operators.numbering import deduplicate_and_number
from tallyline.schemas import POSITION_COLUMNS
from tallyline.sinks.batch_log import (
    BATCH_ID,
    BatchLog,
    fingerprint,
    require_matching_fingerprint,
)

DEFAULT_PARTITIONS = 9

SOURCE_POSITION_COLUMNS = {
    "partition_no": "source_partition_no",
    "record_offset": "source_offset",
}

_POSITION_SCHEMA = "partition_no int, record_offset bigint"


def kafka_key_partition(key: Column, partitions: int) -> Column:
    """Return the partition that Kafka's default partitioner assigns to a key; null for a null key."""
    return (murmur2(key.cast("binary")).bitwiseAND(0x7FFFFFFF) % partitions).cast("int")


def assign_partition(key: Column, partitions: int, salt: Column) -> Column:
    """Return the partition for a key. Null-key records are distributed by the hash of ``salt``."""
    fallback_partition = F.pmod(F.xxhash64(salt), F.lit(partitions)).cast("int")
    return F.coalesce(kafka_key_partition(key, partitions), fallback_partition)


class TopicLog:
    """A file-backed topic to which a single writer appends numbered batches.

    Each key maps to one partition, where records get consecutive offsets in source arrival order,
    continuing from earlier batches. The source position is preserved as ``source_partition_no``
    and ``source_offset``. Offsets are computed with a blockwise running count, so parallelism is
    not limited by the number of partitions in the log.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ):
        self._partitions = partitions
        self._positions = BatchLog(spark, path, StructType.fromDDL(_POSITION_SCHEMA))
        self._notes = BatchLog(
            spark, f"{path}/_last_offsets", StructType.fromDDL(_POSITION_SCHEMA)
        )

    def append(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Publish keyed records as one batch, and return them as written.

        Records are deduplicated by source position. Rerunning a batch id with the same records is
        idempotent. Reusing an id with different records raises an error, as does a new id that is
        lower than a committed one.
        """
        target_partition = assign_partition(
            F.col("record_key"), self._partitions, F.struct(*POSITION_COLUMNS)
        )
        numbered_df = deduplicate_and_number(
            records.withColumn("target", target_partition), ["target"]
        )
        positioned_df = numbered_df.withColumnsRenamed(
            SOURCE_POSITION_COLUMNS
        ).withColumnsRenamed({"target": "partition_no", "place": "record_offset"})

        log = self._positions
        is_rerun = log.has(batch_id)
        if not is_rerun:
            log.refuse_going_back(batch_id)
            last_offsets = self._last_offsets()
            base_offsets = F.array(
                *(F.lit(last_offsets.get(p, -1)) for p in range(self._partitions))
            )
            offset = F.col("record_offset") + base_offsets[F.col("partition_no")]
            batch_df = positioned_df.withColumn(
                "record_offset", offset
            ).sortWithinPartitions(*POSITION_COLUMNS)
            log.append(batch_df, batch_id, partition_by=["partition_no"])
        written_df = (
            BatchLog(log.spark, log.path, positioned_df.schema)
            .read([batch_id])
            .drop(BATCH_ID)
        )
        if is_rerun:
            content_columns = (*POSITION_COLUMNS, "record_key", "record_value")
            stored_df = restore_source_positions(written_df).select(*content_columns)
            input_df = records.select(*content_columns).distinct()
            require_matching_fingerprint(
                fingerprint(stored_df), fingerprint(input_df), log.folder(batch_id)
            )
        return written_df

    def _last_offsets(self) -> dict[int, int]:
        """Return the last offset of each partition.

        Offsets are checkpointed with the log, so the next append reads only one checkpoint and one batch.
        """
        last_batch_id = self._positions.last_batch_id()
        checkpoint_id = self._notes.last_batch_id()
        if last_batch_id is None:
            return {}
        checkpoint_df = self._notes.read(
            [] if checkpoint_id is None else [checkpoint_id]
        )
        positions_df = checkpoint_df.unionByName(self._positions.read([last_batch_id]))
        offsets_df = positions_df.groupBy("partition_no").agg(
            F.max("record_offset").alias("record_offset")
        )
        self._notes.append(offsets_df, last_batch_id)
        return dict(
            self._notes.read([last_batch_id]).select(*POSITION_COLUMNS).collect()
        )


def publish(
    records: DataFrame,
    path: str,
    batch_id: int = 0,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Append one batch of keyed records to the :class:`TopicLog` at ``path``."""
    return TopicLog(records.sparkSession, path, partitions).append(records, batch_id)


def restore_source_positions(published_df: DataFrame) -> DataFrame:
    """Replace each published record's position with the position of its source record."""
    renames = {
        source_name: name for name, source_name in SOURCE_POSITION_COLUMNS.items()
    }
    return published_df.drop(*POSITION_COLUMNS).withColumnsRenamed(renames)
