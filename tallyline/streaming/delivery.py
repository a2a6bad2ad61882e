"""Publish a rollup's committed updates to its output topic."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.ranking import latest_per_key
from tallyline.schemas import position
from tallyline.sinks.kafka import write_to_kafka
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.topic_log import TopicLog
from tallyline.sources.kafka import KafkaTopic, is_kafka_address

_MESSAGE_COLUMNS = ("record_key", "record_value")
_SOURCE_PARTITIONS = 256


def make_upsert_and_publish_writer(
    table: KeyedTable,
    topic: str,
    message_cols: Sequence[Column | str] = _MESSAGE_COLUMNS,
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that upserts into ``table``, then publishes to ``topic`` if set.

    ``message_cols`` selects the message key and value from a table row. Only committed changes are
    published, so consumers never see an update that a crash could roll back. Delivery to a
    directory is exactly-once. A ``kafka://`` topic may receive the last batch again after a crash,
    which leaves the latest value per key unchanged.
    """
    if not topic:
        return table.upsert
    topic_log = None if is_kafka_address(topic) else TopicLog(table.spark, topic)

    def upsert_and_publish(changes_df: DataFrame, batch_id: int) -> None:
        table.upsert(changes_df, batch_id)
        updates_df = (
            table.changes.read([batch_id]).select(*message_cols).toDF(*_MESSAGE_COLUMNS)
        )
        if topic_log:
            topic_log.append(_with_synthetic_positions(updates_df), batch_id)
        else:
            write_to_kafka(updates_df, KafkaTopic.parse(topic))

    return upsert_and_publish


def read_latest_delivered(topic: DataFrame) -> DataFrame:
    """Return the latest value and its ``output_partition`` for each key in a topic."""
    latest_df = latest_per_key(topic, ["record_key"], position())
    partition = F.col("partition_no").alias("output_partition")
    return latest_df.select("record_key", partition, "record_value")


def _with_synthetic_positions(updates_df: DataFrame) -> DataFrame:
    """Add the partition, offset and timestamp needed to publish updates as records.

    Updates have no source position, so they are hash-partitioned and ranked by key. A batch has
    one update per key, so their order does not matter.
    """
    partition = F.pmod(F.hash("record_key"), F.lit(_SOURCE_PARTITIONS))
    rank = F.row_number().over(Window.partitionBy("partition_no").orderBy("record_key"))
    metadata_cols = {
        "record_offset": rank.cast("bigint"),
        "record_time": F.localtimestamp(),
    }
    return updates_df.withColumn("partition_no", partition).withColumns(metadata_cols)
