"""Kafka sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.schemas import POSITION_COLUMNS
from tallyline.sources.kafka import CONNECTOR, KafkaTopic


def to_kafka_messages(records: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Convert keyed records to the binary ``key`` and ``value`` columns for Spark's Kafka sink.

    Kafka preserves order only per producer. If ``order`` is given, each key's records are therefore
    sent from one task, sorted by those columns. Null-key records need no ordering and are salted.
    """
    if order:
        salt = F.when(F.col("record_key").isNull(), F.xxhash64(*order))
        records = records.repartition("record_key", salt).sortWithinPartitions(*order)
    return records.select(
        F.col("record_key").cast("binary").alias("key"),
        F.col("record_value").cast("binary").alias("value"),
    )


def write_to_kafka(
    records: DataFrame, topic: KafkaTopic, order: Sequence[str] = ()
) -> None:
    """Write keyed records to a topic with at-least-once delivery."""
    writer = to_kafka_messages(records, order).write.format(CONNECTOR)
    writer.options(**topic.write_options()).mode("append").save()


def replay(records: DataFrame, kafka_topic: str) -> None:
    """Replay a dump to a Kafka topic, preserving arrival order within each key."""
    write_to_kafka(records, KafkaTopic.parse(kafka_topic), order=POSITION_COLUMNS)
