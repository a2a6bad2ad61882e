"""Kafka source. Requires Spark's ``spark-sql-kafka-0-10`` package."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import BINARY_RECORD_SCHEMA, TEXT_RECORD_SCHEMA
from tallyline.session import get_shuffle_partitions

SCHEME = "kafka://"
CONNECTOR = "kafka"
DEFAULT_RECORDS_PER_BATCH = 50_000_000

_VALUE_TYPES = {TEXT_RECORD_SCHEMA: "string", BINARY_RECORD_SCHEMA: "binary"}
# Sentinel for a partition's earliest offset in the connector's startingOffsets option.
_EARLIEST_OFFSET = -2


def is_kafka_address(address: str) -> bool:
    """Return whether a topic address refers to a Kafka cluster rather than a folder."""
    return address.startswith(SCHEME)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with its ``host:port`` bootstrap servers and extra connector options."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def parse(cls, address: str) -> "KafkaTopic":
        """Parse an address of the form ``kafka://host:port[,host:port]/topic[?option=value&...]``.

        Options such as ``kafka.security.protocol`` or ``startingOffsets`` are passed through to
        Spark's connector and override the defaults set here.
        """
        base_url, _, query_string = address.partition("?")
        servers, _, name = base_url.removeprefix(SCHEME).partition("/")
        if not (is_kafka_address(base_url) and servers and name):
            raise ValueError(f"Expected {SCHEME}host:port/topic, got {base_url!r}.")
        return cls(servers, name, dict(parse_qsl(query_string)))

    def starting_at(self, offsets: Mapping[int, int], partitions: int) -> "KafkaTopic":
        """Return a copy that starts at ``offsets``, or at the earliest offset in other partitions.

        The connector needs an offset for every partition and fails if the partition count is wrong.
        """
        partition_ids = range(max(partitions, max(offsets, default=0) + 1))
        starting_offsets = {
            self.name: {p: offsets.get(p, _EARLIEST_OFFSET) for p in partition_ids}
        }
        return replace(
            self,
            options={**self.options, "startingOffsets": json.dumps(starting_offsets)},
        )

    def read_options(self, tasks: int = 1) -> dict[str, str]:
        """Return reader options that start at the earliest offset and skip aborted transactions.

        Topics have few partitions, so reads are split by offset range into at least ``tasks`` tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(tasks),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return writer options that use ``acks=all`` and prevent reordering or duplicates on retry."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "topic": self.name,
            **self.options,
        }


def read_topic(spark: SparkSession, topic: KafkaTopic, schema: str) -> DataFrame:
    """Read all records currently in a topic, using the same schema as a dump."""
    options = topic.read_options(get_shuffle_partitions(spark))
    return from_kafka_messages(
        spark.read.format(CONNECTOR).options(**options).load(), schema
    )


def stream_topic(
    spark: SparkSession,
    topic: KafkaTopic,
    schema: str,
    records_per_batch: int = DEFAULT_RECORDS_PER_BATCH,
) -> DataFrame:
    """Stream a topic using the same schema as a dump. A restart resumes from the checkpoint."""
    options = topic.read_options(get_shuffle_partitions(spark))
    reader = spark.readStream.format(CONNECTOR).options(**options)
    return from_kafka_messages(
        reader.option("maxOffsetsPerTrigger", records_per_batch).load(), schema
    )


def from_kafka_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Convert Kafka source rows to text or binary records, with ``record_time`` in UTC."""
    if schema not in _VALUE_TYPES:
        raise ValueError("A Kafka topic carries text or bytes, not typed records.")
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL 1 MICROSECOND")
    return messages.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").alias("partition_no"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("record_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast(_VALUE_TYPES[schema]).alias("record_value"),
    )
