"""Partition load, key skew and replay offsets for the input topics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sources.files import read_table

INPUT_TOPICS = ("bank_records", "ticket_events", "ticket_frames")


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the records of several topics, dropping their values and adding ``topic_name``."""
    topic_dfs = (
        records.drop("record_value").withColumn("topic_name", F.lit(name))
        for name, records in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def profile_partitions(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return each partition's record count, offset range, key cardinality and most frequent key."""
    key = F.col("record_key")
    record_count = F.col("records")
    key_stats = (
        union_topics(topics)
        .groupBy("topic_name", "partition_no", key)
        .agg(
            F.count("*").alias("records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
    )
    keyed_count = F.when(key.isNotNull(), record_count).otherwise(0)
    topic_total = F.sum(F.sum(record_count)).over(Window.partitionBy("topic_name"))
    return key_stats.groupBy("topic_name", "partition_no").agg(
        F.sum(record_count).alias("record_count"),
        (F.sum(record_count) / topic_total).alias("topic_share"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(record_count - keyed_count).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        F.min_by(key, F.struct(-keyed_count, key)).alias("top_key"),
        F.max(keyed_count).alias("top_key_count"),
    )


def replay_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the offset that replays all records from each day onwards, per topic and partition.

    Producer clocks occasionally move backwards, so this is the minimum offset of all those records
    and may belong to a later day. ``records_since`` counts the records from that day onwards.
    """
    record_date = F.col("record_time").cast("date").alias("record_date")
    daily_stats = (
        union_topics(topics)
        .groupBy("topic_name", "partition_no", record_date)
        .agg(
            F.min("record_offset").alias("replay_offset"),
            F.count("*").alias("records_since"),
        )
    )
    # After aggregation, each partition has at most one row per calendar day.
    latest_first = Window.partitionBy("topic_name", "partition_no").orderBy(
        F.desc("record_date")
    )
    return daily_stats.withColumns(
        {
            "replay_offset": F.min("replay_offset").over(latest_first),
            "records_since": F.sum("records_since").over(latest_first),
        }
    )


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile partition load and key skew in the three input topics, for sizing the rollups.

    One row per topic and partition, with its share of the topic, offset range, key cardinality and
    most frequent key. All records are included, regardless of their values.
    """
    return profile_partitions(
        {name: read_table(spark, data_dir, name) for name in INPUT_TOPICS}
    )


def topic_replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets to reset a consumer to in order to reprocess the input from a given day.

    One row per topic, partition and day of record time. Reading from ``replay_offset`` returns
    every record from that day onwards, and possibly some older ones.
    """
    return replay_offsets(
        {name: read_table(spark, data_dir, name) for name in INPUT_TOPICS}
    )
