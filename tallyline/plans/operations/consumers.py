"""Committed offsets and consumer lag for the input topics."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.operations.topics import union_topics
from tallyline.sources.files import read_table

_PARTITION_KEY = ["topic_name", "partition_no"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group, topic and partition, even if it rewinds or is null."""
    return commits.groupBy("consumer_group", *_PARTITION_KEY).agg(
        F.max_by("committed_offset", "commit_id").alias("committed_offset")
    )


def get_consumer_offsets(
    commits: DataFrame, consumer_group: str, topic_name: str
) -> DataFrame:
    """Return the ``next_offset`` of each ``partition_no`` where the group has a committed offset."""
    is_match = (F.col("consumer_group") == consumer_group) & (
        F.col("topic_name") == topic_name
    )
    offsets = get_latest_commits(commits.filter(is_match))
    return offsets.select(
        "partition_no", F.col("committed_offset").alias("next_offset")
    ).dropna()


def is_unread(start_offsets: Mapping[int, int]) -> Column:
    """Match records at or after their partition's start offset, or in a partition without one.

    The predicate compares only against literals so that it can be pushed down to the scan.
    """
    partition = F.col("partition_no")
    offset = F.col("record_offset")
    predicates = [
        (partition == number) & (offset >= start)
        for number, start in start_offsets.items()
    ]
    predicates.append(~partition.isin(list(start_offsets)))
    # Combine pairwise to keep the expression tree shallow with thousands of partitions.
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return predicates[0]


def pending_records(commits: DataFrame, topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the unread record count and oldest unread timestamp per group, topic and partition.

    Offsets have gaps, so records must be counted. The committed offsets split a partition into a
    few ranges, which are counted in a single scan regardless of the number of consumer groups.
    """
    latest_commits = get_latest_commits(commits)
    boundaries = latest_commits.groupBy(*_PARTITION_KEY).agg(
        F.collect_set("committed_offset").alias("cuts")
    )
    range_index = F.size(
        F.filter("cuts", lambda boundary: boundary <= F.col("record_offset"))
    )
    offset_ranges = (
        union_topics(topics)
        .join(boundaries, _PARTITION_KEY, "left")
        .groupBy(*_PARTITION_KEY, range_index.alias("stretch"))
        .agg(
            F.count("*").alias("records"),
            F.max("record_offset").alias("last_offset"),
            F.min("record_time").alias("oldest_time"),
        )
    )
    subscriptions = commits.select("consumer_group", "topic_name").distinct()
    committed_offset = F.col("committed_offset")
    is_pending = committed_offset.isNull() | (F.col("last_offset") >= committed_offset)
    return (
        offset_ranges.join(subscriptions, "topic_name")
        .join(latest_commits, ["consumer_group", *_PARTITION_KEY], "left")
        .groupBy("consumer_group", *_PARTITION_KEY, committed_offset)
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(F.when(is_pending, F.col("records")).otherwise(0)).alias(
                "pending_records"
            ),
            F.min(F.when(is_pending, F.col("oldest_time"))).alias(
                "oldest_pending_time"
            ),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag for every partition of the bank and ticket topics.

    One row per consumer group, topic and partition. If a group has no committed offset, the whole
    partition counts as pending.
    """
    topics = {
        name: read_table(spark, data_dir, name)
        for name in ("bank_records", "ticket_events")
    }
    return pending_records(read_table(spark, data_dir, "consumer_commits"), topics)
