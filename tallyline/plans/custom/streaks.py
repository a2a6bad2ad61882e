"""A streak rollup defined by observed metrics, a filter, a key, an initial state and a step.

A *streak* is a run of consecutive records for a key that all satisfy a condition. No built-in
aggregate finds the longest one, but the partial states of adjacent segments can be merged, so hot
keys can still be distributed across the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.fold import KeyedFold
from tallyline.plans.bank.records import validate_records
from tallyline.plans.tickets.records import validate_events
from tallyline.sources.files import read_table
from tallyline.sources.ordered import stream_table_in_order
from tallyline.streaming.job import StreamJob
from tallyline.streaming.merge import start_fold

# Minimum number of tickets for a sale to count as a group booking.
_MIN_GROUP_TICKETS = 3


@dataclass
class Streaks:
    """Fold state for a segment: its record count and first, longest and last streak lengths."""

    record_count: int = 0
    opening_streak: int = 0
    longest_streak: int = 0
    current_streak: int = 0


def extend(streaks: Streaks, hit: bool) -> Streaks:
    """Update the state with one record, extending or resetting the current streak."""
    if hit and streaks.opening_streak == streaks.record_count:
        streaks.opening_streak += 1
    streaks.record_count += 1
    streaks.current_streak = streaks.current_streak + 1 if hit else 0
    streaks.longest_streak = max(streaks.longest_streak, streaks.current_streak)
    return streaks


def join(earlier: Streaks, later: Streaks) -> Streaks:
    """Merge the states of two adjacent segments, including any streak that spans the boundary."""
    boundary_streak = earlier.current_streak + later.opening_streak
    return Streaks(
        earlier.record_count + later.record_count,
        (
            boundary_streak
            if earlier.opening_streak == earlier.record_count
            else earlier.opening_streak
        ),
        max(earlier.longest_streak, boundary_streak, later.longest_streak),
        (
            boundary_streak
            if later.current_streak == later.record_count
            else later.current_streak
        ),
    )


def build_streak_fold(key: Column, hit: Column) -> KeyedFold:
    """Build a fold of ``hit`` streaks per partition and ``key``.

    Expects validated records and skips those with a rejection ``reason``.
    """
    return KeyedFold(
        observe={"records": F.count(F.lit(1)), "unfit_records": F.count("reason")},
        where=F.col("reason").isNull(),
        key={"partition_no": F.col("partition_no"), "fold_key": key},
        inputs=[hit],
        state_schema=(
            "record_count bigint, opening_streak bigint, longest_streak bigint, "
            "current_streak bigint"
        ),
        start=Streaks,
        step=extend,
        merge=join,
    )


def custom_keyed_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debit streaks per client (streaming) and group-sale streaks per movie (batch).

    One row per fold, partition and key, with the lengths of the first, longest and current
    streaks. Both folds share one definition.
    """
    debit_fold = build_streak_fold(F.col("record_key"), F.col("amount") < 0)
    group_sale_fold = build_streak_fold(
        F.col("movie_title"), F.col("ticket_count") >= _MIN_GROUP_TICKETS
    )
    with StreamJob.one_off(spark, "streaks") as job:
        records = validate_records(
            stream_table_in_order(spark, data_dir, "bank_records")
        )
        client_streaks = start_fold(job, "debit_streaks", debit_fold, records)
        movie_streaks = group_sale_fold.run(
            validate_events(read_table(spark, data_dir, "ticket_events"))
        )
    return (
        client_streaks.read()
        .select(F.lit("debit_streaks").alias("fold_name"), "*")
        .unionByName(movie_streaks.withColumn("fold_name", F.lit("group_sale_streaks")))
    )
