"""The bank rollup applied to another keyed feed through a column mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.rollup import to_summary_columns, merge_summaries
from tallyline.sources.files import read_table

# Values of this magnitude or more are treated as invalid. The check also rejects NaN and infinity.
_VALUE_LIMIT = 1e15


def summarise_users(events: DataFrame) -> DataFrame:
    """Return each user's last event type, total value in exact cents, count and latest time.

    Events are ordered by ``event_id``, then by ``event_type`` to break ties.
    """
    valid_events = events.filter(
        F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & (F.abs("value") < _VALUE_LIMIT)
    )
    summary_columns = to_summary_columns(
        key=F.col("user_id"),
        name=F.col("event_type"),
        amount=F.col("value").cast("decimal(38,2)"),
        time=F.col("ts"),
        order=F.struct("event_id", "event_type"),
    )
    return merge_summaries(valid_events.select(*summary_columns)).toDF(
        "user_id", "last_event_type", "total_amount", "event_count", "latest_time"
    )


def events_keyed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ``events`` feed into one summary per user.

    Values are rounded to cents before summing. Events with a null user, a null timestamp or a null
    or out-of-range value are filtered out.
    """
    return summarise_users(read_table(spark, data_dir, "events"))
