"""Stream deduplication that tolerates heavy skew from a single repeated row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.schemas import POSITION_COLUMNS
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.streaming.job import StreamJob

# Spark rejects chained update-mode aggregations because the second would treat each update to a
# group as a new row. Chaining is safe after :func:`deduplicate_stream`, which emits a group once.
CHAINED_AGGREGATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task. An aggregation
    combines them before the shuffle, avoiding skew when a stuck producer keeps resending a record.
    ``current_timestamp`` is the micro-batch timestamp, so a row is new if its minimum and maximum
    timestamps match. The result requires update mode, and aggregating it again requires
    ``CHAINED_AGGREGATE_SETTINGS``.
    """
    timestamped_df = df.withColumn("_stamp", F.current_timestamp())
    seen_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_stamp") == F.max("_stamp")).alias("_is_new")
    )
    return seen_df.filter("_is_new").drop("_is_new")


def start_deduplicated_sink(job: StreamJob, name: str, df: DataFrame) -> KeyedTable:
    """Start writing a stream to the named output, deduplicated by partition and offset.

    Duplicates within a micro-batch are combined before the shuffle, and those in later batches
    overwrite an identical row. This avoids keeping unbounded state for every position seen.
    """
    table = job.table(name, df.schema, POSITION_COLUMNS)
    job.each_batch(
        name, df, lambda batch_df, batch_id: table.upsert(batch_df.distinct(), batch_id)
    )
    return table
