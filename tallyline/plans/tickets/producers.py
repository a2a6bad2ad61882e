"""Publish titles and seat lists to the sell-event topic as Avro frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.screening import filter_valid_records, unfit_records
from tallyline.plans.tickets.records import (
    DEFAULT_SELL_EVENT_SCHEMA_ID,
    encode_sell_event_frame,
)
from tallyline.schemas import POSITION_COLUMNS
from tallyline.session import new_run_folder, run_concurrently
from tallyline.sinks.batch_log import BatchLog
from tallyline.sinks.topic_log import (
    DEFAULT_PARTITIONS,
    restore_source_positions,
    publish,
)
from tallyline.sources.files import read_table

# Sample (title, seats) pairs for smoke-testing a new installation.
SAMPLE_SALES = (
    ("Forrest Gump", "A1 A2"),
    ("Star Wars", "A1 A2 B1 B2"),
    ("Forrest Gump", "C11 C12"),
    ("Star Wars", "C1 C2 C3 C4"),
    ("Inception", "I1 I2"),
    ("Forrest Gump", "D1 D2"),
    ("Star Wars", "F1 F2 F3 F4"),
)


def publish_sell_events(
    events: DataFrame,
    output: str,
    schema_id: int = DEFAULT_SELL_EVENT_SCHEMA_ID,
    batch_id: int = 0,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish titles and seat lists as Avro sell events keyed by title, recomputing ticket counts.

    Frames are written to the ``records`` log under ``output``. The schema is non-nullable, so
    events containing nulls are written to the ``quarantine`` log instead.
    """
    validated = events.select(
        "*", "record_value.movie_title", "record_value.seats"
    ).withColumn(
        "reason",
        F.when(F.col("record_value").isNull(), "null_value")
        .when(F.col("movie_title").isNull() | F.col("seats").isNull(), "missing_field")
        .when(F.exists("seats", F.isnull), "null_seat"),
    )
    records = (
        filter_valid_records(validated)
        .withColumns(
            {"record_key": F.col("movie_title"), "ticket_count": F.size("seats")}
        )
        .select(
            *POSITION_COLUMNS,
            "record_time",
            "record_key",
            "ticket_count",
            encode_sell_event_frame(schema_id),
        )
    )
    invalid_records = unfit_records(validated)
    quarantine = BatchLog(
        events.sparkSession, f"{output}/quarantine", invalid_records.schema
    )
    published, _ = run_concurrently(
        events.sparkSession,
        lambda: publish(records, f"{output}/records", batch_id, partitions),
        lambda: quarantine.append(invalid_records, batch_id),
    )
    return published


def publish_sample(
    spark: SparkSession,
    output: str,
    schema_id: int = DEFAULT_SELL_EVENT_SCHEMA_ID,
    batch_id: int = 0,
) -> DataFrame:
    """Publish seven sample sales of three movies as Avro sell events."""
    sales = [
        (offset, title, seats.split())
        for offset, (title, seats) in enumerate(SAMPLE_SALES)
    ]
    schema = "record_offset bigint, movie_title string, seats array<string>"
    events = spark.createDataFrame(sales, schema).select(
        "record_offset",
        F.lit(0).alias("partition_no"),
        F.localtimestamp().alias("record_time"),
        F.col("movie_title").alias("record_key"),
        F.struct("movie_title", "seats").alias("record_value"),
    )
    return publish_sell_events(events, output, schema_id, batch_id)


def ticket_publish_sell_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed sell events and return the resulting Avro frames.

    One row per event with a title and a seat list without nulls, at its source position. The key is
    the title, and the ticket count is the length of the list, regardless of the event's own count.
    """
    events = read_table(spark, data_dir, "ticket_events")
    published = publish_sell_events(events, new_run_folder(spark, "ticket-publish"))
    return restore_source_positions(published).select(
        *POSITION_COLUMNS, "record_key", "ticket_count", "record_value"
    )
