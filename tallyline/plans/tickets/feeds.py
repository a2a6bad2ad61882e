"""Record-level jobs that validate, re-key and decode sell events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.avro_frames import extract_schema_id
from tallyline.functions.local_time import month_start
from tallyline.operators.screening import (
    PART_COLUMN,
    with_quarantine_partition,
    unfit_records,
)
from tallyline.plans.tickets.records import (
    SELL_EVENT_COLUMNS,
    decode_sell_events,
    validate_events,
    valid_sales,
)
from tallyline.schemas import POSITION_COLUMNS
from tallyline.session import new_run_folder
from tallyline.sinks.versioned_table import replace_table
from tallyline.sources.files import read_table
from tallyline.sources.registry import Registry


def rekeyed_sales(events: DataFrame) -> DataFrame:
    """Re-key valid events by movie title. Supports batch and streaming input."""
    key = F.col("movie_title").alias("record_key")
    return valid_sales(events).select(*POSITION_COLUMNS, key, "ticket_count", "seats")


def quarantine_events(events: DataFrame, output: str) -> DataFrame:
    """Write sell events that fail validation to the quarantine table, with the rejection reason."""
    return replace_table(unfit_records(validate_events(events)), f"{output}/quarantine")


def decode_frames(frames: DataFrame, schemas: Registry, output: str) -> DataFrame:
    """Decode Avro frames of any registered sell-event schema into a typed table.

    A single pass writes both table partitions, ``part=events`` and ``part=quarantine``. Quarantined
    frames keep their raw bytes, and ``status`` gives the reason decoding failed.
    """
    decoded = with_quarantine_partition(
        decode_sell_events(frames, schemas), F.col("status") == "ok", "events"
    )
    return replace_table(decoded, f"{output}/decoded", partition_by=[PART_COLUMN])


def summarise_schema_usage(frames: DataFrame, schemas: DataFrame) -> DataFrame:
    """Count frames and bytes per month and schema ID, parsing only the frame headers."""
    return (
        frames.groupBy(
            month_start("record_time"),
            extract_schema_id(F.col("record_value")).alias("schema_id"),
        )
        .agg(
            F.count("*").alias("frame_count"),
            F.sum(F.length("record_value")).alias("total_bytes"),
            F.max("record_time").alias("last_seen"),
        )
        .filter(F.col("schema_id").isNotNull())
        .join(schemas, "schema_id", "left")
        .select(
            "month_start",
            "schema_id",
            "subject_name",
            "version_no",
            "frame_count",
            "total_bytes",
            "last_seen",
        )
    )


def ticket_valid_rekeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sell events keyed by title, as a clean feed for downstream jobs.

    One row per event whose ticket count is positive and equals its number of seats. The original
    partition and offset are preserved.
    """
    return rekeyed_sales(read_table(spark, data_dir, "ticket_events"))


def ticket_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined sell events, with their fields and rejection reasons.

    One row per event excluded from the rollup. The reason is the first that applies of
    ``null_value``, ``missing_field``, ``count_not_positive`` and ``count_mismatch``.
    """
    events = read_table(spark, data_dir, "ticket_events")
    rejected = quarantine_events(events, new_run_folder(spark, "ticket-rejects"))
    return rejected.select(*POSITION_COLUMNS, "record_key", "record_value.*", "reason")


def ticket_frames_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw frame into a typed sell event, or report why decoding failed.

    One row per frame. ``status`` is ``null_value``, ``bad_header``, ``unknown_schema``,
    ``wrong_schema``, ``bad_body`` or ``ok``. Events are decoded but not validated.
    """
    decoded = decode_frames(
        read_table(spark, data_dir, "ticket_frames"),
        read_table(spark, data_dir, "writer_schemas"),
        new_run_folder(spark, "ticket-decode"),
    )
    return decoded.select(
        *POSITION_COLUMNS, "record_key", "status", "schema_id", *SELL_EVENT_COLUMNS
    )


def ticket_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly writer schema usage on the raw ticket topic, including unregistered IDs.

    One row per month of record time and schema ID, with frame and byte counts. Shows when an old
    version can be retired, and which producers use an unknown one.
    """
    return summarise_schema_usage(
        read_table(spark, data_dir, "ticket_frames"),
        read_table(spark, data_dir, "writer_schemas"),
    )
