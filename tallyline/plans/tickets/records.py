"""Decode, validate and encode sell events and movie summaries."""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.avro_frames import (
    encode_array,
    encode_frame,
    encode_long,
    encode_string,
    concat_binary,
    extract_schema_id,
    encode_string_items,
)
from tallyline.functions.avro_records import decode_record
from tallyline.operators.columns import computed_once
from tallyline.schemas import POSITION_COLUMNS, REGISTRY_TABLE_SCHEMA
from tallyline.sources.registry import Registry, load_registered_schemas

# The Avro fields of the input and output topics, with their Spark types.
SELL_EVENT_FIELDS = {
    "movieTitle": "string",
    "ticketCount": "int",
    "seats": "array<string>",
}
SUMMARY_FIELDS = {
    "movieTitle": "string",
    "ticketsSoldTotal": "bigint",
    "seatsSold": "array<string>",
}

SELL_EVENT_COLUMNS = ("movie_title", "ticket_count", "seats")
SUMMARY_COLUMNS = ("movie_title", "tickets_sold_total", "seats_sold")

DEFAULT_SELL_EVENT_SCHEMA_ID = 1
DEFAULT_SUMMARY_SCHEMA_ID = 2

# All decode statuses other than "ok".
DECODE_ERROR_STATUSES = (
    "null_value",
    "bad_header",
    "unknown_schema",
    "wrong_schema",
    "bad_body",
)


def builtin_schemas(spark: SparkSession) -> DataFrame:
    """Return the writer schemas of the frames this package publishes, under their default ids."""
    schema_names = {
        DEFAULT_SELL_EVENT_SCHEMA_ID: "sell_event",
        DEFAULT_SUMMARY_SCHEMA_ID: "sold_summary",
    }
    schema_dir = resources.files(__package__) / "avro"
    rows = [
        (schema_id, name, 1, (schema_dir / f"{name}.avsc").read_text(encoding="utf-8"))
        for schema_id, name in schema_names.items()
    ]
    return spark.createDataFrame(rows, REGISTRY_TABLE_SCHEMA)


def empty_seat_list() -> Column:
    """Return an empty seat list, the default value in the summary schema."""
    return F.array().cast("array<string>")


def valid_sales(events: DataFrame) -> DataFrame:
    """Return the typed events with a title and a positive count equal to their number of seats."""
    count = F.col("ticket_count")
    return events.select(*POSITION_COLUMNS, "record_time", "record_value.*").filter(
        F.col("movie_title").isNotNull() & (count > 0) & (count == F.size("seats"))
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Flatten typed events into columns and add a ``reason``, which is null for valid events."""
    reason = F.when(F.col("record_value").isNull(), "null_value").otherwise(
        _invalid_reason()
    )
    return events.select("*", "record_value.*").withColumn("reason", reason)


def validate_frames(frames: DataFrame, schemas: Registry) -> DataFrame:
    """Decode frames and add a ``reason`` for those that fail decoding or validation."""
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(
        _invalid_reason()
    )
    return decode_sell_events(frames, schemas).withColumn("reason", reason)


def decode_sell_events(frames: DataFrame, schemas: Registry) -> DataFrame:
    """Add ``schema_id``, ``status`` and the sell event columns, which are null if decoding fails."""
    return _decode_ticket_frames(frames, schemas, SELL_EVENT_FIELDS, SELL_EVENT_COLUMNS)


def decode_summaries(frames: DataFrame, schemas: Registry) -> DataFrame:
    """Add ``schema_id``, ``status`` and the summary columns, which are null if decoding fails."""
    return _decode_ticket_frames(frames, schemas, SUMMARY_FIELDS, SUMMARY_COLUMNS)


def as_typed_events(frames: DataFrame, schemas: Registry) -> DataFrame:
    """Convert frames to typed sell events for downstream jobs. Undecodable values become null."""
    return _with_typed_value(
        decode_sell_events(frames, schemas), SELL_EVENT_COLUMNS
    ).select(frames.columns)


def as_typed_summaries(frames: DataFrame, schemas: Registry) -> DataFrame:
    """Convert frames to typed summaries, dropping undecodable ones to avoid false tombstones."""
    decoded = decode_summaries(frames, schemas).filter(
        F.col("status").isin("ok", "null_value")
    )
    return _with_typed_value(decoded, SUMMARY_COLUMNS).select(frames.columns)


def encode_sell_event_frame(schema_id: int) -> Column:
    """Encode the sell event columns as a record value for the input topic."""
    title, count, seats = map(F.col, SELL_EVENT_COLUMNS)
    return _encode_ticket_frame(
        schema_id, title, count, encode_array(F.size(seats), encode_string_items(seats))
    )


def encode_summary_frame(schema_id: int) -> Column:
    """Encode the summary columns as a record value for the output topic."""
    title, total, seats = map(F.col, SUMMARY_COLUMNS)
    return _encode_ticket_frame(
        schema_id, title, total, encode_array(F.size(seats), encode_string_items(seats))
    )


def encode_summary_frame_from_chunks(schema_id: int) -> Column:
    """Encode a summary whose ``seats_sold`` holds pre-encoded chunks of seats as a record value."""
    title, total, chunks = map(F.col, SUMMARY_COLUMNS)
    return _encode_ticket_frame(
        schema_id, title, total, encode_array(total, concat_binary(chunks))
    )


def summary_json(summary: Column) -> Column:
    """Serialise a summary struct to compact JSON with its Avro field names. Null stays null."""
    title, total, seats = (summary[name] for name in SUMMARY_COLUMNS)
    values = (title, total, F.coalesce(seats, empty_seat_list()))
    fields = F.struct(
        *(value.alias(name) for name, value in zip(SUMMARY_FIELDS, values))
    )
    return F.when(summary.isNotNull(), F.to_json(fields, {"ignoreNullFields": "false"}))


def _with_typed_value(decoded: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return decoded.withColumn(
        "record_value", F.when(F.col("status") == "ok", F.struct(*columns))
    )


def _invalid_reason() -> Column:
    title, count, seats = map(F.col, SELL_EVENT_COLUMNS)
    return (
        F.when(title.isNull() | count.isNull() | seats.isNull(), "missing_field")
        .when(count <= 0, "count_not_positive")
        .when(count != F.size(seats), "count_mismatch")
    )


def _encode_ticket_frame(
    schema_id: int, title: Column, ticket_count: Column, encoded_seats: Column
) -> Column:
    fields = encode_string(title), encode_long(ticket_count), encoded_seats
    return encode_frame(schema_id, *fields).alias("record_value")


def _decode_ticket_frames(
    frames: DataFrame,
    schemas: Registry,
    fields: Mapping[str, str],
    columns: tuple[str, ...],
) -> DataFrame:
    frame = F.col("record_value")
    record = F.col("record")
    decoded = frames.withColumn("schema_id", extract_schema_id(frame)).withColumn(
        "record",
        decode_record(
            frame, F.col("schema_id"), load_registered_schemas(schemas), fields
        ),
    )
    status = (
        F.when(frame.isNull(), "null_value")
        .when(F.col("schema_id").isNull(), "bad_header")
        .otherwise(record["status"])
    )
    field_columns = {column: record[field] for column, field in zip(columns, fields)}
    flattened = decoded.withColumns({"status": status, **field_columns}).drop("record")
    return computed_once(flattened, ["status", *field_columns])
