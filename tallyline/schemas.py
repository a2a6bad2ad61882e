"""Explicit schemas for every input. Schemas are never inferred from data.

A *topic* is a partitioned log of keyed records. ``(partition_no, record_offset)`` identifies a
record, and ascending positions define the *arrival order* used by order-dependent results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_COLUMNS = ("partition_no", "record_offset")

ENVELOPE_SCHEMA = "record_offset bigint, partition_no int, record_time timestamp_ntz, record_key string"

TEXT_RECORD_SCHEMA = f"{ENVELOPE_SCHEMA}, record_value string"
BINARY_RECORD_SCHEMA = f"{ENVELOPE_SCHEMA}, record_value binary"
ARCHIVED_TRANSACTION_SCHEMA = f"{ENVELOPE_SCHEMA}, client_name string, amount decimal(38,20), transaction_time timestamp_ntz"
SELL_EVENT_RECORD_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, "
    "record_value struct<movie_title: string, ticket_count: int, seats: array<string>>"
)
TICKET_SUMMARY_RECORD_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, record_value "
    "struct<movie_title: string, tickets_sold_total: bigint, seats_sold: array<string>>"
)
REGISTRY_TABLE_SCHEMA = (
    "schema_id bigint, subject_name string, version_no int, schema_json string"
)
CONSUMER_COMMIT_SCHEMA = (
    "commit_id bigint, consumer_group string, topic_name string, partition_no int, "
    "committed_offset bigint, commit_time timestamp_ntz"
)
USER_EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
)

TABLE_SCHEMAS = {
    "bank_records": TEXT_RECORD_SCHEMA,
    "bank_archive": ARCHIVED_TRANSACTION_SCHEMA,
    "bank_summary_log": TEXT_RECORD_SCHEMA,
    "ticket_events": SELL_EVENT_RECORD_SCHEMA,
    "ticket_frames": BINARY_RECORD_SCHEMA,
    "ticket_summary_log": TICKET_SUMMARY_RECORD_SCHEMA,
    "writer_schemas": REGISTRY_TABLE_SCHEMA,
    "consumer_commits": CONSUMER_COMMIT_SCHEMA,
    "events": USER_EVENT_SCHEMA,
}


def position() -> Column:
    """Return a record's position as a struct that sorts in arrival order."""
    return F.struct(*POSITION_COLUMNS)


def null_position_columns() -> list[Column]:
    """Return null position columns for a job's seed rows, which sort before any real position."""
    return [
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in zip(POSITION_COLUMNS, ("int", "bigint"))
    ]
