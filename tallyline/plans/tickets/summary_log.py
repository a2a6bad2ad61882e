"""Consumers of the ticket output topic, a changelog of summaries per title with null tombstones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import running
from tallyline.operators.hot_keys import find_hot_keys
from tallyline.operators.ranking import latest_per_key
from tallyline.plans.tickets.records import (
    SUMMARY_COLUMNS,
    decode_summaries,
    empty_seat_list,
    summary_json,
)
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.sinks.keyed_table import DELETED, KeyedTable
from tallyline.sources.files import read_table, stream_table
from tallyline.sources.registry import Registry
from tallyline.streaming.distinct import start_deduplicated_sink
from tallyline.streaming.job import StreamJob


def start_monitor(job: StreamJob, summary_log: DataFrame) -> KeyedTable:
    """Stream the typed output topic from the beginning and write each summary as a JSON string."""
    json_df = summary_log.select(
        *POSITION_COLUMNS, summary_json(F.col("record_value")).alias("summary_json")
    )
    return start_deduplicated_sink(job, "published", json_df)


def start_frame_monitor(
    job: StreamJob, frames: DataFrame, schemas: Registry
) -> KeyedTable:
    """Stream the Avro output topic from the beginning and write each summary as a JSON string."""
    summary = F.when(F.col("status") == "ok", F.struct(*SUMMARY_COLUMNS))
    columns = [*POSITION_COLUMNS, "status", summary_json(summary).alias("summary_json")]
    table = job.table(
        "published",
        decode_summaries(frames, {}).select(*columns).schema,
        POSITION_COLUMNS,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            decode_summaries(batch_df, schemas).select(*columns).distinct(), batch_id
        )

    job.each_batch("published", frames, upsert_batch)
    return table


def start_current_table(job: StreamJob, summary_log: DataFrame) -> KeyedTable:
    """Maintain a table of current summaries by applying the output topic as upserts and deletes.

    The state retains each key's latest position, even for deleted keys, so late or redelivered
    older records have no effect.
    """
    latest_df = latest_per_key(
        _flatten_summaries(summary_log), ["record_key"], position()
    )
    return job.upsert("summaries", latest_df, ["record_key"])


def audit_summaries(summary_log: DataFrame) -> DataFrame:
    """Return the summaries that violate a rollup invariant, with one flag per invariant.

    The title must equal the key, the total must equal the number of seats, and the seat list must
    be append-only until the key is deleted.
    """
    seats = F.col("seats_sold")
    prev_seats = F.col("seats_before")
    with_prev_df = running.with_preceding_measures(
        _flatten_summaries(summary_log).distinct(),
        ["record_key"],
        {"seats_before": running.last(seats)},
        find_hot_keys(summary_log, "record_key"),
    )
    # A tombstone has an empty seat list, which is a prefix of any list that follows it.
    is_append = prev_seats.isNull() | F.slice(
        seats, 1, F.array_size(prev_seats)
    ).eqNullSafe(prev_seats)
    flags = {
        "wrong_title": ~F.col("movie_title").eqNullSafe(F.col("record_key")),
        "wrong_total": ~F.col("tickets_sold_total").eqNullSafe(F.size(seats)),
        "not_appended": ~is_append,
    }
    flagged_df = with_prev_df.filter(~F.col(DELETED)).withColumns(flags)
    return flagged_df.filter(F.greatest(*flags)).select(
        *POSITION_COLUMNS, "record_key", *flags
    )


def _flatten_summaries(summary_log: DataFrame) -> DataFrame:
    return summary_log.select(
        "record_key",
        *POSITION_COLUMNS,
        "record_value.movie_title",
        "record_value.tickets_sold_total",
        F.coalesce("record_value.seats_sold", empty_seat_list()).alias("seats_sold"),
        F.col("record_value").isNull().alias(DELETED),
    )


def ticket_summary_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every summary published to the ticket output topic as a JSON string, without its key.

    One row per position, including superseded versions. A tombstone appears as null, and a null
    seat list as ``[]``.
    """
    with StreamJob.one_off(spark, "ticket-monitor") as job:
        published = start_monitor(
            job, stream_table(spark, data_dir, "ticket_summary_log")
        )
    return published.read()


def ticket_summary_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current summary for each non-deleted key in the ticket output log.

    One row per key, taken from its latest record by position, regardless of delivery order. A null
    seat list is treated as empty.
    """
    with StreamJob.one_off(spark, "ticket-current") as job:
        table = start_current_table(
            job, stream_table(spark, data_dir, "ticket_summary_log")
        )
    return table.read()


def ticket_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published movie summaries that a correct rollup could not have produced.

    One row per invalid record: its title differs from its key, its total differs from the length of
    its seat list, or the key's previous seat list is not a prefix of its own.
    """
    return audit_summaries(read_table(spark, data_dir, "ticket_summary_log"))
