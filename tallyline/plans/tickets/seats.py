"""Seat-level jobs: the seat ledger, duplicate sale detection and distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.sketches import hll_sketch
from tallyline.plans.tickets.records import valid_sales
from tallyline.plans.tickets.waiting import stream_typed_events
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.files import read_table, stream_table
from tallyline.sources.registry import Registry
from tallyline.streaming.job import AppendOnlyTable, StreamJob


def start_seat_ledger(
    job: StreamJob, events: DataFrame, schemas: Registry | None = None
) -> AppendOnlyTable:
    """Maintain an append-only ledger with one row per sold seat. Requires no state or shuffle.

    With ``schemas``, the input may also be Avro frames; those with an unknown schema are deferred.
    """
    sales = valid_sales(stream_typed_events(job, events, schemas))
    seats = sales.select("*", F.posexplode("seats").alias("index", "seat"))
    seat_no = (F.col("index") + 1).alias("seat_no")
    return job.append(
        "ledger", seats.select(*POSITION_COLUMNS, seat_no, "movie_title", "seat")
    )


def start_seat_estimates(
    job: StreamJob, events: DataFrame, schemas: Registry | None = None
) -> KeyedTable:
    """Maintain each title's exact ticket total and approximate distinct seats in 16 KB of state.

    With ``schemas``, the input may also be Avro frames; those with an unknown schema are deferred.
    """
    sales = valid_sales(stream_typed_events(job, events, schemas))
    seats = sales.select("movie_title", F.explode("seats").alias("seat"))
    summaries = seats.groupBy("movie_title").agg(
        F.count("*").alias("tickets_sold_total"),
        F.hll_sketch_estimate(hll_sketch("seat")).alias("distinct_seats"),
    )
    return job.upsert("seat_estimates", summaries, ["movie_title"])


def double_sold_seats(sales: DataFrame) -> DataFrame:
    """Find seat labels sold more than once for a title, with the position of each first sale."""
    # In a sorted list, a label's first occurrence differs from the preceding element.
    seats = sales.withColumn("seats", F.sort_array("seats")).select(
        "*", F.posexplode("seats").alias("index", "seat")
    )
    is_first_in_sale = ~F.get("seats", F.col("index") - 1).eqNullSafe(F.col("seat"))
    first_position = F.min(position())
    return (
        seats.filter(F.col("seat").isNotNull())
        .groupBy("movie_title", "seat")
        .agg(
            F.count("*").alias("times_sold"),
            F.count_if(is_first_in_sale).alias("event_count"),
            first_position["partition_no"].alias("first_partition_no"),
            first_position["record_offset"].alias("first_offset"),
        )
        .filter(F.col("times_sold") > 1)
    )


def ticket_seat_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seat ledger, with one row per sold seat.

    To reconstruct a title's seat list, sort its rows by position and ``seat_no``. The ledger is
    append-only, so each sale writes only its own seats instead of rewriting the full list.
    """
    with StreamJob.one_off(spark, "ticket-ledger") as job:
        ledger = start_seat_ledger(job, stream_table(spark, data_dir, "ticket_events"))
    return ledger.read()


def ticket_distinct_seats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ticket total and approximate distinct seat count, without the full list.

    One row per title, maintained in bounded streaming state. The estimate has a standard error
    below 1%, and counts the empty label but not null.
    """
    with StreamJob.one_off(spark, "ticket-seat-estimates") as job:
        table = start_seat_estimates(
            job, stream_table(spark, data_dir, "ticket_events")
        )
    return table.read()


def ticket_double_sold_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate seats in each movie's list, which the rollup retains without flagging.

    One row per title and non-null label, with the number of times it was sold, the number of sales
    that included it, and the position of the first sale.
    """
    return double_sold_seats(valid_sales(read_table(spark, data_dir, "ticket_events")))
