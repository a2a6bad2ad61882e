"""Ticket rollup: aggregate each title's ticket total and its seats in arrival order."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.avro_frames import encode_string_items
from tallyline.operators.hot_keys import HotKeys, block_start_offset, find_hot_keys
from tallyline.operators.ordered_lists import OrderedLists
from tallyline.operators.ranking import latest_per_key
from tallyline.operators.screening import INVALID_RECORD_COLUMN, unfit_records
from tallyline.plans.tickets.records import (
    DEFAULT_SUMMARY_SCHEMA_ID,
    SUMMARY_COLUMNS,
    DECODE_ERROR_STATUSES,
    builtin_schemas,
    decode_summaries,
    validate_events,
    validate_frames,
    empty_seat_list,
    encode_summary_frame,
    encode_summary_frame_from_chunks,
    valid_sales,
)
from tallyline.plans.tickets.summary_log import start_frame_monitor
from tallyline.plans.tickets.waiting import DEFERRED, FrameReader, has_binary_values
from tallyline.schemas import (
    BINARY_RECORD_SCHEMA,
    POSITION_COLUMNS,
    null_position_columns,
    position,
)
from tallyline.session import new_run_folder
from tallyline.sinks.versioned_table import replace_tables
from tallyline.sources.files import read_dump, read_table, stream_dump, stream_table
from tallyline.sources.registry import Registry
from tallyline.streaming.delivery import (
    read_latest_delivered,
    make_upsert_and_publish_writer,
)
from tallyline.streaming.intake import IntakeStage, RollupOutputs, ValidationPolicy
from tallyline.streaming.job import StreamJob
from tallyline.streaming.stateful import expand_to_group_keys

# The name of both the rollup's output and its streaming state.
SUMMARIES_OUTPUT = "summaries"

SEAT_LISTS = OrderedLists("movie_title", "seats_sold", totals=["tickets_sold_total"])

# Each state row covers 2^14 offsets of one title. Changing this breaks existing checkpoints.
_STATE_BLOCK_BITS = 14
_STREAMED_LISTS = OrderedLists(
    "movie_title", "seats_sold", totals=["tickets_sold_total", "recovered_tickets"]
)


@dataclass(frozen=True)
class _OutputSpec:
    """Settings for how a rollup stores and publishes its summaries.

    Attributes:
        columns: Columns to store for each summary, starting with the key.
        seats: Expression for a sale's seats as stored in state.
        topic: Topic to publish each change to, or empty to disable publishing.
        frame: Record value to publish, derived from the stored columns.
    """

    columns: Sequence[Column | str]
    seats: Column
    topic: str = ""
    frame: Column | str = "record_value"


def find_hot_titles(events: DataFrame) -> HotKeys | None:
    """Find titles with too many typed events for one task. Does not read the seats."""
    return find_hot_keys(events.select("record_value.movie_title"), "movie_title")


def summarise_events(events: DataFrame) -> DataFrame:
    """Aggregate the valid typed events in a batch into one summary per title."""
    return SEAT_LISTS.per_key(_pieces(valid_sales(events)), find_hot_titles(events))


def rebuild_summaries(events: DataFrame, output: str) -> DataFrame:
    """Rebuild all movie summaries from a dump of the sell-event topic.

    Overwrites the ``summaries`` and ``quarantine`` tables under ``output`` and returns the former.
    """
    tables = {
        SUMMARIES_OUTPUT: summarise_events(events),
        "quarantine": unfit_records(validate_events(events)),
    }
    return replace_tables(tables, output)[SUMMARIES_OUTPUT]


def start_typed_rollup(
    job: StreamJob,
    events: DataFrame,
    strict: bool = False,
    schema_id: int = DEFAULT_SUMMARY_SCHEMA_ID,
    topic: str = "",
    schemas: Registry | None = None,
) -> RollupOutputs:
    """Maintain movie summaries from typed sell events and write each change as typed columns.

    All events are counted and invalid ones are quarantined. With ``strict``, a null value fails the
    job. If ``topic`` is set, each change is also published there as a frame with ``schema_id``.
    Frames cannot encode null seats, so events with one are then quarantined too. With ``schemas``,
    the input may also be Avro frames, which are decoded as in :func:`start_avro_rollup`.
    """
    return _start(
        job, events, schemas, _build_typed_output_spec(topic, schema_id), strict
    )


def start_warm_rollup(
    job: StreamJob,
    summary_log: DataFrame,
    events: DataFrame,
    schema_id: int = DEFAULT_SUMMARY_SCHEMA_ID,
    topic: str = "",
    schemas: Registry | None = None,
) -> RollupOutputs:
    """Bootstrap the rollup from a previous deployment's summaries and apply new typed sell events.

    On the first start only, the latest record per key in ``summary_log`` seeds the state as is. If
    ``topic`` is set, these initial summaries and each later change are published there as frames.
    Frames cannot encode null seats, so initial summaries with one then go to ``unfit_bases``, and
    events with one are quarantined. With ``schemas``, the input may also be Avro frames.
    """
    latest_records = latest_per_key(summary_log, ["record_key"], position())
    seats = F.coalesce("record_value.seats_sold", empty_seat_list())
    if topic:
        job.log("unfit_bases", latest_records.schema).seed(
            latest_records.filter(F.exists(seats, F.isnull))
        )
        latest_records = latest_records.filter(~F.exists(seats, F.isnull))
    initial_summaries = latest_records.filter(F.col("record_value").isNotNull()).select(
        F.col("record_key").alias("movie_title"),
        *null_position_columns(),
        F.coalesce("record_value.tickets_sold_total", F.lit(0)).alias(
            "tickets_sold_total"
        ),
        seats.alias("seats_sold"),
    )
    return _start(
        job,
        events,
        schemas,
        _build_typed_output_spec(topic, schema_id),
        bases=initial_summaries,
    )


def start_avro_rollup(
    job: StreamJob,
    frames: DataFrame,
    schemas: Registry,
    strict: bool = False,
    schema_id: int = DEFAULT_SUMMARY_SCHEMA_ID,
    topic: str = "",
) -> RollupOutputs:
    """Maintain movie summaries from Avro frames and publish each change as a frame keyed by title.

    All frames are counted, and undecodable or invalid ones are quarantined. With ``strict``, an
    undecodable frame fails the job. Schemas are reloaded for each commit; a frame that arrives
    before its schema is applied in the first commit that has it. Output frames carry ``schema_id``
    in their header. They are written to ``summaries`` and then published to ``topic``, if set.
    """
    key = F.col("movie_title").alias("record_key")
    columns = [key, "tickets_sold_total", encode_summary_frame_from_chunks(schema_id)]
    # Encode each seat once, before the shuffle, rather than on every update of its title.
    encoded_seats = F.array(encode_string_items(F.col("seats")))
    return _start(
        job, frames, schemas, _OutputSpec(columns, encoded_seats, topic), strict
    )


def start_decoded_rollup(
    job: StreamJob, frames: DataFrame, schemas: Registry
) -> RollupOutputs:
    """Maintain typed movie summaries from Avro frames, handling writer schema evolution.

    A frame with an unregistered schema is quarantined with its raw bytes. Once the schema is known,
    the frame is merged in arrival order. ``recovered_tickets`` counts the tickets in such frames.
    """
    output = _OutputSpec([*SUMMARY_COLUMNS, "recovered_tickets"], F.col("seats"))
    return _start(job, frames, schemas, output)


def _build_typed_output_spec(topic: str, schema_id: int) -> _OutputSpec:
    output = _OutputSpec(SUMMARY_COLUMNS, F.col("seats"))
    return (
        replace(output, topic=topic, frame=encode_summary_frame(schema_id))
        if topic
        else output
    )


def _start(
    job: StreamJob,
    records: DataFrame,
    schemas: Registry | None,
    output: _OutputSpec,
    strict: bool = False,
    bases: DataFrame | None = None,
) -> RollupOutputs:
    """Start the pipeline shared by all rollup variants, on typed events or Avro frames."""
    has_frames = has_binary_values(records)
    new_records = records.withColumn(DEFERRED, F.lit(False))
    validated = (
        validate_frames(new_records, {}) if has_frames else validate_events(new_records)
    )
    if output.topic:
        null_seat_reason = F.when(F.exists("seats", F.isnull), "null_seat")
        validated = validated.withColumn(
            "reason", F.coalesce("reason", null_seat_reason)
        )
    validation_policy = _screening(
        DECODE_ERROR_STATUSES if strict else (), output.seats
    )
    intake_stage = IntakeStage(job, SUMMARIES_OUTPUT, validated, validation_policy)
    outputs = _start_summaries(job, intake_stage, output)
    if bases is not None:
        intake_stage.step.seed(bases)
    if has_frames:
        reader = FrameReader(job, schemas, intake_stage.intake.quarantine)

        def ingest_batch(batch: DataFrame, batch_id: int) -> None:
            intake_stage.admit(
                reader.read(batch, batch_id, intake_stage.step.has(batch_id)), batch_id
            )

        job.each_batch("intake", records, ingest_batch)
    else:
        job.each_batch("intake", validated, intake_stage.admit)
    return outputs


def _pieces(sales: DataFrame) -> DataFrame:
    return sales.withColumnsRenamed(
        {"ticket_count": "tickets_sold_total", "seats": "seats_sold"}
    )


def _screening(fatal_reasons: Sequence[str], seats: Column) -> ValidationPolicy:
    """Build the validation policy. Metrics count records on arrival, not again when replayed."""
    is_valid = F.col("reason").isNull()
    ticket_count = F.col("ticket_count").cast("bigint")
    is_new = ~F.col(DEFERRED)
    metrics = {
        "input_events": F.count_if(is_new),
        "null_keys": F.count_if(is_new & F.col("lacks_key")),
        "null_values": F.count_if(F.col("reason") == "null_value"),
        "valid_events": F.count_if(is_new & is_valid),
        "valid_tickets": F.sum(F.when(is_new & is_valid, F.col("tickets_sold_total"))),
        "rejected_events": F.count_if(is_new & ~is_valid),
    }
    rollup_columns = [
        "movie_title",
        *POSITION_COLUMNS,
        ticket_count.alias("tickets_sold_total"),
        F.when(is_new, 0).otherwise(ticket_count).alias("recovered_tickets"),
        F.when(is_valid, seats).alias("seats_sold"),
    ]
    intake_columns = [
        F.col("record_key").isNull().alias("lacks_key"),
        DEFERRED,
        "reason",
        INVALID_RECORD_COLUMN,
    ]
    return ValidationPolicy(
        ~is_valid,
        fatal_reasons,
        lambda df: df.select(*rollup_columns, *intake_columns),
        metrics,
    )


def _start_summaries(
    job: StreamJob, intake_stage: IntakeStage, output: _OutputSpec
) -> RollupOutputs:
    """Start upserting and publishing the summaries changed by accepted sales.

    State is keyed by title and offset block, which bounds row size and spreads a hot title across
    all tasks. Each micro-batch reads only the blocks of the titles it contains.
    """
    state_key = ["movie_title", "partition_no", "block"]
    partial_summaries = intake_stage.admitted().withColumn(
        "block", block_start_offset(_STATE_BLOCK_BITS)
    )
    affected_rows = expand_to_group_keys(partial_summaries, state_key[:1], state_key)
    affected_rows = affected_rows.withColumn(
        "record_offset", F.coalesce("record_offset", "block")
    )
    blocks = _STREAMED_LISTS.per_block(affected_rows, _STATE_BLOCK_BITS)

    def merge_blocks(title_blocks: DataFrame) -> DataFrame:
        return _STREAMED_LISTS.per_key(title_blocks).select(*output.columns)

    schema = merge_blocks(blocks).schema
    summaries = job.table(SUMMARIES_OUTPUT, schema, schema.names[:1])
    publish = make_upsert_and_publish_writer(
        summaries, output.topic, [*summaries.key, output.frame]
    )
    intake_stage.step.start(
        blocks, lambda batch, batch_id: publish(merge_blocks(batch), batch_id)
    )
    return RollupOutputs(summaries, intake_stage.intake)


def ticket_topic_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Avro frame per movie that a warm-started rollup delivers to consumers.

    One row per title, read back from the output topic and decoded, with the partition that
    producers would assign. A monitor reads the topic as a consumer would. Initial summaries and
    events with a null seat, which a frame cannot encode, are quarantined.
    """
    with StreamJob.one_off(spark, "ticket-delivery") as job:
        topic = job.path("topic")
        start_warm_rollup(
            job,
            read_table(spark, data_dir, "ticket_summary_log"),
            stream_table(spark, data_dir, "ticket_events"),
            topic=topic,
        )
    schemas = builtin_schemas(spark)
    with StreamJob(spark, job.path("monitor")) as monitor:
        start_frame_monitor(
            monitor, stream_dump(spark, topic, BINARY_RECORD_SCHEMA), schemas
        )
    latest_frames = read_latest_delivered(read_dump(spark, topic, BINARY_RECORD_SCHEMA))
    return decode_summaries(latest_frames, schemas).select(
        *latest_frames.columns, *SUMMARY_COLUMNS[1:]
    )


def ticket_rollup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's summary, rebuilt from the dump of the sell-event topic.

    One row per title: the ticket total and all seats in arrival order, including duplicates. The
    result matches the final output of the streaming rollup.
    """
    events = read_table(spark, data_dir, "ticket_events")
    return rebuild_summaries(events, new_run_folder(spark, "ticket-rebuild"))


def ticket_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming rollup and return the latest typed summary per title.

    One row per title: the ticket total and all seats in arrival order, including duplicates. The
    events' record keys are ignored.
    """
    with StreamJob.one_off(spark, "ticket-typed-rollup") as job:
        outputs = start_typed_rollup(
            job, stream_table(spark, data_dir, "ticket_events")
        )
    return outputs.summaries.read()


def ticket_rollup_avro_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming rollup on raw frames and return the latest Avro frame per title.

    One row per title, keyed by title. The frame holds the title, the ticket total and all seats
    in arrival order.
    """
    with StreamJob.one_off(spark, "ticket-avro-rollup") as job:
        outputs = start_avro_rollup(
            job,
            stream_table(spark, data_dir, "ticket_frames"),
            read_table(spark, data_dir, "writer_schemas"),
        )
    return outputs.summaries.read()


def ticket_warm_start_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's summary, seeded from the previous output log and updated with new sales.

    One row per title with an existing summary or a valid event. New seats are appended to the
    existing list, and an incorrect total in an existing summary is carried forward uncorrected.
    """
    with StreamJob.one_off(spark, "ticket-warm-start") as job:
        outputs = start_warm_rollup(
            job,
            read_table(spark, data_dir, "ticket_summary_log"),
            stream_table(spark, data_dir, "ticket_events"),
        )
    return outputs.summaries.read()


def ticket_input_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming ticket rollup's input metrics, before and after validation.

    One row of totals over all micro-batches. Valid and rejected events add up to the input. Null
    keys are counted but do not cause rejection.
    """
    with StreamJob.one_off(spark, "ticket-typed-rollup") as job:
        outputs = start_typed_rollup(
            job, stream_table(spark, data_dir, "ticket_events")
        )
    return outputs.intake.totals()
