"""The bank rollup: last client name, exact total, count and latest transaction time per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.money import zero
from tallyline.operators.rollup import (
    SUMMARY_COLUMNS,
    merge_summaries,
    total_aggregates,
)
from tallyline.operators.screening import INVALID_RECORD_COLUMN, with_invalid_record
from tallyline.plans.bank.records import (
    MALFORMED_REASONS,
    accepted_transactions,
    archived_transactions,
    validate_records,
    to_partial_summaries,
    summary_json,
    with_published_fields,
)
from tallyline.schemas import position
from tallyline.session import new_run_folder
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.versioned_table import replace_tables
from tallyline.sources.files import read_table, stream_table
from tallyline.storage import Location, materialise
from tallyline.streaming.delivery import make_upsert_and_publish_writer
from tallyline.streaming.intake import IntakeStage, RollupOutputs, ValidationPolicy
from tallyline.streaming.job import StreamJob

# Name of the rollup's output table and its checkpoint.
SUMMARIES_OUTPUT = "summaries"

# The aggregation buffer in Spark's state store: the fields of max_by, the two sums and max, in order.
_STATE_BUFFER_SCHEMA = """struct<
    client_name: string,
    arrival: struct<partition_no: int, record_offset: bigint>,
    total_amount: decimal(38,20),
    total_is_empty: boolean,
    transaction_count: bigint,
    latest_time: timestamp_ntz>"""
_STATE_BUFFER_FIELDS = [
    "valueWithExtremumOrdering",
    "extremumOrdering",
    "sum",
    "isEmpty",
    "sum",
    "max",
]


def summarise_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of decoded transactions into one summary per key."""
    if transactions.isStreaming:
        return merge_summaries(to_partial_summaries(transactions))
    return merge_summaries(partial_summaries(transactions))


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Aggregate archived transactions into one summary per key."""
    return summarise_transactions(
        archived_transactions(archive, "client_name", "amount", "transaction_time")
    )


def rebuild_summaries(records: DataFrame, output: str) -> DataFrame:
    """Rebuild all client summaries from a dump of the transaction topic.

    Replaces the tables ``summaries`` and ``quarantine`` under ``output``, and returns ``summaries``.
    The dump is read and decoded once: each invalid record is its own group in the pre-aggregation.
    """
    validated = with_invalid_record(validate_records(records), F.isnotnull("reason"))
    partials = materialise(_summarise_by_reason(validated), "partial-summaries")
    tables = {
        SUMMARIES_OUTPUT: merge_summaries(
            partials.filter(F.isnull(INVALID_RECORD_COLUMN))
        ),
        "quarantine": partials.filter(F.isnotnull(INVALID_RECORD_COLUMN)).select(
            f"{INVALID_RECORD_COLUMN}.*"
        ),
    }
    return replace_tables(tables, output)[SUMMARIES_OUTPUT]


def partial_summaries(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate transactions by key, client name, partition and ``extra_keys``.

    Spark uses sort-based aggregation when the buffer holds a string. Grouping by the name instead
    keeps the buffer numeric, which allows hash aggregation.
    """
    partition = F.col("arrival.partition_no")
    last_offset = F.max("arrival.record_offset")
    return (
        to_partial_summaries(transactions, *extra_keys)
        .groupBy("record_key", "client_name", partition, *extra_keys)
        .agg(*total_aggregates(), last_offset.alias("record_offset"))
        .select(*SUMMARY_COLUMNS, position().alias("arrival"), *extra_keys)
    )


def start_text_rollup(
    job: StreamJob, records: DataFrame, strict: bool = False, topic: str = ""
) -> RollupOutputs:
    """Maintain client summaries from JSON transactions and publish each update as keyed JSON text.

    Records with a null key or value are skipped and counted. Malformed records are quarantined, or
    fail the job if ``strict`` is set. Updates are written to the ``summaries`` output, and then to
    ``topic`` if one is given.
    """
    return start_rollup(job, records, strict, topic, as_text=True)


def start_typed_rollup(
    job: StreamJob, records: DataFrame, strict: bool = False, topic: str = ""
) -> RollupOutputs:
    """Maintain client summaries from JSON transactions and publish each update as typed columns.

    A typed consumer reads the JSON literal ``null`` as a null value, so it is skipped rather than
    treated as malformed. If ``topic`` is given, each update is also sent there as keyed JSON text.
    """
    is_json_null = F.col("record_value").rlike(r"\A[ \t\r\n]*null[ \t\r\n]*\z")
    records = records.withColumn(
        "record_value", F.when(~is_json_null, F.col("record_value"))
    )
    return start_rollup(job, records, strict, topic)


def start_rollup(
    job: StreamJob,
    records: DataFrame,
    strict: bool = False,
    topic: str = "",
    earlier: DataFrame | None = None,
    as_text: bool = False,
) -> RollupOutputs:
    """Start the streaming pipeline shared by all rollup variants.

    Each micro-batch is decoded once and reduced to partial summaries, which are merged with each
    key's summary in Spark's state store. ``earlier`` holds initial summaries, including ``arrival``,
    that seed the state and are published before any records, on the first start only.
    """
    validated = validate_records(records)
    reason = F.col("reason")
    counter_conditions = {
        "input_records": F.lit(True),
        "null_keys": reason == "null_key",
        "null_values": reason == "null_value",
        "malformed_records": reason.isin(*MALFORMED_REASONS),
        "accepted_records": reason.isNull(),
    }
    counters = {
        name: F.sum(F.when(condition, F.col("transaction_count")))
        for name, condition in counter_conditions.items()
    }
    fatal_reasons = MALFORMED_REASONS if strict else ()
    policy = ValidationPolicy(
        reason.isin(*MALFORMED_REASONS), fatal_reasons, _summarise_by_reason, counters
    )
    intake_stage = IntakeStage(job, SUMMARIES_OUTPUT, validated, policy)

    updates = merge_summaries(intake_stage.admitted())
    message_columns = ["record_key", summary_json()]
    if as_text:
        updates = updates.select(*message_columns)
        message_columns = updates.columns
    summaries = job.table(SUMMARIES_OUTPUT, updates.schema, ["record_key"])
    intake_stage.step.start(
        updates, make_upsert_and_publish_writer(summaries, topic, message_columns)
    )
    if earlier is not None:
        intake_stage.step.seed(earlier)
    job.each_batch("intake", validated, intake_stage.admit)
    return RollupOutputs(summaries, intake_stage.intake)


def start_summaries(job: StreamJob, transactions: DataFrame) -> KeyedTable:
    """Start a stateful aggregation of decoded transactions and upsert the typed summaries."""
    return job.upsert(
        SUMMARIES_OUTPUT, summarise_transactions(transactions), ["record_key"]
    )


def read_saved_state(spark: SparkSession, home: str) -> DataFrame:
    """Read summaries from the state store of the text or typed rollup in the ``home`` directory.

    Reads only the last committed state, and the job can still resume from the checkpoint.
    """
    checkpoint = StreamJob(spark, home).checkpoint(SUMMARIES_OUTPUT)
    if not Location(spark, checkpoint).exists():
        raise FileNotFoundError(f"No rollup has run in {home}.")
    if Location(spark, f"{checkpoint}/commits").numbered_entries():
        state = spark.read.format("statestore").load(checkpoint)
        _validate_state_schema(state.schema["value"].dataType, home)
    else:
        state = spark.createDataFrame(
            [], f"key struct<record_key: string>, value {_STATE_BUFFER_SCHEMA}"
        )
    renamed_state = state.select(
        "key.record_key", F.col("value").cast(_STATE_BUFFER_SCHEMA).alias("value")
    )
    return renamed_state.select("record_key", "value.*").drop(
        "arrival", "total_is_empty"
    )


def _validate_state_schema(saved_schema: StructType, home: str) -> None:
    """Raise on an unexpected buffer schema, since it is internal to Spark and read by position."""
    expected_schema = StructType.fromDDL(_STATE_BUFFER_SCHEMA)
    field_types = [
        [field.dataType.simpleString() for field in schema]
        for schema in (saved_schema, expected_schema)
    ]
    if saved_schema.names != _STATE_BUFFER_FIELDS or field_types[0] != field_types[1]:
        raise ValueError(
            f"The state in {home} is laid out as {saved_schema.simpleString()}. It is of another job, or "
            "of a version of Spark that saves these aggregates differently."
        )


def _summarise_by_reason(judged: DataFrame) -> DataFrame:
    """Compute partial summaries by ``reason``, with each quarantined record in its own group."""
    amount = F.when(F.isnull("reason"), F.col("amount")).otherwise(zero())
    return partial_summaries(
        judged.withColumn("amount", amount), "reason", INVALID_RECORD_COLUMN
    )


def bank_rollup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every client's summary from the dump of the transaction topic.

    One row per key: the last name by arrival order, the exact total, the count and the latest
    transaction time. Matches the final result of the streaming rollup at a lower cost.
    """
    records = read_table(spark, data_dir, "bank_records")
    return rebuild_summaries(records, new_run_folder(spark, "bank-rebuild"))


def bank_rollup_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming rollup and return the latest JSON summary per key, with its fields.

    One row per key. The fields are decoded from the published text, so they show what a consumer of
    the output topic receives.
    """
    with StreamJob.one_off(spark, "bank-text-rollup") as job:
        outputs = start_text_rollup(job, stream_table(spark, data_dir, "bank_records"))
    return with_published_fields(outputs.summaries.read())


def bank_rollup_typed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming rollup and return the latest typed summary per key.

    One row per key: the last name by arrival order, the exact total, the count and the latest
    transaction time, which a late record never moves backwards.
    """
    with StreamJob.one_off(spark, "bank-typed-rollup") as job:
        outputs = start_typed_rollup(job, stream_table(spark, data_dir, "bank_records"))
    return outputs.summaries.read()


def bank_state_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming rollup and return its checkpointed state after it stops.

    One row per key, read from the checkpoint without opening the input or the output log.
    The rollup can resume afterwards.
    """
    with StreamJob.one_off(spark, "bank-state") as job:
        start_summaries(
            job, accepted_transactions(stream_table(spark, data_dir, "bank_records"))
        )
    return read_saved_state(spark, job.home)
