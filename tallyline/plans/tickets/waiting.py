"""Streaming decoding of frames that may arrive before their writer schemas are registered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tallyline.functions.avro_frames import extract_schema_id
from tallyline.operators.screening import (
    QUARANTINE_COLUMNS,
    INVALID_RECORD_COLUMN,
    with_invalid_record,
)
from tallyline.plans.tickets.records import SELL_EVENT_COLUMNS, validate_frames
from tallyline.schemas import SELL_EVENT_RECORD_SCHEMA
from tallyline.sinks.batch_log import BATCH_ID, BatchLog
from tallyline.sources.files import stream_dump
from tallyline.sources.registry import Registry, load_registered_schemas
from tallyline.storage import Location
from tallyline.streaming.job import StreamJob

# Flags frames that arrived in an earlier micro-batch, when their schema was still unknown.
DEFERRED = "waited"


class FrameReader:
    """Validates each micro-batch against the known schemas and retries frames deferred for them.

    The append-only ``known_schemas`` output records the batch in which each schema was first seen.
    This makes replays deterministic and ensures a deferred frame is reprocessed exactly once.
    """

    def __init__(self, job: StreamJob, registry: Registry, quarantine: BatchLog):
        self._spark = job.spark
        self._registry = registry
        self._quarantine = quarantine
        log_schema = StructType.fromDDL("schema_id bigint, schema_json string")
        self._log = job.log("known_schemas", log_schema)
        known_schemas = self._log.read().collect()
        self._texts = {row.schema_id: row.schema_json for row in known_schemas}
        self._known_since = {row.schema_id: row.batch_id for row in known_schemas}

    def read(self, batch_df: DataFrame, batch_id: int, is_replay: bool) -> DataFrame:
        """Validate a micro-batch of frames, loading new schemas first unless it is a replay."""
        if not is_replay:
            self._learn_schemas(batch_id)
        return self._judge(batch_df, batch_id)

    def _learn_schemas(self, batch_id: int) -> None:
        registered = load_registered_schemas(self._registry)
        new_schemas = {
            id_: registered[id_] for id_ in registered.keys() - self._texts.keys()
        }
        if new_schemas and not self._log.has(batch_id):
            literals = (F.lit(item) for entry in new_schemas.items() for item in entry)
            entries = F.explode(F.create_map(*literals).cast("map<bigint, string>"))
            schemas_df = self._spark.range(1, numPartitions=1).select(entries)
            self._log.append(schemas_df.toDF("schema_id", "schema_json"), batch_id)
            self._texts.update(new_schemas)
            self._known_since.update(dict.fromkeys(new_schemas, batch_id))

    def _judge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Validate the batch's frames and any deferred frames whose schema is new in this batch."""
        frames = batch_df.withColumn(DEFERRED, F.lit(False))
        new_schema_ids = [
            id_
            for id_, first_seen in self._known_since.items()
            if first_seen == batch_id
        ]
        if new_schema_ids and batch_id > 0:
            earlier_batch_ids = [
                id_ for id_ in self._quarantine.batch_ids() if id_ < batch_id
            ]
            quarantined_df = self._quarantine.read(earlier_batch_ids)
            has_new_schema = extract_schema_id(F.col("record_value")).isin(
                new_schema_ids
            )
            deferred_df = quarantined_df.filter(
                (F.col("reason") == "unknown_schema") & has_new_schema
            )
            frames = frames.unionByName(
                deferred_df.select(*batch_df.columns, F.lit(True).alias(DEFERRED))
            )
        return validate_frames(frames, self._texts)


def has_binary_values(records: DataFrame) -> bool:
    """Return whether ``record_value`` holds raw bytes rather than typed values."""
    return isinstance(records.schema["record_value"].dataType, BinaryType)


def stream_typed_events(
    job: StreamJob, records: DataFrame, schemas: Registry | None
) -> DataFrame:
    """Return typed sell events unchanged, or decode the valid events from a stream of frames.

    A separate query decodes frames into the ``decoded`` output, which the returned stream reads.
    Invalid frames are quarantined. Frames deferred until their schema is registered are emitted
    late, so use this only for jobs whose results do not depend on input order.
    """
    if not has_binary_values(records):
        return records
    has_checkpoints = Location(job.spark, job.path("checkpoints")).exists()
    if has_checkpoints and not Location(job.spark, job.checkpoint("decoded")).exists():
        raise ValueError(
            f"{job.home} does not say which frames were decoded, so they would count again. "
            "Start in a new home."
        )

    def to_typed_records(validated_df: DataFrame) -> DataFrame:
        is_valid = F.col("reason").isNull()
        event = F.when(is_valid, F.struct(*SELL_EVENT_COLUMNS))
        typed_df = with_invalid_record(validated_df, ~is_valid, ()).withColumn(
            "record_value", event
        )
        return typed_df.select(*records.columns, INVALID_RECORD_COLUMN)

    template_df = validate_frames(records, {})
    decoded_log = job.log("decoded", to_typed_records(template_df).schema)
    quarantine = job.log("quarantine", template_df.select(*QUARANTINE_COLUMNS).schema)
    reader = FrameReader(job, schemas, quarantine)

    def decode_batch(df: DataFrame, batch_id: int) -> None:
        decoded_log.append(
            to_typed_records(reader.read(df, batch_id, decoded_log.has(batch_id))),
            batch_id,
        )
        invalid_df = decoded_log.read([batch_id]).filter(
            F.col(INVALID_RECORD_COLUMN).isNotNull()
        )
        quarantine.append(invalid_df.select(f"{INVALID_RECORD_COLUMN}.*"), batch_id)

    Location(job.spark, decoded_log.path).make_folder()
    job.each_batch("decoded", records, decode_batch)
    if not job.interval:
        # Without a trigger interval, queries process only the input available when they start.
        job.catch_up()
    batch_glob = f"{decoded_log.path}/{BATCH_ID}=*"
    return stream_dump(job.spark, batch_glob, SELL_EVENT_RECORD_SCHEMA).dropna(
        subset="record_value"
    )
