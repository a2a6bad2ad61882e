"""Producers for the transaction topic: replay of typed transactions and load generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.local_time import format_local_time
from tallyline.functions.money import MONEY
from tallyline.plans.bank.records import (
    accepted_transactions,
    decode_transactions,
    encode_transaction_json,
)
from tallyline.schemas import POSITION_COLUMNS, TEXT_RECORD_SCHEMA
from tallyline.session import new_run_folder
from tallyline.sinks.batch_log import (
    BATCH_ID,
    BatchLog,
    fingerprint,
    require_matching_fingerprint,
)
from tallyline.sinks.kafka import write_to_kafka
from tallyline.sinks.topic_log import (
    DEFAULT_PARTITIONS,
    restore_source_positions,
    assign_partition,
    publish,
)
from tallyline.sources.files import read_table
from tallyline.sources.kafka import KafkaTopic
from tallyline.streaming.job import AppendOnlyTable, StreamJob

# Generated transactions are assigned to these clients round-robin.
SAMPLE_CLIENTS = ("John", "Jane", "Bob", "Alice")

_AMOUNT_LIMIT = 100
_DOUBLE_BITS = 53


def publish_transactions(
    archive: DataFrame,
    output: str,
    batch_id: int = 0,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish typed transactions as JSON records keyed by client name, for the rollup to replay.

    Rows with a null amount or time are dropped, and duplicate rows are published once.
    """
    complete = archive.filter(
        F.col("amount").isNotNull() & F.col("transaction_time").isNotNull()
    )
    key = F.col("client_name").alias("record_key")
    records = complete.select(
        *POSITION_COLUMNS, "record_time", key, encode_transaction_json()
    )
    return publish(records, f"{output}/records", batch_id, partitions)


def generate_random_records(sequence_numbers: DataFrame, seed: int) -> DataFrame:
    """Generate a keyed JSON transaction per ``seq_no``, timestamped now, with amount in [0, 100).

    The amount is a hash of the seed and sequence number, so it is deterministic across partitioning
    and task retries. The sequence number is used as the offset to avoid a shuffle.
    """
    seq_no = F.col("seq_no")
    clients = F.array(*map(F.lit, SAMPLE_CLIENTS))
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), seq_no), 64 - _DOUBLE_BITS
    )
    transactions = sequence_numbers.select(
        seq_no,
        clients[(seq_no % len(SAMPLE_CLIENTS)).cast("int")].alias("client_name"),
        (random_bits / 2**_DOUBLE_BITS * _AMOUNT_LIMIT).cast(MONEY).alias("amount"),
        F.localtimestamp().alias("transaction_time"),
    )
    return transactions.select(
        seq_no.alias("record_offset"),
        assign_partition(F.col("client_name"), DEFAULT_PARTITIONS, seq_no).alias(
            "partition_no"
        ),
        F.col("transaction_time").alias("record_time"),
        F.col("client_name").alias("record_key"),
        encode_transaction_json(),
    )


def generate_load(
    spark: SparkSession, output: str, count: int, seed: int = 0, batch_id: int = 0
) -> DataFrame:
    """Append ``count`` random transactions to a topic dump and return them.

    Sequence numbers continue from earlier batches, so a running rollup can consume the dump. A
    ``batch_id`` may only be reused for a rerun with the same count and seed.
    """
    log = BatchLog(spark, f"{output}/records", StructType.fromDDL(TEXT_RECORD_SCHEMA))
    first_seq_no = log.read(
        [stored_id for stored_id in log.batch_ids() if stored_id < batch_id]
    ).count()
    records = generate_random_records(
        spark.range(first_seq_no, first_seq_no + count).toDF("seq_no"), seed
    )
    if log.has(batch_id):
        stored_fingerprint, new_fingerprint = (
            fingerprint(accepted_transactions(batch).select("record_offset", "amount"))
            for batch in (log.read([batch_id]), records)
        )
        require_matching_fingerprint(
            stored_fingerprint, new_fingerprint, log.folder(batch_id)
        )
    else:
        log.append(records, batch_id)
    return log.read([batch_id]).drop(BATCH_ID)


def start_load(
    job: StreamJob, per_second: int = 10, seed: int = 0, kafka_topic: str = ""
) -> AppendOnlyTable | None:
    """Stream random transactions to ``kafka_topic`` if set, otherwise to the ``records`` output."""
    rate_stream = (
        job.spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    )
    records = generate_random_records(
        rate_stream.select(F.col("value").alias("seq_no")), seed
    )
    if not kafka_topic:
        return job.append("records", records)
    topic = KafkaTopic.parse(kafka_topic)
    job.each_batch("records", records, lambda batch, _: write_to_kafka(batch, topic))
    return None


def bank_publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as JSON records and return them with their parsed amount and time.

    One row per archived transaction with a non-null amount and time, at its position in the
    archive. Records are re-keyed by client name.
    """
    archive = read_table(spark, data_dir, "bank_archive")
    published = publish_transactions(archive, new_run_folder(spark, "bank-publish"))
    return decode_transactions(restore_source_positions(published)).select(
        *POSITION_COLUMNS,
        "record_key",
        "record_value",
        "amount",
        format_local_time(F.col("transaction_time")).alias("time_text"),
    )


def bank_generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random load the size of the transaction topic and decode it as the rollup would.

    Returns one row per ``seq_no``. Four clients are assigned round-robin, amounts are uniform in
    [0, 100), and timestamps are the run time. The low key cardinality makes it a skew stress test.
    """
    count = read_table(spark, data_dir, "bank_records").count()
    records = generate_load(spark, new_run_folder(spark, "bank-load"), count)
    return accepted_transactions(records).select(
        F.col("record_offset").alias("seq_no"),
        "record_key",
        "client_name",
        "amount",
        "transaction_time",
    )
