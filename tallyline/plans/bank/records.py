"""Decoding, validation and encoding of bank transactions and client summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.local_time import format_local_time
from tallyline.operators import json_records
from tallyline.operators.json_records import (
    AMOUNT,
    INTEGER,
    LOCAL_TIME,
    OPTIONAL_TEXT,
    Field,
)
from tallyline.operators.rollup import to_summary_columns
from tallyline.operators.screening import filter_valid_records
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.sources.files import read_table

# The JSON fields of the input and output topics.
TRANSACTION_FIELDS = (
    Field("clientName", "client_name", OPTIONAL_TEXT, "bad_name"),
    Field("amount", "amount", AMOUNT, "bad_amount"),
    Field("transactionDateTime", "transaction_time", LOCAL_TIME, "bad_time"),
)
SUMMARY_FIELDS = (
    Field("clientName", "client_name", OPTIONAL_TEXT, "bad_name"),
    Field("totalAmount", "total_amount", AMOUNT, "bad_amount"),
    Field("transactionCount", "transaction_count", INTEGER, "bad_count"),
    Field("latestTransactionDateTime", "latest_time", LOCAL_TIME, "bad_time"),
)

# Rejection reasons for non-null values that fail to parse. The others are "null_key" and "null_value".
MALFORMED_REASONS = ("not_object", "bad_amount", "bad_time", "bad_name")


def decode_transactions(records: DataFrame) -> DataFrame:
    """Add ``client_name``, ``amount``, ``transaction_time`` and ``reason`` to text records.

    ``reason`` is the first validation error, or null if the value is well-formed.
    """
    return json_records.decode(records, TRANSACTION_FIELDS)


def validate_records(records: DataFrame) -> DataFrame:
    """Decode records and set ``reason`` to the rejection reason, or null for valid records."""
    reason = F.when(F.col("record_key").isNull(), "null_key").otherwise(F.col("reason"))
    return decode_transactions(records).withColumn("reason", reason)


def accepted_transactions(records: DataFrame) -> DataFrame:
    """Return decoded records with a non-null key and a well-formed value, keeping duplicates."""
    return filter_valid_records(
        decode_transactions(records.filter(F.col("record_key").isNotNull()))
    )


def validate_archive(archive: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to archived rows with a null key, amount or transaction time."""
    return archive.withColumn(
        "reason",
        F.when(F.col("record_key").isNull(), "null_key")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("transaction_time").isNull(), "bad_time"),
    )


def filter_valid_archive(archive: DataFrame) -> DataFrame:
    """Return archived rows with a non-null key, amount and transaction time, keeping duplicates."""
    return archive.filter(
        F.col("record_key").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("transaction_time").isNotNull()
    )


def archived_transactions(archive: DataFrame, *columns: str) -> DataFrame:
    """Return valid, deduplicated archived rows with their position, key and the given ``columns``.

    A restarted export writes duplicates, and removing them requires a shuffle. Selecting only the
    required columns keeps the others out of that shuffle.
    """
    return (
        filter_valid_archive(archive)
        .select(*POSITION_COLUMNS, "record_key", *columns)
        .distinct()
    )


def read_archived_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the archive from ``data_dir`` and apply :func:`archived_transactions`."""
    return archived_transactions(read_table(spark, data_dir, "bank_archive"), *columns)


def to_partial_summaries(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each transaction to a partial summary ordered by position, keeping ``extra_columns``."""
    summary_columns = to_summary_columns(
        key=F.col("record_key"),
        name=F.col("client_name"),
        amount=F.col("amount"),
        time=F.col("transaction_time"),
        order=position(),
    )
    return transactions.select(*summary_columns, *extra_columns)


def decode_summaries(records: DataFrame) -> DataFrame:
    """Add ``status`` and the four summary columns to records from the output topic.

    ``status`` is ``summary``, ``deleted`` (a tombstone) or ``malformed``. The summary columns are
    null unless it is ``summary``.
    """
    is_valid = F.isnull("reason")
    status = F.when(is_valid, "summary").when(F.isnull("record_value"), "deleted")
    return json_records.decode(records, SUMMARY_FIELDS).select(
        *records.columns,
        status.otherwise("malformed").alias("status"),
        *(
            F.when(is_valid, F.col(field.column)).alias(field.column)
            for field in SUMMARY_FIELDS
        ),
    )


def with_published_fields(published: DataFrame) -> DataFrame:
    """Add the summary fields a consumer decodes from ``record_value``, with the time as a string."""
    formatted_time = format_local_time(F.col("latest_time")).alias("latest_time_text")
    fields = ("client_name", "total_amount", "transaction_count", formatted_time)
    return decode_summaries(published).select(*published.columns, *fields)


def encode_transaction_json() -> Column:
    """Encode ``client_name``, ``amount`` and ``transaction_time`` as JSON for the input topic."""
    return json_records.encode(TRANSACTION_FIELDS)


def summary_json() -> Column:
    """Encode the four summary columns as JSON for the output topic."""
    return json_records.encode(SUMMARY_FIELDS)
