"""Split validated records by ``reason``, which is set if and only if a record is invalid for a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.schemas import POSITION_COLUMNS

PART_COLUMN = "part"
INVALID_RECORD_COLUMN = "unfit"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = (
    *POSITION_COLUMNS,
    "record_time",
    "record_key",
    "record_value",
    "reason",
)

_INVALID_RECORD_MESSAGE = "Unfit record (%s) in partition %d at offset %d"


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that have no rejection reason."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def with_invalid_record(
    validated_df: DataFrame,
    should_quarantine: Column,
    fatal_reasons: Sequence[str] = (),
) -> DataFrame:
    """Add ``unfit``: the raw record where ``should_quarantine`` is true, and null otherwise.

    A reason in ``fatal_reasons`` fails the job instead, with an error identifying the record.
    """
    invalid_record = F.when(should_quarantine, F.struct(*QUARANTINE_COLUMNS))
    if fatal_reasons:
        error = F.raise_error(
            F.format_string(_INVALID_RECORD_MESSAGE, "reason", *POSITION_COLUMNS)
        )
        invalid_record = F.when(F.col("reason").isin(*fatal_reasons), error).otherwise(
            invalid_record
        )
    return validated_df.withColumn(INVALID_RECORD_COLUMN, invalid_record)


def unfit_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records in raw form, so that they can be repaired and replayed."""
    return validated_df.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def with_quarantine_partition(
    decoded_df: DataFrame, is_valid: Column, valid_partition: str
) -> DataFrame:
    """Add ``part``: ``valid_partition`` for valid records, and ``quarantine`` otherwise.

    Only quarantined records keep their raw value. A write partitioned by ``part`` stores both
    kinds in one pass, whereas two writes would decode every record twice.
    """
    return decoded_df.withColumns(
        {
            "record_value": F.when(~is_valid, F.col("record_value")),
            PART_COLUMN: F.when(is_valid, valid_partition).otherwise(QUARANTINE),
        }
    )
