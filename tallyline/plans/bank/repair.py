"""Repair records rejected by the rollup so that they can be replayed.

Only unambiguous formatting errors are fixed. ``"1,250"`` could be either of two amounts, and a
zone offset implies a different local time, so such records stay in quarantine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.columns import computed_once
from tallyline.operators.screening import filter_valid_records, unfit_records
from tallyline.plans.bank.records import (
    TRANSACTION_FIELDS,
    decode_transactions,
    validate_records,
)
from tallyline.schemas import POSITION_COLUMNS
from tallyline.session import new_run_folder
from tallyline.sinks.topic_log import (
    DEFAULT_PARTITIONS,
    restore_source_positions,
    publish,
)
from tallyline.sources.files import read_table
from tallyline.storage import materialise

_FIELD_NAMES = [field.name for field in TRANSACTION_FIELDS]

# (pattern, replacement) pairs that fix a decimal comma and a space in place of the "T" separator.
_REPAIR_RULES = (
    (r'^("amount"\s*:\s*"-?\d+),(\d\d?")', "$1.$2"),
    (r'^("transactionDateTime"\s*:\s*"\d{4}-\d\d-\d\d) (\d)', "$1T$2"),
)

# A token is one of: a known field name (case-insensitive), plus its value if that is a string;
# any other string; a bracket or brace; or a run of other characters.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_FIELD_NAME_PATTERN = rf'"((?i:{"|".join(_FIELD_NAMES)}))"\s*+:'
_TOKEN_PATTERN = rf'(?s){_FIELD_NAME_PATTERN}\s*+(?:{_STRING_PATTERN})?|{_STRING_PATTERN}|[\[\]{{}}]|[^"\[\]{{}}]++'


def repair_records(records: DataFrame) -> DataFrame:
    """Repair rejected records and return those that then pass validation.

    Fixes field name casing, a decimal comma in the amount, and a space in place of the timestamp's
    ``T``. Only top-level fields whose name is unique, ignoring case, are repaired. A null key falls
    back to the client name. ``rejected_for`` holds the original rejection reason.
    """
    rejected = unfit_records(validate_records(records)).withColumnRenamed(
        "reason", "rejected_for"
    )
    tokens = F.regexp_extract_all("record_value", F.lit(_TOKEN_PATTERN), 0)
    tokenised = computed_once(rejected.withColumn("pieces", tokens), ["pieces"])
    tokenised = computed_once(
        tokenised.withColumn("names", _find_top_level_fields(F.col("pieces"))),
        ["names"],
    )
    repaired = tokenised.withColumn(
        "record_value", F.array_join(F.transform("pieces", _repair_token), "")
    )
    return (
        filter_valid_records(
            decode_transactions(computed_once(repaired, ["record_value"]))
        )
        .withColumn("record_key", F.coalesce("record_key", "client_name"))
        .filter(F.col("record_key").isNotNull())
        .select(
            *POSITION_COLUMNS,
            "record_time",
            "record_key",
            "record_value",
            "rejected_for",
            "amount",
        )
    )


def publish_repairs(
    records: DataFrame,
    output: str,
    batch_id: int = 0,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Repair rejected records from a topic or a quarantine folder and publish them for replay."""
    # Materialise because publishing reads its input twice, and repairs are few but costly to find.
    repairs = materialise(repair_records(records), "repairs")
    return publish(repairs, f"{output}/records", batch_id, partitions)


def _extract_field_name(piece: Column) -> Column:
    """Return the known field name that starts a token, lowercased, or an empty string if none."""
    return F.lower(F.regexp_extract(piece, f"^{_FIELD_NAME_PATTERN}", 1))


def _find_top_level_fields(tokens: Column) -> Column:
    """Return the ``index`` and ``name`` of each token that starts a known top-level field."""

    def scan_token(acc: Column, piece: Column) -> Column:
        depth_delta = (
            F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        )
        field = F.struct(
            acc["index"].alias("index"), _extract_field_name(piece).alias("name")
        )
        is_top_level_field = (acc["depth"] == 1) & (_extract_field_name(piece) != "")
        fields = F.when(
            is_top_level_field, F.array_append(acc["names"], field)
        ).otherwise(acc["names"])
        return F.struct(acc["index"] + 1, acc["depth"] + depth_delta, fields).cast(
            acc_schema
        )

    acc_schema = (
        "struct<index: int, depth: int, names: array<struct<index: int, name: string>>>"
    )
    return F.aggregate(
        tokens, F.struct(F.lit(0), F.lit(0), F.array()).cast(acc_schema), scan_token
    )["names"]


def _repair_token(piece: Column, index: Column) -> Column:
    """Repair a token if it is the only top-level occurrence of its field."""
    matching_indices = F.filter(
        "names", lambda field: field["name"] == _extract_field_name(piece)
    )["index"]
    repaired = piece
    for pattern, replacement in [
        *((f'(?i)^"{n}"', f'"{n}"') for n in _FIELD_NAMES),
        *_REPAIR_RULES,
    ]:
        repaired = F.regexp_replace(repaired, pattern, replacement)
    return F.when(matching_indices == F.array(index), repaired).otherwise(piece)


def bank_repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected bank records where possible and return them as published for replay.

    One row per repaired record, at its source position, with its new key and value, its original
    rejection reason, and the amount that replaying it adds to a total.
    """
    records = read_table(spark, data_dir, "bank_records")
    published = publish_repairs(records, new_run_folder(spark, "bank-repairs"))
    return restore_source_positions(published).select(
        *POSITION_COLUMNS, "record_key", "record_value", "rejected_for", "amount"
    )
