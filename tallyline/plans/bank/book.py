"""Bank-wide totals over the current client summaries, grouped by balance status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.money import exact_multiple, zero
from tallyline.operators.ranking import latest_per_key
from tallyline.plans.bank.records import decode_summaries
from tallyline.schemas import POSITION_COLUMNS, position
from tallyline.sinks.batch_log import BATCH_ID, BatchLog
from tallyline.sources.files import stream_table
from tallyline.streaming.job import StreamJob
from tallyline.streaming.merge import start_merge

# Statuses for negative, zero and positive balances, in that order.
BALANCE_STATUSES = ("overdrawn", "zero", "in_credit")

_TOTALS_SCHEMA = "standing string, client_count bigint, total_amount decimal(38,20), transaction_count bigint"
# Latest record per key. Tombstones have a null amount and are kept to block late, older records.
_CURRENT_SUMMARY_COLUMNS = (
    "record_key",
    *POSITION_COLUMNS,
    "total_amount",
    "transaction_count",
)


def start_book_totals(job: StreamJob, summary_log: DataFrame) -> BatchLog:
    """Consume the summary topic and maintain totals for overdrawn, zero and in-credit clients.

    Each commit rewrites all three rows incrementally: it takes the previous totals, subtracts
    replaced or deleted summaries, and adds the new ones. Only the keys in the batch are read.
    Malformed summaries go to the ``malformed_summaries`` output and do not affect the totals.
    """
    decoded = decode_summaries(summary_log)
    clients = job.table(
        "clients", decoded.select(*_CURRENT_SUMMARY_COLUMNS).schema, ["record_key"]
    )
    totals_log = job.log("totals", StructType.fromDDL(_TOTALS_SCHEMA))
    malformed_log = job.log("malformed_summaries", summary_log.schema)

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        is_invalid = (F.col("status") == "malformed") | F.col("record_key").isNull()
        invalid_record = F.when(is_invalid, F.struct(*summary_log.columns)).alias(
            "broken"
        )
        return latest_per_key(
            batch.select(*_CURRENT_SUMMARY_COLUMNS, invalid_record),
            ["record_key", "broken"],
            position(),
        )

    def merge_batch(stored: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        malformed_log.append(
            batch.filter(F.isnotnull("broken")).select("broken.*"), batch_id
        )
        incoming = batch.filter(F.isnull("broken")).select(*_CURRENT_SUMMARY_COLUMNS)
        current = latest_per_key(
            stored.unionByName(incoming), ["record_key"], position()
        )
        deltas = _to_signed_deltas(current, 1).unionByName(
            _to_signed_deltas(stored, -1)
        )
        previous_totals = totals_log.read_previous(batch_id).drop(BATCH_ID)
        totals_log.append(_sum_by_status(deltas.unionByName(previous_totals)), batch_id)
        return current

    start_merge(job, "totals", clients, decoded, deduplicate_batch, merge_batch)
    return totals_log


def get_current_totals(totals_log: BatchLog) -> DataFrame:
    """Return the three rows of the latest commit, or zeros if nothing has been committed."""
    return _sum_by_status(totals_log.read(totals_log.batch_ids()[-1:]).drop(BATCH_ID))


def _to_signed_deltas(summaries: DataFrame, sign: int) -> DataFrame:
    """Convert each summary to a delta on the totals; a negative ``sign`` retracts it."""
    amount, (overdrawn, at_zero, in_credit) = F.col("total_amount"), BALANCE_STATUSES
    status = (
        F.when(amount < 0, overdrawn).when(amount > 0, in_credit).otherwise(at_zero)
    )
    return summaries.filter(amount.isNotNull()).select(
        status.alias("standing"),
        F.lit(sign).alias("client_count"),
        exact_multiple(amount, F.lit(sign)).alias("total_amount"),
        (F.col("transaction_count").cast("decimal(20,0)") * sign).alias(
            "transaction_count"
        ),
    )


def _sum_by_status(deltas: DataFrame) -> DataFrame:
    zero_rows = deltas.sparkSession.range(1).select(
        F.explode(F.lit(list(BALANCE_STATUSES))),
        F.lit(0),
        zero(),
        F.lit(0).cast("decimal(20,0)"),
    )
    # Raise explicitly: with ANSI mode off, an overflowing sum would be null or wrap around.
    overflow_error = F.raise_error(
        F.lit("A bank-wide total is too large for its type.")
    )
    sums = (
        F.coalesce(F.sum(field.name).try_cast(field.dataType), overflow_error).alias(
            field.name
        )
        for field in StructType.fromDDL(_TOTALS_SCHEMA)[1:]
    )
    return deltas.union(zero_rows).groupBy("standing").agg(*sums)


def bank_book_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client count, total amount and transaction count for each balance status.

    Always returns three rows. Each client contributes its latest well-formed summary in arrival
    order, unless it has since been deleted. Duplicates and late, older records have no effect.
    """
    with StreamJob.one_off(spark, "bank-book") as job:
        totals_log = start_book_totals(
            job, stream_table(spark, data_dir, "bank_summary_log")
        )
    return get_current_totals(totals_log)
