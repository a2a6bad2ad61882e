"""Balances without overdrafts, computed as a fold because each debit depends on all prior records."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Context, Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import MONEY, zero
from tallyline.operators.fold import KeyedFold
from tallyline.operators.hot_keys import DEFAULT_BLOCK_BITS, block_start_offset
from tallyline.plans.bank.records import accepted_transactions
from tallyline.schemas import POSITION_COLUMNS
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.ordered import stream_table_in_order
from tallyline.streaming.job import StreamJob
from tallyline.streaming.merge import start_fold

# Python's default decimal context would round sums to 28 significant digits.
_EXACT_DECIMAL_CONTEXT = Context(prec=2 * MONEY.precision)


@dataclass
class Account:
    """Fold state: a non-negative balance, transaction counts and the first declined offset."""

    balance: Decimal = Decimal(0)
    applied_count: int = 0
    declined_count: int = 0
    first_declined_offset: int | None = None


def apply_or_decline(
    account: Account, amounts: Sequence[str], offsets: Sequence[int], records: int
) -> Account:
    """Apply a block of transactions in order, declining debits that would overdraw the account.

    ``records`` is the block's transaction count before pre-aggregation. An amount that can be
    declined always corresponds to a single record.
    """
    balance = account.balance
    add = _EXACT_DECIMAL_CONTEXT.add
    declined_offsets = []
    for amount, offset in zip(map(Decimal, amounts), offsets):
        if (new_balance := add(balance, amount)) >= 0:
            balance = new_balance
        else:
            declined_offsets.append(offset)
    account.balance = balance
    account.applied_count += records - len(declined_offsets)
    account.declined_count += len(declined_offsets)
    if declined_offsets and account.first_declined_offset is None:
        account.first_declined_offset = declined_offsets[0]
    return account


def merge_covered_runs(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate runs of transactions that are applied regardless of the opening balance.

    A balance is never negative, so within any range of a key's records, only a debit that takes
    the range's running sum to a new minimum can be declined. Treating each offset block as such a
    range distributes a hot key across all tasks and leaves few steps to run sequentially.
    """
    block_cols = ["record_key", "partition_no", "block"]
    block_window = Window.partitionBy(*block_cols).orderBy("record_offset")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_minimum = F.col("net") < F.least(zero(), F.min("net").over(preceding_window))
    return (
        transactions.withColumn("block", block_start_offset(DEFAULT_BLOCK_BITS))
        # Declined debits can overflow the sum to null, in which case assume the row may be declined.
        .withColumn("net", F.try_sum("amount").over(running_window))
        .withColumn("doubtful", F.coalesce(is_new_minimum, F.lit(True)))
        .withColumn("run", F.count_if("doubtful").over(running_window))
        .groupBy(*block_cols, "run", "doubtful")
        .agg(
            F.min("record_offset").alias("record_offset"),
            F.max("record_offset").alias("last_offset"),
            F.sum("amount").alias("amount"),
            F.count("*").alias("records"),
        )
    )


def pack_blocks(transactions: DataFrame) -> DataFrame:
    """Build one fold step per key and block, with its runs' ``amounts`` and ``offsets`` in order.

    An account that is frequently depleted has few runs to merge. Its blocks are still sorted in
    parallel, so the single task that applies them only has to compare and add.
    """
    sorted_runs = F.sort_array(F.collect_list(F.struct("record_offset", "amount")))
    runs_by_block = merge_covered_runs(transactions).groupBy(
        "record_key", "partition_no", "block"
    )
    return runs_by_block.agg(
        F.min("record_offset").alias("record_offset"),
        F.max("last_offset").alias("last_offset"),
        # Python reads decimals several times faster from strings than from Arrow's decimal type.
        sorted_runs["amount"].cast("array<string>").alias("amounts"),
        sorted_runs["record_offset"].alias("offsets"),
        F.sum("records").alias("records"),
    )


def build_balance_fold() -> KeyedFold:
    """Build the fold that reduces accepted transactions to an :class:`Account` per partition and key."""
    return KeyedFold(
        key={"partition_no": F.col("partition_no"), "record_key": F.col("record_key")},
        inputs=[F.col("amounts"), F.col("offsets"), F.col("records")],
        state_schema=(
            "balance decimal(38,20), applied_count bigint, declined_count bigint, "
            "first_declined_offset bigint"
        ),
        start=Account,
        step=apply_or_decline,
        condense=pack_blocks,
    )


def start_balances(job: StreamJob, records: DataFrame) -> KeyedTable:
    """Start a query that maintains a balance per partition and key, declining overdrafts.

    Each partition must be delivered in offset order across commits, as Kafka guarantees.
    """
    transactions_df = accepted_transactions(records).select(
        *POSITION_COLUMNS, "record_key", "amount"
    )
    return start_fold(job, "balances", build_balance_fold(), transactions_df)


def bank_balance_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final balances without overdrafts, with counts of applied and declined records.

    There is one row per partition and key, since order is guaranteed only within a partition.
    Balances start at 0. A debit that exceeds the balance is declined and leaves it unchanged.
    """
    with StreamJob.one_off(spark, "bank-balances") as job:
        table = start_balances(
            job, stream_table_in_order(spark, data_dir, "bank_records")
        )
    return table.read()
