"""Tests that a micro-batch reads only its own records and keys, regardless of stored data size."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.plans.bank import balances, history, windows
from tallyline.plans.bank import rollup as bank
from tallyline.plans.tickets import rollup as tickets
from tallyline.schemas import (
    BINARY_RECORD_SCHEMA,
    SELL_EVENT_RECORD_SCHEMA,
    TEXT_RECORD_SCHEMA,
)
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.streaming.job import StreamJob
from tests.by_hand import avro_frame
from tests.support import (
    SENT_AT,
    Feed,
    frame,
    record,
    make_registry,
    make_sale,
    make_transaction,
)


def payment(offset: int, key: int) -> tuple:
    event_time = (SENT_AT + timedelta(hours=offset)).isoformat()
    return record(offset, f"key {key}", make_transaction("name", 1, event_time))


def ticket(offset: int, key: int) -> tuple:
    return record(offset, None, make_sale(f"title {key}", "A B"))


def ticket_frame(offset: int, key: int) -> tuple:
    return record(offset, None, avro_frame(1, f"title {key}", 1, ["A"]))


def rows_read_by_stage(spark) -> dict[int, int]:
    """Return the input record count of each recent stage from Spark's status store."""
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    scala_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        scala_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(200)
    )
    return {
        s.stageId(): s.inputRecords() for s in map(stages.apply, range(stages.size()))
    }


@pytest.mark.parametrize(
    "start, layout, make",
    [
        (tickets.start_typed_rollup, SELL_EVENT_RECORD_SCHEMA, ticket),
        (windows.start_sessions, TEXT_RECORD_SCHEMA, payment),
        (balances.start_balances, TEXT_RECORD_SCHEMA, payment),
        (history.start_changelog, TEXT_RECORD_SCHEMA, payment),
    ],
)
def test_small_batch_reads_do_not_scale_with_table_size(
    spark, tmp_path, start, layout, make
):
    def measure_rows_read(num_keys: int) -> int:
        feed = Feed(spark, tmp_path / f"in{num_keys}", layout)
        feed.add([make(n, n) for n in range(num_keys)]).add([make(num_keys, 0)])
        with StreamJob(spark, f"{tmp_path}/job{num_keys}", "50 milliseconds") as job:
            start(job, feed.stream())
            job.catch_up()
            last_stage_id = max(rows_read_by_stage(spark))
            feed.add([make(num_keys + 1 + n, n) for n in range(3)])
            job.catch_up()
            job.stop_requested.set()
        assert len(list(tmp_path.glob(f"job{num_keys}/in_transit/*/batch_id=*"))) == 1
        return sum(
            count
            for stage_id, count in rows_read_by_stage(spark).items()
            if stage_id > last_stage_id
        )

    small_table_reads = measure_rows_read(500)
    large_table_reads = measure_rows_read(5000)
    assert 3 <= small_table_reads < 100 and large_table_reads < 1.5 * small_table_reads


@pytest.mark.parametrize(
    "start, layout, make",
    [
        (bank.start_text_rollup, TEXT_RECORD_SCHEMA, payment),
        (bank.start_typed_rollup, TEXT_RECORD_SCHEMA, payment),
        (tickets.start_typed_rollup, SELL_EVENT_RECORD_SCHEMA, ticket),
        (tickets.start_avro_rollup, BINARY_RECORD_SCHEMA, ticket_frame),
    ],
)
def test_rollup_reads_each_record_once(spark, tmp_path, start, layout, make):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed = Feed(spark, tmp_path / "in", layout).add(
        [make(0, 0), make(1, 1), record(2, "k", None)]
    )
    registry_args = [make_registry(spark)] if layout == BINARY_RECORD_SCHEMA else []
    with StreamJob(spark, f"{tmp_path}/job") as job:
        outputs = start(
            job, feed.stream().mapInArrow(count_rows, layout), *registry_args
        )
    assert (rows_read.value, outputs.summaries.read().count()) == (3, 2)


def test_lookup_reads_do_not_scale_with_change_batch_size(spark, tmp_path):
    lookup_keys = frame(
        spark, [("key 0000007",), ("key 0050000",), ("other",), (None,)], "k string"
    )

    def measure_rows_read(num_keys: int) -> int:
        key = F.format_string("key %07d", "id")
        df = spark.range(num_keys, numPartitions=1).withColumn("k", key)
        table = KeyedTable(spark, f"{tmp_path}/{num_keys}", df.schema, ["k"])
        table.seed(df)
        table.upsert(df.withColumn("id", -F.col("id")), 0)
        assert table.lookup(df.filter("id % 20 = 0"), as_of=0).count() == num_keys // 20
        last_stage_id = max(rows_read_by_stage(spark))
        assert sorted(
            row.id for row in table.lookup(lookup_keys, as_of=0).collect()
        ) == [-50_000, -7]
        return sum(
            count
            for stage_id, count in rows_read_by_stage(spark).items()
            if stage_id > last_stage_id
        )

    assert 0 < measure_rows_read(1_000_000) < 1.5 * measure_rows_read(100_000)


def test_hot_key_with_frequent_declines_needs_one_fold_step_per_block(spark):
    amount = F.when(F.col("id") % 2 == 0, 5).otherwise(-12).cast("decimal(38,20)")
    transactions = spark.range(300_000).select(F.lit("hot"), F.lit(0), "id", amount)
    transactions = transactions.toDF(
        "record_key", "partition_no", "record_offset", "amount"
    )
    fold = balances.build_balance_fold()
    assert fold.steps(transactions).count() == 5
    assert tuple(fold.run(transactions).first()) == (0, "hot", 0, 212_500, 87_500, 1)
