"""Edge cases and side outputs of the jobs related to the bank rollup."""

from datetime import datetime, timedelta
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyline.plans.bank import (
    balances,
    book,
    handover,
    history,
    merging,
    producers,
    streams,
    windows,
)
from tallyline.schemas import (
    ARCHIVED_TRANSACTION_SCHEMA,
    CONSUMER_COMMIT_SCHEMA,
    TEXT_RECORD_SCHEMA,
)
from tallyline.sources.files import read_table, table_path
from tallyline.sources.ordered import stream_table_in_order
from tallyline.streaming.job import StreamJob
from tests import by_hand
from tests.support import (
    SENT_AT,
    Feed,
    assert_same_rows,
    frame,
    make_records,
    record,
    make_transaction,
)


def timestamp_at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-06-01T{time_of_day}")


def make_payment(time_of_day: str, amount=1) -> tuple:
    return ("Ann", make_transaction("Ann", amount, f"2024-06-01T{time_of_day}"))


def summary(total, count: int = 1) -> str:
    latest_time_field = '"latestTransactionDateTime":"2024-06-01T23:00"'
    return f'{{"clientName":"old","totalAmount":{total},"transactionCount":{count},{latest_time_field}}}'


def run(spark, base_dir, start, *batches):
    feed = Feed(spark, base_dir / "in", TEXT_RECORD_SCHEMA)
    for rows in batches:
        feed.add(rows)
    with StreamJob(spark, str(base_dir / "job")) as job:
        return start(job, feed.stream())


def test_late_record_merges_two_sessions(spark, tmp_path):
    rows = make_records(
        make_payment("10:00"),
        make_payment("11:00"),
        make_payment("11:30:00.000001"),
        make_payment("10:30"),
    )
    table = run(spark, tmp_path, windows.start_sessions, rows[:3], rows[3:])
    separate_session = (
        "Ann",
        timestamp_at("11:30:00.000001"),
        timestamp_at("11:30:00.000001"),
        1,
        1,
    )
    assert table.read(as_of=0).count() == 3
    assert_same_rows(
        table.read(),
        [("Ann", timestamp_at("10:00"), timestamp_at("11:00"), 3, 3), separate_session],
    )


def test_lateness_depends_only_on_per_record_delay(spark, tmp_path):
    deadline = timestamp_at("11:00") + timedelta(hours=24)
    future_rows = [record(0, "Bob", make_transaction("Bob", 1, "2030-01-01T00:00"))]
    rows = [
        record(1, *make_payment("10:59"), time=deadline - timedelta(microseconds=1)),
        record(2, *make_payment("10:59"), time=deadline),
    ]
    table = run(spark, tmp_path, windows.start_hourly_totals, future_rows, rows)
    assert_same_rows(
        table.read().filter("record_key = 'Ann'"),
        [("Ann", timestamp_at("10:00"), 1, 1, timestamp_at("10:59"))],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/job/late").select("record_offset"), [(2,)]
    )


def test_velocity_alert_fires_at_threshold_and_updates(spark, tmp_path):
    times = ["10:00", "10:01", "10:02", "10:05", "10:10", "10:09:59.999999", "10:06"]
    rows = make_records(
        make_payment("10:00", 0),
        *(make_payment(time_of_day, -1) for time_of_day in times),
    )
    table = run(
        spark, tmp_path, windows.start_velocity_alerts, rows[:6], rows[6:7], rows[7:]
    )
    assert_same_rows(
        table.changes.read(),
        [
            ("Ann", timestamp_at("10:00"), 5, -5, 1),
            ("Ann", timestamp_at("10:00"), 6, -6, 2),
        ],
    )


def test_deduplicates_on_key_and_exact_value(spark, tmp_path):
    key, text = make_payment("10:00")
    second_batch = [
        record(9, key, text, partition=4),
        record(10, key, " " + text),
        record(11, "", text),
    ]
    first_batch = make_records(*[(key, text)] * 50)
    table = run(
        spark,
        tmp_path,
        streams.start_deduplicated_rollup,
        first_batch,
        second_batch,
        first_batch,
    )
    assert_same_rows(
        table.read(),
        [("Ann", 2, 2, timestamp_at("10:00")), ("", 1, 1, timestamp_at("10:00"))],
    )
    assert table.changes.read([2]).count() == 0


def test_balance_is_exact_and_can_reach_zero_but_not_go_negative(spark, tmp_path):
    amounts = ["-1", "1e17", "1e-20", "-1e17", "-2e-20", "-1e-20"]
    rows = make_records(*(make_payment("10:00", amount) for amount in amounts))
    table = run(spark, tmp_path, balances.start_balances, rows[2::-1], rows[:2:-1])
    assert_same_rows(table.read(), [(0, "Ann", 0, 4, 2, 0)])


def test_declined_debits_do_not_cause_decimal_overflow(spark, tmp_path):
    amounts = ["5", "-9e17", "-9e17", "-2", "9e17", "-9e17", "9e17", "-4", "-9e17", "1"]
    rows = make_records(*(make_payment("10:00", amount) for amount in amounts))
    table = run(spark, tmp_path, balances.start_balances, rows)
    assert_same_rows(table.read(), [(0, "Ann", 9 * 10**17, 7, 3, 1)])


def test_balances_reject_out_of_order_offsets_in_partition(spark, tmp_path):
    partition_offsets = [(3, 7), (4, 1), (3, 5)]
    batches = [
        [record(offset, *make_payment("10:00"), partition=partition)]
        for partition, offset in partition_offsets
    ]
    with pytest.raises(
        Exception, match="Partition 3 was folded up to offset 7, but .* offset 5"
    ):
        run(spark, tmp_path, balances.start_balances, *batches)
    changes_df = spark.read.parquet(f"{tmp_path}/job/balances/changes")
    assert_same_rows(
        changes_df.select("partition_no", "applied_count"), [(3, 1), (4, 1)]
    )


def test_balances_reject_replayed_offsets_within_merged_run(spark, tmp_path):
    credits = make_records(*[make_payment("10:00", 10)] * 10)
    with pytest.raises(Exception, match="folded up to offset 9, but .* offset 5"):
        run(spark, tmp_path, balances.start_balances, credits, credits[5:])


def test_balances_process_unordered_files_in_multiple_batches(
    spark, sample_dir, tmp_path
):
    shuffled_df = read_table(spark, sample_dir, "bank_records").repartition(20)
    shuffled_df.write.parquet(table_path(tmp_path, "bank_records"))
    with StreamJob(spark, f"{tmp_path}/job") as job:
        records = stream_table_in_order(spark, str(tmp_path), "bank_records", 2, 2500)
        table = balances.start_balances(job, records)
    assert len(table.changes.batch_ids()) >= 3
    assert_same_rows(
        table.read(),
        by_hand.balances(by_hand.read_table_rows(sample_dir, "bank_records")),
    )


def test_hot_key_with_sufficient_funds_needs_few_fold_steps(spark):
    offset = F.col("id")
    transactions = spark.range(200_000).select(
        F.lit("hot").alias("record_key"),
        F.lit(0).alias("partition_no"),
        offset.alias("record_offset"),
        (F.xxhash64(offset) % 100 + 20).cast("decimal(38,20)").alias("amount"),
    )
    steps = balances.merge_covered_runs(transactions).collect()
    assert sum(step.records for step in steps) == 200_000
    assert len(steps) < 100


def test_sample_balances_match_reference_implementation(spark, sample_dir):
    expected = by_hand.balances(by_hand.read_table_rows(sample_dir, "bank_records"))
    assert_same_rows(balances.bank_balance_fold_stream(spark, sample_dir), expected)


def test_landing_keeps_null_keys_and_quarantines_invalid_values(spark, tmp_path):
    # The malformed value is synthetic test data.
    rows = make_records((None, make_transaction("Ann", 1)), ("Ann", "{"), ("Ann", None))
    table = run(spark, tmp_path, streams.start_landing, rows)
    assert_same_rows(
        table.read(), [(0, 0, None, SENT_AT.date(), "Ann", 1, timestamp_at("10:00"))]
    )
    assert (tmp_path / "job/landed/part=transactions/record_date=2024-06-01").is_dir()
    assert_same_rows(
        table.quarantined().select("record_value", "reason"),
        [("{", "not_object"), (None, "null_value")],
    )


def test_committed_offsets_apply_only_on_first_start(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA)

    def run_from_offsets(*partition_offsets):
        commits = [
            (commit_no, "bank_rollup", "bank_records", partition, offset, SENT_AT)
            for commit_no, (partition, offset) in enumerate(partition_offsets)
        ]
        with StreamJob(spark, str(tmp_path / "job")) as job:
            table = handover.start_rollup_from_commits(
                job, feed.stream(), frame(spark, commits, CONSUMER_COMMIT_SCHEMA)
            )
        return table.read().select(
            "record_key", "transaction_count", "partition_no", "next_offset"
        )

    feed.add(
        [
            record(n, *make_payment("10:00"), partition=p)
            for p in (0, 1, 2)
            for n in (1, 2)
        ]
    )
    assert_same_rows(
        run_from_offsets((0, 9), (0, 2), (1, 9), (1, None), (3, 70)),
        [
            ("Ann", 5, None, None),
            *[(None, None, p, 3) for p in (0, 1, 2)],
            (None, None, 3, 70),
        ],
    )
    feed.add([record(3, *make_payment("10:00")), record(4, None, None)])
    assert_same_rows(
        run_from_offsets((0, 99)).filter(
            F.col("partition_no").eqNullSafe(0) | F.isnull("partition_no")
        ),
        [("Ann", 6, None, None), (None, None, 0, 5)],
    )


def test_batch_merge_is_idempotent(spark, tmp_path):
    base_summary = summary(10, 3)
    # The truncated summary is synthetic test data.
    changelog = make_records(
        ("Ann", base_summary),
        ("Ann", base_summary[:9]),
        ("Bob", base_summary),
        ("Cy", base_summary),
    )
    changelog.append(record(9, "Cy", None))
    batch = make_records(
        *[(key, None, Decimal(1), SENT_AT) for key in ("Ann", "Cy", None)]
    )

    def merge_batch(batch_id):
        inputs = frame(spark, changelog, TEXT_RECORD_SCHEMA), frame(
            spark, batch, ARCHIVED_TRANSACTION_SCHEMA
        )
        return merging.merge_into_summaries(*inputs, str(tmp_path), batch_id)

    expected = [
        ("Ann", None, 11, 4, timestamp_at("23:00"), "updated"),
        ("Bob", "old", 10, 3, timestamp_at("23:00"), "unchanged"),
        ("Cy", None, 1, 1, SENT_AT, "inserted"),
    ]
    assert_same_rows(merge_batch(0), expected)
    assert_same_rows(merge_batch(0), expected)
    assert spark.read.parquet(f"{tmp_path}/malformed_summaries").count() == 1
    assert spark.read.parquet(f"{tmp_path}/unusable_transactions").count() == 1
    assert_same_rows(merge_batch(5).select("total_amount"), [(12,), (10,), (2,)])
    assert_same_rows(merge_batch(0).select("total_amount"), [(12,), (10,), (2,)])
    with pytest.raises(ValueError, match="already past batch 3"):
        merge_batch(3)
    batch.pop()
    with pytest.raises(ValueError, match="other input"):
        merge_batch(5)


def test_cutover_reports_keys_with_malformed_latest_summary(spark, tmp_path):
    # The truncated summaries are synthetic test data.
    changelog = make_records(
        ("Ann", summary(10)), ("Ann", "{"), ("Bob", "{"), ("Bob", summary(5))
    )
    legacy_inputs = frame(spark, changelog, TEXT_RECORD_SCHEMA), frame(
        spark, [], CONSUMER_COMMIT_SCHEMA
    )
    run(
        spark,
        tmp_path,
        lambda job, stream: handover.start_switched_rollup(job, *legacy_inputs, stream),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/job/broken_bases").drop("batch_id"),
        changelog[1:2],
    )


def test_book_totals_retract_replaced_and_deleted_summaries(spark, tmp_path):
    max_precision_total = "123456789012345678.00000000000000000001"
    first_batch = make_records(
        ("Ann", summary(max_precision_total)),
        ("Bob", summary(-5, 2)),
        ("Cy", summary(7)),
    )
    second_batch = [
        record(8, "Ann", summary(0, 4)),
        record(9, "Bob", None),
        first_batch[2],
    ]
    late_batch = [record(5, "Bob", summary(-99)), record(6, "Ann", summary(99))]
    totals = run(
        spark, tmp_path, book.start_book_totals, first_batch, second_batch, late_batch
    )
    expected = [("overdrawn", 0, 0, 0), ("zero", 1, 0, 4), ("in_credit", 1, 7, 1)]
    assert_same_rows(totals.read([1]).drop("batch_id"), expected)
    assert_same_rows(book.get_current_totals(totals), expected)


def test_key_spanning_partitions_keeps_latest_client_name(spark, tmp_path):
    name_updates = [(0, "new", 1), (0, "old", 0), (1, None, 1), (1, "older", 0)]
    batches = [
        [record(offset, "K", make_transaction(name, 1), partition=p)]
        for offset, name, p in name_updates
    ]
    changelog_df = run(spark, tmp_path, history.start_changelog, *batches).read()
    published_df = changelog_df.select("transaction_count", "client_name")
    assert_same_rows(published_df, [(1, "new"), (2, "new"), (3, None), (4, None)])


def test_rollup_accepts_all_generated_transactions(spark, sample_dir):
    rows = sorted(producers.bank_generate_transactions(spark, sample_dir).collect())
    amounts = [row.amount for row in rows]
    names = producers.SAMPLE_CLIENTS
    count = len(by_hand.read_table_rows(sample_dir, "bank_records"))
    assert [row[:3] for row in rows] == [
        (n, names[n % 4], names[n % 4]) for n in range(count)
    ]
    assert 0 <= min(amounts) < 1 and 99 < max(amounts) < 100 and 48 < mean(amounts) < 52
    assert len(set(amounts)) == count


def test_generated_amounts_depend_only_on_seed(spark):
    def generate_amounts(seed, num_partitions):
        sequence_df = spark.range(50, numPartitions=num_partitions).toDF("seq_no")
        records = producers.generate_random_records(sequence_df, seed).collect()
        return [by_hand.parse_transaction(row.record_value)[1] for row in records]

    assert generate_amounts(1, 1) == generate_amounts(1, 7) != generate_amounts(2, 1)


def test_generate_load_continues_offsets_and_is_idempotent(spark, tmp_path):
    for batch_id in (0, 0, 1):
        producers.generate_load(spark, str(tmp_path), count=6, batch_id=batch_id)
    offsets = spark.read.parquet(f"{tmp_path}/records").select("record_offset")
    assert_same_rows(offsets, spark.range(12))
    with pytest.raises(ValueError, match="other input"):
        producers.generate_load(spark, str(tmp_path), count=6, seed=1)
