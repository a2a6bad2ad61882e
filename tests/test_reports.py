"""Tests for report queries, using small inputs and manually calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyline.plans.catalog import discover_queries
from tallyline.schemas import TABLE_SCHEMAS
from tallyline.sources.files import table_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_records,
    record,
    make_sale,
    make_transaction,
)


def june_timestamp(day: int) -> datetime:
    return datetime(2024, 6, day, 12)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a catalog query on the given rows. Omitted tables are empty."""

    def run_query(query_name: str, **rows_by_table):
        for table, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(rows_by_table.get(table, []), schema),
                table_path(tmp_path, table),
            )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_daily_statements_assign_late_transactions_by_event_date(report):
    transactions = [(100, 3), (-30, 3), (0, 5), (20, 1), (None, 1)]
    rows = make_records(
        *(
            ("Ann", None, amount and Decimal(amount), june_timestamp(day))
            for amount, day in transactions
        )
    )
    assert_same_rows(
        report("bank_daily_statements", bank_archive=rows + rows[:1]),
        [
            ("Ann", date(2024, 6, 1), 1, 0, 20, 0, 20),
            ("Ann", date(2024, 6, 3), 2, 20, 100, -30, 90),
            ("Ann", date(2024, 6, 5), 1, 90, 0, 0, 90),
        ],
    )


def test_strict_rollup_stops_at_first_malformed_keyed_record(report):
    # The malformed values are synthetic test data.
    valid = ("Ann", make_transaction("Ann", 5))
    rows = make_records(
        valid, (None, "{"), ("Ann", None), valid, ("Ann", "null"), valid, (None, None)
    )
    stops_df = report(
        "bank_strict_stop", bank_records=[*rows, record(9, *valid, partition=1)]
    )
    assert_same_rows(stops_df, [(0, 4, 2, 10, 3), (1, None, 1, 5, 0)])


def test_summary_deltas_classify_each_change_type(report):
    def make_summary(total: int, count: int, hour: int) -> str:
        time_field = f'"latestTransactionDateTime":"2024-06-01T{hour}:00"'
        return f'{{"totalAmount":{total},"transactionCount":{count},{time_field}}}'

    values = [
        make_summary(10, 1, 12),
        make_summary(10, 1, 12),
        make_summary(25, 3, 13),
        make_summary(20, 3, 13),
    ]
    # The truncated summary is synthetic test data.
    values += ["{", make_summary(21, 4, 11), None, make_summary(2, 1, 10)]
    summary_log = make_records(*(("Ann", value) for value in values))
    assert_same_rows(
        report("bank_summary_deltas", bank_summary_log=summary_log).drop(
            "partition_no", "record_key"
        ),
        [
            (0, 1, 10, "first"),
            (1, 0, 0, "repeat"),
            (2, 2, 15, "advance"),
            (3, 0, -5, "count_not_rising"),
            (5, 1, 1, "time_fell"),
            (7, 1, 2, "first"),
        ],
    )


def test_name_history_starts_new_version_when_name_reverts(report):
    rows = make_records(
        *(
            ("K", name, Decimal(1), june_timestamp(1))
            for name in ("A", "A", None, "", "A")
        )
    )
    assert_same_rows(
        report("bank_name_history", bank_archive=rows + rows).drop(
            "record_key", "partition_no"
        ),
        [
            (1, "A", 0, 2, False),
            (2, None, 2, 1, False),
            (3, "", 3, 1, False),
            (4, "A", 4, 1, True),
        ],
    )


def test_consumer_lag_counts_records_from_latest_commit_after_rewind(report):
    records = [
        record(offset, "K", "", time=june_timestamp(day))
        for offset, day in [(3, 1), (7, 4), (20, 2)]
    ]
    records.append(record(5, "K", "", partition=1, time=june_timestamp(9)))
    commits = [
        (n, "reader", "bank_records", 0, offset, june_timestamp(9))
        for n, offset in [(1, 21), (2, 5)]
    ]
    lag_df = report("consumer_lag", bank_records=records, consumer_commits=commits)
    expected = [(0, 5, 21, 2, june_timestamp(2)), (1, None, 6, 1, june_timestamp(9))]
    assert_same_rows(lag_df, [("reader", "bank_records", *row) for row in expected])


def test_weekly_chart_breaks_ties_by_title_and_reports_previous_week_rank(report):
    sales = [
        (2, "B", "1 2"),
        (2, "A", "1 2"),
        (3, "B", "1 2 3"),
        (9, "C", "1"),
        (17, "B", "1"),
    ]
    events = [
        record(n, None, make_sale(*sale), time=june_timestamp(day))
        for n, (day, *sale) in enumerate(sales)
    ]
    assert_same_rows(
        report("ticket_weekly_chart", ticket_events=events),
        [
            (date(2024, 5, 27), 1, "A", 2, None, 2),
            (date(2024, 5, 27), 2, "B", 2, None, 2),
            (date(2024, 6, 3), 1, "B", 3, 2, 5),
            (date(2024, 6, 3), 2, "C", 1, None, 1),
            (date(2024, 6, 17), 1, "B", 1, None, 6),
        ],
    )


def test_audit_flags_each_invariant_violation(report):
    values = [
        make_sale("T", "A"),
        make_sale("t", "A B"),
        ("T", 9, ["A", "B"]),
        make_sale("T", "B A C"),
    ]
    summary_log = make_records(
        *(("T", value) for value in [*values, None, make_sale("T", "Z")])
    )
    assert_same_rows(
        report("ticket_summary_audit", ticket_summary_log=summary_log).drop(
            "partition_no", "record_key"
        ),
        [(1, True, False, False), (2, False, True, False), (3, False, False, True)],
    )


def test_replay_offsets_cover_out_of_order_timestamps(report):
    records = [
        record(n, "K", "", time=june_timestamp(day))
        for n, day in enumerate([1, 3, 2, 3, 4])
    ]
    offsets_df = report("topic_replay_offsets", bank_records=records)
    assert_same_rows(
        offsets_df.selectExpr("day(record_date)", "replay_offset", "records_since"),
        [(1, 0, 5), (2, 1, 4), (3, 1, 3), (4, 4, 1)],
    )
