"""Tests for each bank rollup variant on small, manually verified inputs."""

import shutil
from datetime import datetime
from decimal import Decimal

import pytest

from tallyline.operators.rollup import SUMMARY_COLUMNS
from tallyline.plans.bank import rollup
from tallyline.plans.bank.history import build_changelog
from tallyline.plans.bank.records import decode_summaries
from tallyline.schemas import TEXT_RECORD_SCHEMA
from tallyline.session import temporary_defaults
from tallyline.sinks.versioned_table import read_current_version
from tallyline.streaming.job import StreamJob
from tests.support import (
    Feed,
    assert_same_rows,
    frame,
    make_records,
    record,
    make_transaction,
)


def timestamp_at(hour: int) -> datetime:
    return datetime(2024, 6, 1, hour)


TWO_CLIENTS = make_records(
    ("John", make_transaction("John", "50.0", "2024-06-01T10:00:00")),
    ("John", make_transaction("John", "25.0", "2024-06-01T11:00:00")),
    ("Jane", make_transaction("Jane", "30.0", "2024-06-01T12:00:00")),
)
# The malformed values are synthetic test data.
MIXED_RECORDS = make_records(
    ("Ann", make_transaction("Ann", 1)),
    (None, make_transaction("Ann", 2)),
    (None, "not json"),
    ("Ann", None),
    ("Ann", " null "),
    ("Ann", '{"clientName":"Ann"}'),
)


def run_stream(spark, base_dir, start, batches, **options):
    feed = Feed(spark, base_dir / "in", TEXT_RECORD_SCHEMA)
    for rows in batches:
        feed.add(rows)
    with StreamJob(spark, str(base_dir / "job")) as job:
        return start(job, feed.stream(), **options)


@pytest.fixture(params=["batch", "text", "typed", "state"])
def roll_up(request, spark, tmp_path):
    """Return a function that aggregates records into summaries using one rollup variant."""

    def run_rollup(rows):
        if request.param == "batch":
            return rollup.rebuild_summaries(
                frame(spark, rows, TEXT_RECORD_SCHEMA), str(tmp_path)
            )
        start = (
            rollup.start_typed_rollup
            if request.param == "typed"
            else rollup.start_text_rollup
        )
        published_df = run_stream(
            spark, tmp_path, start, [rows] if rows else []
        ).summaries.read()
        if request.param == "state":
            return rollup.read_saved_state(spark, str(tmp_path / "job"))
        if request.param == "text":
            return decode_summaries(published_df).select(*SUMMARY_COLUMNS)
        return published_df

    return run_rollup


def test_empty_input_produces_no_summaries(roll_up):
    summaries = roll_up([])
    assert summaries.columns == list(SUMMARY_COLUMNS)
    assert summaries.collect() == []


def test_one_client(roll_up):
    assert_same_rows(
        roll_up(TWO_CLIENTS[:1]), [("John", "John", 50, 1, timestamp_at(10))]
    )


def test_two_clients(roll_up):
    assert_same_rows(
        roll_up(TWO_CLIENTS),
        [
            ("John", "John", 75, 2, timestamp_at(11)),
            ("Jane", "Jane", 30, 1, timestamp_at(12)),
        ],
    )


def test_ordering_name_and_amount_edge_cases(roll_up):
    smallest_amount = "0.00000000000000000001"
    rows = make_records(
        ("late", make_transaction("first", 10, "2024-06-01T12:00")),
        ("late", make_transaction("second", 5, "2024-06-01T09:00")),
        ("", make_transaction("named", 50)),
        ("", make_transaction(None, -50)),
        ("wide", make_transaction("w", "999999999999999998")),
        (
            "wide",
            make_transaction("w", smallest_amount, "2024-06-01T10:00:00.123456789"),
        ),
        *[("tenths", make_transaction("t", 0.1))] * 10,
    ) + [
        record(1, "Late", make_transaction("higher partition", 1), partition=2),
        record(2**40, "Late", make_transaction("higher offset", 1), partition=1),
    ]
    max_precision_total = Decimal("999999999999999998" + smallest_amount[1:])
    assert_same_rows(
        roll_up(rows[::-1]),
        [
            ("late", "second", 15, 2, timestamp_at(12)),
            ("", None, 0, 2, timestamp_at(10)),
            (
                "wide",
                "w",
                max_precision_total,
                2,
                timestamp_at(10).replace(microsecond=123456),
            ),
            ("tenths", "t", 1, 10, timestamp_at(10)),
            ("Late", "higher partition", 2, 2, timestamp_at(10)),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_overflow_fails_job(spark, roll_up, ansi):
    with temporary_defaults(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="OVERFLOW|OUT_OF_RANGE|too large"):
            roll_up(make_records(*[("Ann", make_transaction("Ann", "9e17"))] * 2))


def test_each_update_publishes_full_summary_as_json(spark, tmp_path):
    outputs = run_stream(spark, tmp_path, rollup.start_text_rollup, zip(TWO_CLIENTS))
    json_template = (
        '{{"clientName":"{}","totalAmount":{},"transactionCount":{},'
        '"latestTransactionDateTime":"2024-06-01T{}:00:00"}}'
    )
    assert_same_rows(
        outputs.summaries.changes.read(),
        [
            ("John", json_template.format("John", "50.0", 1, 10), 0),
            ("John", json_template.format("John", "75.0", 2, 11), 1),
            ("Jane", json_template.format("Jane", "30.0", 1, 12), 2),
        ],
    )
    assert_same_rows(
        decode_summaries(outputs.summaries.changes.read()).select(*SUMMARY_COLUMNS),
        build_changelog(frame(spark, TWO_CLIENTS, TEXT_RECORD_SCHEMA)).select(
            *SUMMARY_COLUMNS
        ),
    )


@pytest.mark.parametrize(
    "start, counts, quarantined",
    [
        (
            rollup.start_text_rollup,
            (6, 2, 1, 2, 1),
            [(4, "not_object"), (5, "bad_amount")],
        ),
        (rollup.start_typed_rollup, (6, 2, 2, 1, 1), [(5, "bad_amount")]),
    ],
)
def test_invalid_records_are_counted_or_quarantined(
    spark, tmp_path, start, counts, quarantined
):
    outputs = run_stream(
        spark,
        tmp_path,
        start,
        [MIXED_RECORDS[:1], MIXED_RECORDS[1:4], MIXED_RECORDS[4:]],
    )
    assert_same_rows(outputs.intake.totals(), [counts])
    quarantine_df = outputs.intake.quarantine.read().select(
        "record_offset", "reason", "record_value"
    )
    assert_same_rows(
        quarantine_df,
        [(offset, reason, MIXED_RECORDS[offset][-1]) for offset, reason in quarantined],
    )


@pytest.mark.parametrize(
    "start, offset", [(rollup.start_text_rollup, 4), (rollup.start_typed_rollup, 5)]
)
def test_strict_rollup_fails_on_malformed_record(spark, tmp_path, start, offset):
    with pytest.raises(Exception, match=f"in partition 0 at offset {offset}"):
        run_stream(
            spark, tmp_path, start, [MIXED_RECORDS[:4], MIXED_RECORDS], strict=True
        )
    assert spark.streams.active == []
    state = rollup.read_saved_state(spark, str(tmp_path / "job"))
    assert_same_rows(state, [("Ann", "Ann", 1, 1, timestamp_at(10))])
    assert spark.read.parquet(f"{tmp_path}/job/quarantine").count() == 0
    counts = spark.read.parquet(f"{tmp_path}/job/input_counts")
    assert_same_rows(counts.select("batch_id", "accepted_records"), [(0, 1)])


def test_rollup_resumes_after_state_is_read(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA)
    job_dir = str(tmp_path / "job")
    for row, expected_total in zip(TWO_CLIENTS, (50, 75)):
        with StreamJob(spark, job_dir) as job:
            rollup.start_typed_rollup(job, feed.add([row]).stream())
        assert (
            rollup.read_saved_state(spark, job_dir).first().total_amount
            == expected_total
        )


@pytest.mark.parametrize("lost", ["intake", "summaries"])
def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, lost):
    feed = Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA)
    job_dir = tmp_path / "job"
    with StreamJob(spark, str(job_dir)) as job:
        rollup.start_typed_rollup(
            job, feed.add(TWO_CLIENTS[:1]).add(TWO_CLIENTS[1:2]).stream()
        )
    shutil.rmtree(job_dir / "checkpoints" / lost)
    with pytest.raises(Exception, match="a new home"), StreamJob(
        spark, str(job_dir)
    ) as job:
        rollup.start_typed_rollup(job, feed.add(TWO_CLIENTS[2:]).stream())


def test_read_saved_state_raises_when_state_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        rollup.read_saved_state(spark, str(tmp_path))


def test_read_saved_state_rejects_incompatible_schema(spark, tmp_path):
    def start_key_counts(job, records):
        job.upsert(
            rollup.SUMMARIES_OUTPUT,
            records.groupBy("record_key").count(),
            ["record_key"],
        )

    run_stream(spark, tmp_path, start_key_counts, [TWO_CLIENTS])
    with pytest.raises(ValueError, match="laid out as"):
        rollup.read_saved_state(spark, str(tmp_path / "job"))


def test_rebuild_overwrites_summaries_and_quarantine(spark, tmp_path):
    rollup.rebuild_summaries(
        frame(spark, MIXED_RECORDS, TEXT_RECORD_SCHEMA), str(tmp_path)
    )
    assert read_current_version(spark, f"{tmp_path}/quarantine").count() == 5
    rollup.rebuild_summaries(
        frame(spark, TWO_CLIENTS, TEXT_RECORD_SCHEMA), str(tmp_path)
    )
    keys = read_current_version(spark, f"{tmp_path}/summaries").select("record_key")
    assert_same_rows(keys, [("John",), ("Jane",)])
    assert read_current_version(spark, f"{tmp_path}/quarantine").count() == 0
