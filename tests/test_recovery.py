"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and crashes."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.rollup import SUMMARY_COLUMNS
from tallyline.plans.bank import balances, book, handover, history, streams, windows
from tallyline.plans.bank import rollup as bank
from tallyline.plans.bank import summary_log as bank_log
from tallyline.plans.bank.records import decode_summaries
from tallyline.plans.catalog import load_reference_sql
from tallyline.plans.tickets import charts, seats
from tallyline.plans.tickets import rollup as tickets
from tallyline.plans.tickets import summary_log as ticket_log
from tallyline.schemas import POSITION_COLUMNS, TABLE_SCHEMAS
from tallyline.session import temporary_defaults
from tallyline.sinks.batch_log import BatchLog
from tallyline.sinks.keyed_table import BUCKET_BYTES_SETTING
from tallyline.sources.files import read_dump, read_table, stream_table, table_path
from tallyline.storage import Location
from tallyline.streaming.job import StreamJob
from tests import by_hand
from tests.support import Feed, assert_same_rows, run_sql


class Crash(Exception):
    """Raised by tests to simulate a process crash."""


@pytest.fixture
def rough_ride(spark, sample_dir, tmp_path, monkeypatch):
    """Return a function that runs a job over a sample table with fault injection.

    The job processes four micro-batches, with one clean stop and two crashes. The first crash
    leaves a batch written but not committed to its log. The second leaves a batch committed to
    its log but not to the checkpoint, so Spark replays it.
    """
    original_rename = Location.rename_to
    original_append = BatchLog.append

    def crash_before_commit(self, target):
        raise Crash

    def crash_after_commit(self, rows, batch_id, partition_by=()):
        original_append(self, rows, batch_id, partition_by)
        if batch_id == 2 and self.path.endswith("changes"):
            raise Crash

    def run_with_failures(table_name, start, order=()):
        table = pq.read_table(table_path(sample_dir, table_name))
        table = table.sort_by(
            [(column, "ascending") for column in order or ["record_offset"]]
        )
        if not order:
            table = table.take(random.Random(3).sample(range(len(table)), len(table)))
        batch_size = len(table) // 4 + 1
        first_batch, *remaining_batches = (
            table.slice(i, batch_size) for i in range(0, len(table), batch_size)
        )
        feed = Feed(spark, tmp_path / "in", TABLE_SCHEMAS[table_name]).add(first_batch)

        def run_job():
            job = StreamJob(spark, str(tmp_path / "job"), snapshot_every=2)
            with temporary_defaults(spark, {BUCKET_BYTES_SETTING: "25000"}), job:
                return start(job, feed.stream())

        run_job()
        for batch in remaining_batches:
            feed.add(batch)
        if any(Path(tmp_path).glob("job/*/changes")):
            for rename_fn, append_fn in [
                (crash_before_commit, original_append),
                (original_rename, crash_after_commit),
            ]:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="Crash"
                ):
                    patch.setattr(Location, "rename_to", rename_fn)
                    patch.setattr(BatchLog, "append", append_fn)
                    run_job()
        else:
            # Spark's built-in file sink: delete the last commit to simulate a crash just before it.
            for commit_file in tmp_path.glob("job/checkpoints/*/commits/*0*"):
                commit_file.unlink()
        return run_job()

    return run_with_failures


@pytest.fixture
def expected(sample_dir):
    return lambda query_name: run_sql(
        sample_dir, load_reference_sql(query_name)
    ).fetchall()


@pytest.mark.parametrize(
    "table, start, result",
    [
        ("bank_records", streams.start_landing, "landed_transactions"),
        ("bank_records", streams.start_deduplicated_rollup, "totals_without_resends"),
        ("bank_records", windows.start_hourly_totals, "hourly_totals"),
        ("bank_records", windows.start_velocity_alerts, "velocity_alerts"),
        ("bank_records", windows.start_sessions, "client_sessions"),
        ("bank_summary_log", bank_log.start_monitor, "published_client_summaries"),
        ("ticket_events", seats.start_seat_ledger, "seat_ledger"),
        ("ticket_events", charts.start_trending_board, "trending_board"),
        ("ticket_summary_log", ticket_log.start_monitor, "movie_summaries_as_json"),
        (
            "ticket_summary_log",
            ticket_log.start_current_table,
            "current_movie_summaries",
        ),
    ],
)
def test_single_output_jobs_recover(rough_ride, expected, table, start, result):
    assert_same_rows(rough_ride(table, start).read(), expected(result))


def test_bank_rollup_recovers(spark, rough_ride, expected, tmp_path):
    outputs = rough_ride("bank_records", bank.start_text_rollup)
    published = [row[:2] for row in expected("client_summaries_as_json")]
    assert_same_rows(outputs.summaries.read(), published)
    assert_same_rows(
        bank.read_saved_state(spark, f"{tmp_path}/job"), expected("client_summaries")
    )
    malformed = [
        row for row in expected("rejected_records") if not row[-1].startswith("null")
    ]
    assert_same_rows(
        outputs.intake.quarantine.read().drop("record_time", "batch_id"), malformed
    )
    counts = outputs.intake.totals().first()
    assert counts.accepted_records == len(expected("accepted_transactions"))


def test_task_retries_do_not_double_count(spark, sample_dir, expected, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    records_df = stream_table(spark, sample_dir, "bank_records")
    with StreamJob(spark, str(tmp_path)) as job:
        flaky_df = records_df.mapInArrow(fail_on_first_attempt, records_df.schema)
        outputs = bank.start_typed_rollup(job, flaky_df)
    assert_same_rows(outputs.summaries.read(), expected("client_summaries"))
    counts = outputs.intake.totals().first()
    assert counts.input_records == len(expected("judged_records"))
    assert counts.malformed_records == outputs.intake.quarantine.read().count()


def test_updates_are_delivered_exactly_once_despite_crashes(
    spark, rough_ride, tmp_path
):
    topic_dir = f"{tmp_path}/topic"
    outputs = rough_ride(
        "bank_records", partial(bank.start_text_rollup, topic=topic_dir)
    )
    delivered_df = read_dump(spark, topic_dir, TABLE_SCHEMAS["bank_summary_log"])
    columns = ("record_key", "record_value")
    assert_same_rows(
        delivered_df.select(*columns), outputs.summaries.changes.read().select(*columns)
    )
    compacted_df = bank_log.compact_log(delivered_df, f"{tmp_path}/compaction")
    assert_same_rows(compacted_df.select(*columns), outputs.summaries.read())


def test_backfilled_bank_rollup_recovers(spark, sample_dir, rough_ride, expected):
    archive_df = read_table(spark, sample_dir, "bank_archive")
    outputs = rough_ride(
        "bank_records",
        lambda job, stream_df: handover.start_backfilled_rollup(
            job, archive_df, stream_df
        ),
    )
    assert_same_rows(outputs.summaries.read(), expected("backfilled_summaries"))


def test_bank_rollup_bootstrapped_from_dump_recovers(
    spark, sample_dir, rough_ride, expected
):
    first_offset = F.min("record_offset").over(Window.partitionBy("partition_no"))
    records_df = read_table(spark, sample_dir, "bank_records")
    dump_df = records_df.withColumn(
        "depth", F.col("record_offset") - first_offset
    ).filter(F.col("depth") < 150 * F.col("partition_no"))
    outputs = rough_ride(
        "bank_records",
        lambda job, stream_df: handover.start_rebuilt_rollup(job, dump_df, stream_df),
    )
    assert_same_rows(outputs.summaries.read(), expected("client_summaries"))
    assert (
        0
        < outputs.intake.totals().first().input_records
        == records_df.count() - dump_df.count()
    )


def test_bank_rollup_from_committed_offsets_recovers(
    spark, sample_dir, rough_ride, expected
):
    commits_df = read_table(spark, sample_dir, "consumer_commits")
    result_df = rough_ride(
        "bank_records",
        lambda job, stream_df: handover.start_rollup_from_commits(
            job, stream_df, commits_df
        ),
    ).read()
    summaries_df = result_df.filter("record_key IS NOT NULL").select(*SUMMARY_COLUMNS)
    assert_same_rows(summaries_df, expected("summaries_after_commits"))


def test_bank_rollup_recovers_after_cutover(spark, sample_dir, rough_ride, expected):
    legacy_dfs = [
        read_table(spark, sample_dir, name)
        for name in ("bank_summary_log", "consumer_commits")
    ]
    outputs = rough_ride(
        "bank_records",
        lambda job, stream_df: handover.start_switched_rollup(
            job, *legacy_dfs, stream_df
        ),
    )
    summaries_df = decode_summaries(outputs.summaries.read()).select(*SUMMARY_COLUMNS)
    assert_same_rows(summaries_df, expected("continued_client_summaries"))


def test_per_transaction_changelog_recovers(rough_ride, expected, either_path):
    updates = rough_ride(
        "bank_records", history.start_changelog, order=POSITION_COLUMNS
    )
    assert_same_rows(
        updates.read().drop("record_time", "batch_id"), expected("client_updates")
    )


def test_balances_recover(sample_dir, rough_ride):
    table = rough_ride("bank_records", balances.start_balances, order=["record_offset"])
    assert_same_rows(
        table.read(),
        by_hand.balances(by_hand.read_table_rows(sample_dir, "bank_records")),
    )


def test_book_totals_recover(spark, rough_ride, expected, tmp_path):
    totals = rough_ride("bank_summary_log", book.start_book_totals)
    assert_same_rows(book.get_current_totals(totals), expected("book_totals"))
    malformed = [
        row[:2]
        for row in expected("published_client_summaries")
        if row[3] == "malformed"
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/malformed_summaries")
    assert_same_rows(quarantined_df.select(*POSITION_COLUMNS).distinct(), malformed)


def test_typed_ticket_rollup_recovers(rough_ride, expected):
    outputs = rough_ride("ticket_events", tickets.start_typed_rollup)
    assert_same_rows(outputs.summaries.read(), expected("movie_summaries"))
    assert_same_rows(outputs.intake.totals(), expected("sell_event_counts"))
    assert outputs.intake.quarantine.read().count() == len(expected("rejected_events"))


def test_avro_ticket_rollup_recovers(spark, sample_dir, rough_ride):
    schemas_df = read_table(spark, sample_dir, "writer_schemas")
    outputs = rough_ride(
        "ticket_frames",
        lambda job, frames_df: tickets.start_avro_rollup(job, frames_df, schemas_df),
    )
    assert_same_rows(outputs.summaries.read(), by_hand.build_summary_frames(sample_dir))


def test_warm_started_ticket_rollup_recovers(spark, sample_dir, rough_ride, expected):
    summary_log_df = read_table(spark, sample_dir, "ticket_summary_log")
    outputs = rough_ride(
        "ticket_events",
        lambda job, events_df: tickets.start_warm_rollup(
            job, summary_log_df, events_df
        ),
    )
    assert_same_rows(outputs.summaries.read(), expected("continued_movie_summaries"))


def test_seat_estimates_recover(sample_dir, rough_ride):
    rows = rough_ride("ticket_events", seats.start_seat_estimates).read().collect()
    seats_by_title = {
        title: sum(seat_lists, [])
        for title, seat_lists in by_hand.read_typed_sales(sample_dir).items()
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(t, len(labels)) for t, labels in seats_by_title.items()],
    )
    for title, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(seats_by_title[title]) - {None}), rel=0.05, abs=2
        )
