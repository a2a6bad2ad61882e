"""Tests for running jobs as services: live feeds, progress metrics, the CLI and shutdown."""

import json
import signal
import subprocess
import sys
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

import tallyline
from tallyline import cli
from tallyline.plans.bank.producers import start_load
from tallyline.plans.bank.records import accepted_transactions
from tallyline.plans.catalog import discover_queries, load_reference_sql
from tallyline.plans.operations import live
from tallyline.schemas import (
    BINARY_RECORD_SCHEMA,
    SELL_EVENT_RECORD_SCHEMA,
    TEXT_RECORD_SCHEMA,
)
from tallyline.sinks.versioned_table import read_current_version
from tallyline.sources.files import table_path
from tallyline.streaming.job import StreamJob
from tallyline.viewing import current_rows
from tests import by_hand
from tests.support import (
    Feed,
    assert_same_rows,
    make_records,
    record,
    make_registry,
    run_sql,
    make_sale,
    make_transaction,
)

PAYMENTS = make_records(
    *[(name, make_transaction(name, 1)) for name in ("Ann", "Bob", "Ann")]
)


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_feeds_receive_updates_while_rollups_run(spark, tmp_path):
    text_feed = Feed(spark, tmp_path / "records", TEXT_RECORD_SCHEMA)
    avro_feed = Feed(spark, tmp_path / "frames", BINARY_RECORD_SCHEMA)
    sales = make_records(
        *[(None, by_hand.avro_frame(1, "T", 1, [seat])) for seat in "ABC"]
    )
    with StreamJob(spark, str(tmp_path / "job"), interval="100 milliseconds") as job:
        update_feeds = live.start_update_feeds(
            job, text_feed.stream(), avro_feed.stream(), make_registry(spark)
        )
        for sent_count, (payment, sale) in enumerate(zip(PAYMENTS, sales), start=1):
            text_feed.add([payment])
            avro_feed.add([sale])
            wait_until(
                lambda: all(
                    feed.read().count() == sent_count for feed in update_feeds.values()
                )
            )
        job.stop_requested.set()

    assert spark.streams.active == []
    assert_same_rows(
        update_feeds["bank"].read().select("batch_id", "record_key"),
        enumerate(["Ann", "Bob", "Ann"]),
    )
    assert_same_rows(
        update_feeds["tickets"].read().select("record_value"),
        [(by_hand.avro_frame(2, "T", n, list("ABC"[:n])),) for n in (1, 2, 3)],
    )


def test_sample_update_feed_contains_every_summary(spark, sample_dir):
    client_summaries = run_sql(
        sample_dir, load_reference_sql("client_summaries_as_json")
    ).fetchall()
    expected = [
        ("bank", 0, key, payload.encode()) for key, payload, *_ in client_summaries
    ]
    expected += [
        ("tickets", 0, key, payload)
        for key, _, payload in by_hand.build_summary_frames(sample_dir)
    ]
    assert_same_rows(live.rollup_live_update_feed(spark, sample_dir), expected)


def test_metrics_cover_every_commit_across_restarts(spark, tmp_path):
    feeds = {
        "bank": Feed(spark, tmp_path / "records", TEXT_RECORD_SCHEMA),
        "tickets": Feed(spark, tmp_path / "events", SELL_EVENT_RECORD_SCHEMA),
    }
    feeds["tickets"].add(make_records((None, make_sale("T", "A")), (None, None)))
    input_dirs = [str(feed.folder) for feed in feeds.values()]
    for batches in ([PAYMENTS[:2], PAYMENTS[2:]], [[record(3, *PAYMENTS[1][3:])]]):
        for rows in batches:
            feeds["bank"].add(rows)
        with StreamJob(spark, str(tmp_path / "job")) as job:
            streams = [feed.stream() for feed in feeds.values()]
            progress = live.start_measured_rollups(job, *streams, *input_dirs)

    metrics_df = live.compute_commit_metrics(progress.read())
    count_columns = (
        "input_records",
        "backlog_records",
        "state_rows",
        "state_rows_updated",
    )
    expected_bank = [
        ("bank", 0, 2, 1, 2, 2),
        ("bank", 1, 1, 0, 2, 1),
        ("bank", 2, 1, 0, 2, 1),
    ]
    # The title has two state rows: its single block and its block list.
    expected = [*expected_bank, ("tickets", 0, 2, 0, 2, 2)]
    assert_same_rows(
        metrics_df.select("rollup_name", "batch_id", *count_columns), expected
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    for row in metrics_df.collect():
        assert now - timedelta(minutes=10) < row.commit_time <= now
        assert min(row.records_per_second, row.delay_seconds, row.state_bytes) > 0


def test_load_generator_produces_valid_transactions(spark, tmp_path):
    with StreamJob(spark, str(tmp_path), interval="200 milliseconds") as job:
        output = start_load(job, per_second=50)
        wait_until(lambda: output.read().count() > 0)
        job.stop_requested.set()
    assert accepted_transactions(output.read()).count() == output.read().count()


def test_every_command_has_help_and_every_query_is_listed(capsys):
    for args in [["--help"], *([name, "--help"] for name in cli.COMMANDS)]:
        with pytest.raises(SystemExit, match="0"):
            cli.main(args)
    capsys.readouterr()
    cli.main(["list"])
    listed_queries = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_queries == list(discover_queries())


def test_docs_mention_every_command_and_query():
    root = Path(__file__).parents[1]
    for doc_path, names in [
        ("README.md", cli.COMMANDS),
        ("docs/queries.md", discover_queries()),
    ]:
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_batch_commands_write_output_tables(spark, sample_dir, tmp_path):
    events_path = table_path(sample_dir, "ticket_events")
    cli.main(["ticket-rebuild", "--events", events_path, "--output", f"{tmp_path}/job"])
    query_args = ["--name", "ticket_rollup_batch", "--data-dir", sample_dir]
    cli.main(["query", *query_args, "--output", f"{tmp_path}/query"])
    expected = run_sql(sample_dir, load_reference_sql("movie_summaries")).fetchall()
    assert_same_rows(read_current_version(spark, f"{tmp_path}/job/summaries"), expected)
    assert_same_rows(read_current_version(spark, f"{tmp_path}/query"), expected)


def test_sample_sales_flow_from_producer_to_monitor(spark, tmp_path):
    sales_dir = f"{tmp_path}/sales"
    summaries_dir = f"{tmp_path}/summaries"
    cli.main(["ticket-sample", "--output", sales_dir])
    rollup_args = [
        "ticket-avro-rollup",
        "--frames",
        f"{sales_dir}/records",
        "--topic",
        summaries_dir,
    ]
    cli.main([*rollup_args, "--output", f"{tmp_path}/rollup", "--once"])
    monitor_args = ["ticket-avro-monitor", "--frames", summaries_dir]
    cli.main([*monitor_args, "--output", f"{tmp_path}/monitor", "--once"])

    published_df = current_rows(
        spark, f"{tmp_path}/monitor/published", "partition_no,record_offset"
    )
    assert_same_rows(
        [
            tuple(json.loads(row.summary_json).values())
            for row in published_df.collect()
        ],
        [
            make_sale("Forrest Gump", "A1 A2 C11 C12 D1 D2"),
            make_sale("Star Wars", "A1 A2 B1 B2 C1 C2 C3 C4 F1 F2 F3 F4"),
            make_sale("Inception", "I1 I2"),
        ],
    )


def test_typed_ticket_jobs_accept_avro_frames(spark, tmp_path):
    # The truncated frames are synthetic test data.
    summary = by_hand.avro_frame(2, "T", 1, ["A"])
    event = by_hand.avro_frame(1, "T", 1, ["B"])
    summaries = make_records(
        ("T", summary), ("T", summary[:-1]), ("gone", summary), ("gone", None)
    )
    summary_feed = Feed(spark, tmp_path / "log", BINARY_RECORD_SCHEMA).add(summaries)
    sales_feed = Feed(spark, tmp_path / "in", BINARY_RECORD_SCHEMA)
    sales_feed.add(make_records(("T", event), ("T", event[:7])))
    input_args = [
        "--summary-log",
        str(summary_feed.folder),
        "--events",
        str(sales_feed.folder),
        "--avro",
    ]
    cli.main(
        ["ticket-warm-start", *input_args, "--output", f"{tmp_path}/job", "--once"]
    )
    updated_df = current_rows(spark, f"{tmp_path}/job/summaries", "movie_title")
    assert_same_rows(updated_df, [make_sale("T", "A B")])


def test_service_runs_until_sigterm_and_resumes_from_checkpoint(
    spark, tmp_path, capsys
):
    feed = Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA).add(PAYMENTS[:2])
    command = [
        "bank-typed-rollup",
        "--records",
        str(feed.folder),
        "--output",
        f"{tmp_path}/job",
    ]
    conf_args = [
        "--conf",
        "spark.ui.enabled=false",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    ]
    service = subprocess.Popen(
        [
            sys.executable,
            "-m",
            "tallyline",
            "--master",
            "local[2]",
            *conf_args,
            *command,
        ],
        cwd=Path(tallyline.__file__).parents[1],
    )
    try:
        wait_until((tmp_path / "job/checkpoints/summaries/commits/0").exists)
        assert service.poll() is None
        service.send_signal(signal.SIGTERM)
        assert service.wait(60) == 0
    finally:
        service.kill()

    feed.add(PAYMENTS[2:])
    cli.main([*command, "--once"])
    totals_df = current_rows(spark, f"{tmp_path}/job/summaries").select(
        "record_key", "total_amount"
    )
    assert_same_rows(totals_df, [("Ann", 2), ("Bob", 1)])

    changelog_dir = f"{tmp_path}/job/summaries/changes"
    cli.main(
        ["tail", "--folder", changelog_dir, "--output", f"{tmp_path}/tail", "--once"]
    )
    assert capsys.readouterr().out.count('"Ann"') == 4


def test_tail_prints_every_row(spark, tmp_path, capsys):
    feed = Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA).add(
        make_records(*[("Ann", None)] * 250)
    )
    cli.main(
        ["tail", "--folder", str(feed.folder), "--output", f"{tmp_path}/tail", "--once"]
    )
    printed_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [row["record_offset"] for row in printed_rows] == list(range(250))
