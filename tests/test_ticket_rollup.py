"""Test each ticket rollup variant on small, manually verified inputs."""

import json

import pytest

from tallyline.plans.tickets import charts, rollup, seats
from tallyline.plans.tickets.producers import publish_sell_events
from tallyline.plans.tickets.records import SUMMARY_COLUMNS, decode_summaries
from tallyline.schemas import (
    BINARY_RECORD_SCHEMA,
    SELL_EVENT_RECORD_SCHEMA,
    TICKET_SUMMARY_RECORD_SCHEMA,
    REGISTRY_TABLE_SCHEMA,
)
from tallyline.sources.files import read_dump, stream_dump
from tallyline.streaming.job import StreamJob
from tests.by_hand import avro_frame, frame_header
from tests.support import (
    SELL_EVENT_SCHEMA,
    Feed,
    assert_same_rows,
    frame,
    make_records,
    record,
    make_registry,
    make_sale,
)

THREE_TITLES = [
    make_sale("Good Movie", "3A 3B"),
    make_sale("Medium Movie", "4F 4G"),
    make_sale("Medium Movie", "5A"),
    make_sale("Good Movie", "6A 6B 6C 6D"),
    make_sale("Awesome Movie", "7A"),
    make_sale("Good Movie", "8A 8B 8D 8E 8F"),
]
INVALID_EVENTS = [
    (None, "null_value"),
    ((None, 1, ["A"]), "missing_field"),
    (("T", None, ["A"]), "missing_field"),
    (("T", 1, None), "missing_field"),
    (("T", 0, []), "count_not_positive"),
    (("T", -1, ["A"]), "count_not_positive"),
    (("T", 3, ["A", "B"]), "count_mismatch"),
]


def make_keyless_records(values):
    return make_records(*((None, value) for value in values))


@pytest.fixture(params=["batch", "typed", "avro"])
def roll_up(request, spark, tmp_path):
    """Return a function that aggregates typed events into summaries using one rollup variant."""

    def run_rollup(rows):
        events_df = frame(spark, rows, SELL_EVENT_RECORD_SCHEMA)
        if request.param == "batch":
            return rollup.rebuild_summaries(events_df, str(tmp_path))
        with StreamJob(spark, str(tmp_path / "job")) as job:
            if request.param == "typed":
                feed = Feed(spark, tmp_path / "in", SELL_EVENT_RECORD_SCHEMA).add(rows)
                outputs = rollup.start_typed_rollup(job, feed.stream())
            else:
                publish_sell_events(events_df, str(tmp_path / "topic"))
                avro_stream = stream_dump(
                    spark, f"{tmp_path}/topic/records", BINARY_RECORD_SCHEMA
                )
                outputs = rollup.start_avro_rollup(
                    job, avro_stream, make_registry(spark)
                )
        summaries_df = outputs.summaries.read()
        if request.param == "avro":
            summaries_df = decode_summaries(
                summaries_df.select("record_value"), make_registry(spark)
            )
        return summaries_df.select(*SUMMARY_COLUMNS)

    return run_rollup


def test_empty_input_produces_no_summaries(roll_up):
    assert roll_up([]).collect() == []


def test_single_event_produces_one_summary(roll_up):
    assert_same_rows(
        roll_up(make_keyless_records(THREE_TITLES[:1])),
        [("Good Movie", 2, ["3A", "3B"])],
    )


def test_seats_are_ordered_by_offset_not_row_order(roll_up):
    assert_same_rows(
        roll_up(make_keyless_records(THREE_TITLES)[::-1]),
        [
            make_sale("Good Movie", "3A 3B 6A 6B 6C 6D 8A 8B 8D 8E 8F"),
            make_sale("Medium Movie", "4F 4G 5A"),
            make_sale("Awesome Movie", "7A"),
        ],
    )


def test_keeps_duplicate_seats_and_groups_by_exact_title(roll_up):
    values = [
        make_sale("T", "B A"),
        make_sale("T", "A A"),
        make_sale("t", "A"),
        make_sale("", "A"),
    ]
    assert_same_rows(
        roll_up(make_keyless_records(values)), [make_sale("T", "B A A A"), *values[2:]]
    )


def test_late_records_are_merged_in_partition_and_offset_order(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in", SELL_EVENT_RECORD_SCHEMA)
    feed.add(
        [
            record(5, None, make_sale("T", "last"), partition=1),
            record(1, None, make_sale("U", "A")),
        ]
    )
    feed.add(
        [
            record(2**40, "till", ("T", 2, [None, ""])),
            record(7, None, make_sale("T", "second")),
        ]
    )
    feed.add([record(6, None, make_sale("T", "first"))])
    with StreamJob(spark, str(tmp_path / "job")) as job:
        outputs = rollup.start_typed_rollup(job, feed.stream())
    assert_same_rows(
        outputs.summaries.changes.read(),
        [
            ("T", 1, ["last"], 0),
            ("U", 1, ["A"], 0),
            ("T", 4, ["second", None, "", "last"], 1),
            ("T", 5, ["first", "second", None, "", "last"], 2),
        ],
    )


def test_invalid_events_are_counted_and_quarantined(spark, tmp_path):
    rows = make_keyless_records([value for value, _ in INVALID_EVENTS]) + [
        record(99, "till", make_sale("T", "A B"))
    ]
    feed = (
        Feed(spark, tmp_path / "in", SELL_EVENT_RECORD_SCHEMA)
        .add(rows[:3])
        .add(rows[3:])
    )
    with StreamJob(spark, str(tmp_path / "job")) as job:
        outputs = rollup.start_typed_rollup(job, feed.stream())
    assert_same_rows(outputs.summaries.read(), [make_sale("T", "A B")])
    assert_same_rows(
        outputs.intake.quarantine.read().select("record_value", "reason"),
        INVALID_EVENTS,
    )
    assert_same_rows(outputs.intake.totals(), [(8, 7, 1, 1, 2, 7)])


def test_strict_typed_rollup_fails_only_on_null_value(spark, tmp_path):
    rows = make_keyless_records([value for value, _ in INVALID_EVENTS])
    feed = (
        Feed(spark, tmp_path / "in", SELL_EVENT_RECORD_SCHEMA)
        .add(rows[1:])
        .add(rows[:1])
    )
    with pytest.raises(Exception, match=r"\(null_value\) in partition 0 at offset 0"):
        with StreamJob(spark, str(tmp_path / "job")) as job:
            rollup.start_typed_rollup(job, feed.stream(), strict=True)


def test_strict_avro_rollup_fails_only_on_undecodable_frame(spark, tmp_path):
    # Synthetic input: an invalid event, then a frame without a body.
    rows = make_keyless_records([avro_frame(1, "T", 5, ["A"]), frame_header(1)])
    feed = Feed(spark, tmp_path / "in", BINARY_RECORD_SCHEMA).add(rows)
    with pytest.raises(Exception, match=r"\(bad_body\) in partition 0 at offset 1"):
        with StreamJob(spark, str(tmp_path / "job")) as job:
            rollup.start_avro_rollup(
                job, feed.stream(), make_registry(spark), strict=True
            )

    with StreamJob(spark, str(tmp_path / "job")) as job:
        outputs = rollup.start_avro_rollup(job, feed.stream(), make_registry(spark))
    assert_same_rows(
        outputs.intake.quarantine.read().select("record_value", "reason"),
        [(rows[0][-1], "count_mismatch"), (rows[1][-1], "bad_body")],
    )


def test_warm_start_loads_initial_state_once_without_validation(spark, tmp_path):
    initial_summaries = make_records(
        ("T", ("T", 1, ["old"])),
        ("T", ("misnamed", 9, ["A"])),
        ("blank", (None, None, None)),
        ("gone", make_sale("gone", "A")),
        ("gone", None),
    )
    feed = Feed(spark, tmp_path / "in", SELL_EVENT_RECORD_SCHEMA)

    def run_rollup(changelog):
        with StreamJob(spark, str(tmp_path / "job")) as job:
            outputs = rollup.start_warm_rollup(
                job,
                frame(spark, changelog, TICKET_SUMMARY_RECORD_SCHEMA),
                feed.stream(),
            )
        return outputs.summaries.read()

    assert_same_rows(run_rollup(initial_summaries), [("T", 9, ["A"]), ("blank", 0, [])])
    feed.add(make_keyless_records([make_sale("T", "B"), make_sale("gone", "C")]))
    assert_same_rows(
        run_rollup(initial_summaries[:1]),
        [("T", 10, ["A", "B"]), ("blank", 0, []), ("gone", 1, ["C"])],
    )


def test_late_schema_registration_recovers_pending_frames_exactly_once(spark, tmp_path):
    def make_avro_record(offset: int, schema_id: int, count: int = 1) -> tuple:
        return record(offset, None, avro_frame(schema_id, "T", count, [str(offset)]))

    def register_schema(schema_id: int) -> None:
        schema_feed.add([(schema_id, "sales", 1, json.dumps(SELL_EVENT_SCHEMA))])

    feed = Feed(spark, tmp_path / "in", BINARY_RECORD_SCHEMA)
    schema_feed = Feed(spark, tmp_path / "schemas", REGISTRY_TABLE_SCHEMA)
    register_schema(1)
    registry_df = read_dump(spark, str(schema_feed.folder), REGISTRY_TABLE_SCHEMA)
    with StreamJob(spark, str(tmp_path / "job"), "50 milliseconds") as job:
        feed.add(
            [
                make_avro_record(0, 7),
                make_avro_record(1, 1),
                make_avro_record(2, 7, count=5),
                make_avro_record(3, 8),
            ]
        )
        outputs = rollup.start_decoded_rollup(job, feed.stream(), registry_df)
        job.catch_up()
        register_schema(7)
        feed.add([make_avro_record(4, 7)])
        job.catch_up()
        job.stop_requested.set()
    assert_same_rows(outputs.summaries.read(), [("T", 3, ["0", "1", "4"], 1)])

    # Simulate a crash before the last commit, with schema 8 registered before the restart.
    for commit in tmp_path.glob("job/checkpoints/intake/commits/*1*"):
        commit.unlink()
    register_schema(8)
    with StreamJob(spark, str(tmp_path / "job")) as job:
        outputs = rollup.start_decoded_rollup(
            job, feed.add([make_avro_record(5, 1)]).stream(), registry_df
        )
    assert_same_rows(outputs.summaries.read(), [("T", 5, ["0", "1", "3", "4", "5"], 2)])
    assert outputs.intake.totals().first().input_events == 6
    assert (
        outputs.intake.quarantine.read().filter("reason = 'count_mismatch'").count()
        == 1
    )


@pytest.mark.parametrize(
    "start, column, expected",
    [
        (seats.start_seat_ledger, "seat", ["0", "1", "2", "3", "4"]),
        (seats.start_seat_estimates, "tickets_sold_total", [5]),
        (charts.start_trending_board, "tickets", [5] * 4),
    ],
)
def test_other_avro_streams_defer_frames_until_schema_is_registered(
    spark, tmp_path, start, column, expected
):
    def make_avro_record(offset: int, schema_id: int) -> tuple:
        return record(offset, None, avro_frame(schema_id, "T", 1, [str(offset)]))

    feed = Feed(spark, tmp_path / "in", BINARY_RECORD_SCHEMA)
    schemas = {1: json.dumps(SELL_EVENT_SCHEMA)}
    with StreamJob(spark, str(tmp_path / "job"), "50 milliseconds") as job:
        start(job, feed.stream(), schemas=schemas)
        feed.add(
            [make_avro_record(0, 7), make_avro_record(1, 1), make_avro_record(2, 8)]
        )
        job.catch_up()
        schemas[7] = schemas[1]
        feed.add([make_avro_record(3, 7)])
        job.catch_up()
        job.stop_requested.set()

    # Simulate a crash before the last commit, with schema 8 registered before the restart.
    for commit in tmp_path.glob("job/checkpoints/decoded/commits/*1*"):
        commit.unlink()
    schemas[8] = schemas[1]
    with StreamJob(spark, str(tmp_path / "job")) as job:
        output = start(
            job,
            feed.add([make_avro_record(4, 1), make_avro_record(5, 9)]).stream(),
            schemas=schemas,
        )
    assert_same_rows(output.read().select(column), zip(expected))


def test_avro_stream_cannot_resume_from_typed_stream_checkpoint(spark, tmp_path):
    typed_feed = Feed(spark, tmp_path / "typed", SELL_EVENT_RECORD_SCHEMA).add(
        make_keyless_records([make_sale("T", "A")])
    )
    with StreamJob(spark, str(tmp_path / "job")) as job:
        seats.start_seat_ledger(job, typed_feed.stream())
    avro_stream = Feed(spark, tmp_path / "frames", BINARY_RECORD_SCHEMA).stream()
    with pytest.raises(ValueError, match="would count again"):
        seats.start_seat_ledger(
            StreamJob(spark, job.home), avro_stream, make_registry(spark)
        )
