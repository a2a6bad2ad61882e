"""Tests for encoding and decoding Avro frames."""

import json
import random

from pyspark.sql import functions as F

from tallyline.functions.avro_frames import encode_long
from tallyline.plans.tickets.feeds import decode_frames, ticket_frames_decode
from tallyline.plans.tickets.producers import ticket_publish_sell_events
from tallyline.plans.tickets.records import decode_sell_events, encode_summary_frame
from tallyline.plans.tickets.rollup import ticket_rollup_avro_stream
from tallyline.plans.tickets.summary_log import start_frame_monitor
from tallyline.schemas import BINARY_RECORD_SCHEMA
from tallyline.streaming.job import StreamJob
from tests import by_hand
from tests.by_hand import avro_frame, avro_long, avro_string, avro_strings, frame_header
from tests.support import (
    SELL_EVENT_SCHEMA,
    Feed,
    assert_same_rows,
    make_avro_schema,
    frame,
    make_records,
    make_registry,
)

# All frames in this file are synthetic, and many are deliberately corrupted.
EVENT = ("Good Movie", 2, ["3A", "3B"])
BODY = avro_frame(1, *EVENT)[5:]
NULL_EVENT = (None, None, None)


def decode(spark, values, schemas=None):
    frames = frame(
        spark, make_records(*((None, value) for value in values)), BINARY_RECORD_SCHEMA
    )
    decoded_df = decode_sell_events(frames, make_registry(spark, schemas)).orderBy(
        "record_offset"
    )
    columns = ("status", "schema_id", "movie_title", "ticket_count", "seats")
    return [tuple(row) for row in decoded_df.select(*columns).collect()]


def test_encode_long_matches_avro_specification(spark):
    spec_examples = {
        0: "00",
        -1: "01",
        1: "02",
        -2: "03",
        2: "04",
        -64: "7f",
        64: "8001",
    }
    assert {
        number: avro_long(number).hex() for number in spec_examples
    } == spec_examples
    boundary_values = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    numbers = [*boundary_values, 2**63 - 1, -(2**63)]
    encoded_df = frame(spark, zip(numbers), "n bigint").select(
        "n", encode_long(F.col("n"))
    )
    assert_same_rows(encoded_df, [(number, avro_long(number)) for number in numbers])


def test_encodes_summaries_with_large_and_empty_fields(spark):
    summaries = [
        ("", 0, []),
        ("é🌿" * 300, 2**40, ["", "李" * 70, *map(str, range(9000))]),
    ]
    schema = "movie_title string, tickets_sold_total bigint, seats_sold array<string>"
    encoded_df = frame(spark, summaries, schema).select(encode_summary_frame(2**32 - 1))
    assert_same_rows(
        encoded_df, [(avro_frame(2**32 - 1, *summary),) for summary in summaries]
    )


def test_reports_status_for_each_decode_failure(spark):
    values = [
        None,
        b"",
        frame_header(1)[:4],
        b'{"a":1}',
        frame_header(2**32 - 1) + BODY,
        frame_header(2) + BODY,
    ]
    assert decode(spark, [*values, frame_header(1) + BODY + b"trailing"]) == [
        ("null_value", None, *NULL_EVENT),
        *[("bad_header", None, *NULL_EVENT)] * 3,
        ("unknown_schema", 2**32 - 1, *NULL_EVENT),
        ("wrong_schema", 2, *NULL_EVENT),
        ("ok", 1, *EVENT),
    ]


def test_invalid_lengths_and_integers_report_bad_body(spark):
    title = avro_string("T")
    bodies = [
        avro_long(-1) + BODY,
        avro_long(2**62) + BODY,
        b"\x80" * 10 + b"\0\0\0",
        title + avro_long(2**31) + b"\0",
        title + b"\x80" * 5 + b"\0\0",
        title + avro_long(1) + avro_long(2**62) + b"\0",
    ]
    assert (
        decode(spark, [frame_header(1) + b for b in bodies])
        == [("bad_body", 1, *NULL_EVENT)] * 6
    )


def test_decodes_array_blocks_and_replaces_invalid_utf8(spark):
    sized_block = avro_long(-2) + avro_long(4) + avro_string("b") + avro_string("c")
    seats = avro_long(1) + avro_string("a") + sized_block + b"\0"
    value = frame_header(1) + avro_long(3) + b"x\xffy" + avro_long(-(2**31)) + seats
    assert decode(spark, [value]) == [("ok", 1, "x�y", -(2**31), ["a", "b", "c"])]


def test_skips_extra_fields_of_any_type_but_rejects_truncation(spark):
    linked_list_schema = make_avro_schema({"next": ["null", "Link"]}) | {
        "name": "Link",
        "namespace": "other",
    }
    fields = {
        "flag": ("boolean", b"\1"),
        "price": ("double", bytes(8)),
        "seats": (SELL_EVENT_SCHEMA["fields"][2]["type"], avro_strings(EVENT[2])),
        "hall": ({"type": "enum", "name": "Hall", "symbols": ["A", "B"]}, avro_long(1)),
        "code": ({"type": "fixed", "name": "Code", "size": 3}, b"abc"),
        "again": ("Code", b"def"),
        "ticketCount": ("int", avro_long(2)),
        "chain": (linked_list_schema, avro_long(1) + avro_long(1) + avro_long(0)),
        "tail": ("other.Link", avro_long(0)),
        "voids": ({"type": "array", "items": "null"}, avro_long(2**60) + b"\0"),
        "movieTitle": (
            {"type": "string", "avro.java.string": "String"},
            avro_string(EVENT[0]),
        ),
        "notes": ({"type": "map", "values": "bytes"}, b"\2\2k\2\xff\0"),
        "when": ({"type": "long", "logicalType": "timestamp-millis"}, avro_long(2**41)),
        "share": ("float", bytes(4)),
    }
    schemas = {
        9: make_avro_schema(
            {name: field_type for name, (field_type, _) in fields.items()}
        )
    }
    body = b"".join(data for _, data in fields.values())
    *truncated, complete = decode(
        spark, [frame_header(9) + body[:n] for n in range(len(body) + 1)], schemas
    )
    assert complete == ("ok", 9, *EVENT)
    assert set(truncated) == {("bad_body", 9, *NULL_EVENT)}


def test_infinitely_recursive_type_fails_only_frames_that_use_it(spark):
    infinite_tree_schema = make_avro_schema({"left": "Tree", "right": "Tree"}) | {
        "name": "Tree"
    }
    base_fields = {
        field["name"]: field["type"] for field in SELL_EVENT_SCHEMA["fields"]
    }
    schemas = {
        1: make_avro_schema(base_fields | {"tree": ["null", infinite_tree_schema]})
    }
    values = [frame_header(1) + BODY + avro_long(branch) for branch in (1, 0, 2, -1)]
    statuses = [status for status, *_ in decode(spark, values, schemas)]
    assert statuses == ["bad_body", "ok", "bad_body", "bad_body"]


def test_decodes_frames_with_deeply_nested_recursive_values(spark):
    linked_list_schema = make_avro_schema({"next": ["null", "Link"]}) | {"name": "Link"}
    base_fields = {
        field["name"]: field["type"] for field in SELL_EVENT_SCHEMA["fields"]
    }
    values = [
        frame_header(1) + BODY + avro_long(1) * depth + avro_long(0)
        for depth in (300, 3000)
    ]
    actual = decode(
        spark,
        [*values, values[0][:-1]],
        {1: make_avro_schema(base_fields | {"chain": linked_list_schema})},
    )
    assert [status for status, *_ in actual] == ["ok", "ok", "bad_body"]


def test_truncated_frame_does_not_affect_adjacent_frames(spark):
    rng, values, expected = random.Random(8), [], []
    for _ in range(3000):
        seats = rng.choices(["", "A1", "é" * 70], k=rng.choice([0, 1, 2, 70]))
        event = (rng.choice(["", "T", "🌿" * 40]), rng.randrange(-99, 9999), seats)
        data = avro_frame(1, *event)
        truncate_at = rng.choice([None, rng.randrange(5, len(data))])
        values.append(data[:truncate_at])
        expected.append(
            ("bad_body", 1, *NULL_EVENT) if truncate_at else ("ok", 1, *event)
        )
    assert decode(spark, values) == expected


def test_sell_event_schema_requires_exact_field_types(spark):
    base_fields = {
        field["name"]: field["type"] for field in SELL_EVENT_SCHEMA["fields"]
    }
    incompatible_schemas = [
        make_avro_schema(base_fields | {"ticketCount": "long"}),
        make_avro_schema(base_fields | {"movieTitle": ["null", "string"]}),
        make_avro_schema(base_fields | {"seats": {"type": "array", "items": "bytes"}}),
        make_avro_schema(base_fields | {"extra": "Undefined"}),
        "string",
        [SELL_EVENT_SCHEMA],
        None,
    ]
    actual = decode(
        spark,
        [frame_header(n) + BODY for n in range(len(incompatible_schemas))],
        dict(enumerate(incompatible_schemas)),
    )
    assert {status for status, *_ in actual} == {"wrong_schema"}


def test_undecodable_frames_are_quarantined_with_raw_bytes(spark, tmp_path):
    frames = frame(
        spark,
        make_records(("a", frame_header(1) + BODY), ("b", frame_header(1))),
        BINARY_RECORD_SCHEMA,
    )
    stored_df = decode_frames(frames, make_registry(spark), str(tmp_path))
    assert_same_rows(
        stored_df.select("part", "movie_title", "record_value"),
        [("events", "Good Movie", None), ("quarantine", None, frame_header(1))],
    )


def test_monitor_renders_summary_frames_as_json(spark, tmp_path):
    rows = make_records(("Good Movie", avro_frame(2, *EVENT)), ("Gone", None))
    feed = Feed(spark, tmp_path / "in", BINARY_RECORD_SCHEMA).add(rows).add(rows)
    with StreamJob(spark, str(tmp_path / "job")) as job:
        output = start_frame_monitor(job, feed.stream(), make_registry(spark))
    summary = dict(zip(("movieTitle", "ticketsSoldTotal", "seatsSold"), EVENT))
    expected_json = json.dumps(summary, separators=(",", ":"))
    assert_same_rows(
        output.read(), [(0, 0, "ok", expected_json), (0, 1, "null_value", None)]
    )


def test_decoded_sample_frames_match_reference(spark, sample_dir):
    assert_same_rows(
        ticket_frames_decode(spark, sample_dir), by_hand.read_decoded_frames(sample_dir)
    )


def test_sample_frame_rollup_matches_reference(spark, sample_dir):
    expected = by_hand.build_summary_frames(sample_dir)
    assert_same_rows(ticket_rollup_avro_stream(spark, sample_dir), expected)


def test_published_sample_events_match_reference(spark, sample_dir):
    expected = []
    for row in by_hand.read_table_rows(sample_dir, "ticket_events"):
        title, _, seats = (
            row["record_value"].values() if row["record_value"] else NULL_EVENT
        )
        if title is not None and seats is not None and None not in seats:
            value = avro_frame(1, title, len(seats), seats)
            expected.append(
                (row["partition_no"], row["record_offset"], title, len(seats), value)
            )
    assert_same_rows(ticket_publish_sell_events(spark, sample_dir), expected)
