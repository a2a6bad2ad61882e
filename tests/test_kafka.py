"""Tests for jobs that read and write Kafka topics, using a fake connector instead of a broker."""

import json
import pickle
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tallyline import cli
from tallyline.schemas import (
    BINARY_RECORD_SCHEMA,
    CONSUMER_COMMIT_SCHEMA,
    SELL_EVENT_RECORD_SCHEMA,
    TEXT_RECORD_SCHEMA,
)
from tallyline.sinks.kafka import to_kafka_messages, replay
from tallyline.sinks.versioned_table import read_current_version
from tallyline.sources.kafka import KafkaTopic, from_kafka_messages
from tallyline.viewing import current_rows
from tests import by_hand
from tests.support import (
    SENT_AT,
    Feed,
    assert_same_rows,
    frame,
    make_records,
    make_transaction,
)

# Placeholder broker address.
CLUSTER = "kafka://broker.example:9092"


@pytest.fixture
def sent_to(spark, tmp_path, monkeypatch):
    """Patch in a file-backed Kafka connector and return a function to read a topic's messages."""
    storage_dir = str(tmp_path)

    def read_messages(topic: str) -> list[tuple[bytes, bytes]]:
        files = sorted(
            Path(storage_dir).glob(f"{topic}.*"),
            key=lambda file: file.stat().st_mtime_ns,
        )
        return [
            message for file in files for message in pickle.loads(file.read_bytes())
        ]

    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            now = datetime.now(timezone.utc)
            for offset, message in enumerate(read_messages(self.topic)):
                yield (*message, 0, offset, now)

        def write(self, iterator):
            messages = [(bytes(row.key), bytes(row.value)) for row in iterator]
            Path(storage_dir, f"{self.topic}.{uuid.uuid4().hex}").write_bytes(
                pickle.dumps(messages)
            )
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(read_messages(self.topic))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(
                list(FakeKafkaReaderWriter(self.topic).read(None))[
                    start["next"] : end["next"]
                ]
            )

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeKafkaReaderWriter(self.options["subscribe"])

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(self.options["topic"])

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr("tallyline.sources.kafka.CONNECTOR", FakeKafkaDataSource.name())
    monkeypatch.setattr("tallyline.sinks.kafka.CONNECTOR", FakeKafkaDataSource.name())
    return read_messages


def test_parses_topic_urls():
    topic = KafkaTopic.parse("kafka://one.example:9092,two.example:9092/payments")
    assert topic == KafkaTopic("one.example:9092,two.example:9092", "payments")
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.read_options(tasks=4000)["minPartitions"] == "4000"
    with pytest.raises(ValueError):
        KafkaTopic.parse("kafka://one.example:9092")


def test_url_options_are_passed_to_connector():
    topic = KafkaTopic.parse(
        f"{CLUSTER}/sales?startingOffsets=latest&kafka.security.protocol=SSL"
    )
    assert topic.name == "sales"
    assert topic.read_options()["startingOffsets"] == "latest"
    assert topic.write_options()["kafka.security.protocol"] == "SSL"


def test_message_conversion_round_trips(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 123000)
    messages_df = frame(
        spark,
        [("é".encode(), b"{}", 3, 2**40, sent_at.replace(tzinfo=timezone.utc))],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    records_df = from_kafka_messages(messages_df, TEXT_RECORD_SCHEMA)
    assert_same_rows(records_df, [(2**40, 3, sent_at, "é", "{}")])
    assert (
        from_kafka_messages(messages_df, BINARY_RECORD_SCHEMA).first().record_value
        == b"{}"
    )
    assert_same_rows(
        to_kafka_messages(records_df, ["record_offset"]),
        messages_df.select("key", "value"),
    )
    with pytest.raises(ValueError):
        from_kafka_messages(messages_df, SELL_EVENT_RECORD_SCHEMA)


def test_dump_is_replayed_in_arrival_order_and_read_back(spark, tmp_path, sent_to):
    payloads = [make_transaction(f"name {index}", 1) for index in range(20)]
    rows = make_records(*(("Ann", payload) for payload in payloads))
    dump = (
        Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA).add(rows[::-2]).add(rows[::2])
    )
    cli.main(
        [
            "replay",
            "--records",
            str(dump.folder),
            "--kafka-topic",
            f"{CLUSTER}/payments",
        ]
    )
    assert sent_to("payments") == [(b"Ann", payload.encode()) for payload in payloads]

    cli.main(
        [
            "bank-rebuild",
            "--records",
            f"{CLUSTER}/payments",
            "--output",
            f"{tmp_path}/job",
        ]
    )
    assert read_current_version(spark, f"{tmp_path}/job/summaries").first()[:3] == (
        "Ann",
        "name 19",
        20,
    )


def test_rollups_publish_every_committed_update(spark, tmp_path, sent_to):
    text_feed = Feed(spark, tmp_path / "records", TEXT_RECORD_SCHEMA)
    avro_feed = Feed(spark, tmp_path / "frames", BINARY_RECORD_SCHEMA)
    for row in make_records(*[("Ann", make_transaction("Ann", 2))] * 2):
        text_feed.add([row])
    for row in make_records(
        *[(None, by_hand.avro_frame(1, "T", 1, [seat])) for seat in "AB"]
    ):
        avro_feed.add([row])

    for command, option, feed in [
        ("bank-text-rollup", "--records", text_feed),
        ("bank-typed-rollup", "--records", text_feed),
        ("ticket-avro-rollup", "--frames", avro_feed),
    ]:
        output_args = [
            "--output",
            f"{tmp_path}/{command}",
            "--topic",
            f"{CLUSTER}/{command}",
        ]
        cli.main(
            [
                command,
                option,
                str(feed.folder),
                *output_args,
                "--once",
                "--files-per-batch",
                "1",
            ]
        )

    totals = [
        by_hand.parse_json_object(value)["totalAmount"]
        for _, value in sent_to("bank-text-rollup")
    ]
    assert totals == [2, 4]
    assert sent_to("bank-typed-rollup") == sent_to("bank-text-rollup")
    assert sent_to("ticket-avro-rollup") == [
        (b"T", by_hand.avro_frame(2, "T", 1, ["A"])),
        (b"T", by_hand.avro_frame(2, "T", 2, ["A", "B"])),
    ]


def test_rollup_resumes_topic_after_restart(spark, tmp_path, sent_to):
    topic_url = f"{CLUSTER}/sales"
    job_dir = f"{tmp_path}/job"
    for seat in "AB":
        sales = make_records(("T", by_hand.avro_frame(1, "T", 1, [seat])))
        replay(frame(spark, sales, BINARY_RECORD_SCHEMA), topic_url)
        cli.main(
            [
                "ticket-typed-rollup",
                "--events",
                topic_url,
                "--output",
                job_dir,
                "--once",
            ]
        )
    summaries_df = current_rows(spark, f"{job_dir}/summaries", "movie_title")
    assert_same_rows(summaries_df, [("T", 2, ["A", "B"])])


def test_warm_start_publishes_to_its_source_summary_topic(spark, tmp_path, sent_to):
    initial_summary = by_hand.avro_frame(2, "T", 1, ["A"])
    summary_url = f"{CLUSTER}/sold"
    event = by_hand.avro_frame(1, "T", 1, ["B"])
    events_url = f"{CLUSTER}/sales"
    for value, topic_url in [(initial_summary, summary_url), (event, events_url)]:
        replay(
            frame(spark, make_records(("T", value)), BINARY_RECORD_SCHEMA), topic_url
        )
    topic_args = [
        "--summary-log",
        summary_url,
        "--events",
        events_url,
        "--topic",
        summary_url,
    ]
    cli.main(
        ["ticket-warm-start", *topic_args, "--output", f"{tmp_path}/job", "--once"]
    )
    updated_summary = by_hand.avro_frame(2, "T", 2, ["A", "B"])
    assert [value for _, value in sent_to("sold")] == [
        initial_summary,
        initial_summary,
        updated_summary,
    ]


def test_takeover_subscribes_at_stored_offsets(spark, tmp_path, monkeypatch):
    feed = Feed(spark, tmp_path / "in", TEXT_RECORD_SCHEMA)
    requested_offsets = []

    def fake_stream_topic(_, topic, *options):
        requested_offsets.append(json.loads(topic.read_options()["startingOffsets"]))
        return feed.stream()

    monkeypatch.setattr(cli, "stream_topic", fake_stream_topic)
    commit_feed = Feed(spark, tmp_path / "commits", CONSUMER_COMMIT_SCHEMA)
    input_args = [
        "--records",
        f"{CLUSTER}/payments",
        "--commits",
        str(commit_feed.folder),
        "--once",
    ]
    for index, offset in enumerate([70, 90]):
        commit_feed.add([(index, "bank_rollup", "bank_records", 1, offset, SENT_AT)])
        cli.main(
            [
                "bank-take-over",
                *input_args,
                "--input-partitions=3",
                f"--output={tmp_path}/job",
            ]
        )
    assert requested_offsets == [{"payments": {"0": -2, "1": 70, "2": -2}}] * 2
