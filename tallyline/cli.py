"""Command-line interface with one subcommand per job and one option per job parameter.

To register a job, add it to ``COMMANDS``. Its docstring becomes the help text and its parameters
become options. ``spark`` and ``job`` are injected, and DataFrames are read from the specified paths
or Kafka addresses.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyline import viewing
from tallyline.plans.bank import (
    balances,
    book,
    handover,
    history,
    merging,
    quality,
    repair,
    repartition,
    streams,
    windows,
)
from tallyline.plans.bank import producers as bank_producers
from tallyline.plans.bank import rollup as bank
from tallyline.plans.bank import summary_log as bank_log
from tallyline.plans.operations import live, reconciliation
from tallyline.plans.tickets import charts, feeds, seats
from tallyline.plans.tickets import producers as ticket_producers
from tallyline.plans.tickets import rollup as tickets
from tallyline.plans.tickets import summary_log as ticket_log
from tallyline.plans.tickets.records import (
    as_typed_events,
    as_typed_summaries,
    builtin_schemas,
)
from tallyline.schemas import (
    ARCHIVED_TRANSACTION_SCHEMA,
    BINARY_RECORD_SCHEMA,
    CONSUMER_COMMIT_SCHEMA,
    SELL_EVENT_RECORD_SCHEMA,
    TICKET_SUMMARY_RECORD_SCHEMA,
    TEXT_RECORD_SCHEMA,
    REGISTRY_TABLE_SCHEMA,
)
from tallyline.session import build_session
from tallyline.sinks.kafka import replay
from tallyline.sinks.topic_log import DEFAULT_PARTITIONS
from tallyline.sources.files import DEFAULT_FILES_PER_BATCH, read_dump, stream_dump
from tallyline.sources.kafka import (
    DEFAULT_RECORDS_PER_BATCH,
    SCHEME,
    KafkaTopic,
    is_kafka_address,
    read_topic,
    stream_topic,
)
from tallyline.sources.ordered import order_dump
from tallyline.streaming.job import StreamJob
from tallyline.streaming.progress import read_progress


@dataclass(frozen=True)
class Command:
    """A job and the schemas of its streaming and batch inputs, keyed by parameter name.

    If ``seeks`` is set, the job opens its own stream after resolving the starting offsets.
    """

    job: Callable
    streams: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    seeks: bool = False

    @property
    def inputs(self) -> dict[str, str]:
        """The schemas of all streaming and batch inputs, keyed by parameter name."""
        return {**self.streams, **self.tables}


_RECORDS_INPUT = {"records": TEXT_RECORD_SCHEMA}
_DUMP_INPUT = {"dump": TEXT_RECORD_SCHEMA}
_ARCHIVE_INPUT = {"archive": ARCHIVED_TRANSACTION_SCHEMA}
_BANK_LOG_INPUT = {"summary_log": TEXT_RECORD_SCHEMA}
_COMMITS_INPUT = {"commits": CONSUMER_COMMIT_SCHEMA}
_EVENTS_INPUT = {"events": SELL_EVENT_RECORD_SCHEMA}
_FRAMES_INPUT = {"frames": BINARY_RECORD_SCHEMA}
_SCHEMAS_INPUT = {"schemas": REGISTRY_TABLE_SCHEMA}
_TICKET_LOG_INPUT = {"summary_log": TICKET_SUMMARY_RECORD_SCHEMA}

COMMANDS = {
    "bank-text-rollup": Command(bank.start_text_rollup, _RECORDS_INPUT),
    "bank-typed-rollup": Command(bank.start_typed_rollup, _RECORDS_INPUT),
    "bank-rebuild": Command(bank.rebuild_summaries, tables=_RECORDS_INPUT),
    "bank-state": Command(bank.read_saved_state),
    "bank-reconcile": Command(reconciliation.reconcile_bank, tables=_RECORDS_INPUT),
    "bank-fast-start": Command(
        handover.start_rebuilt_rollup, _RECORDS_INPUT, _DUMP_INPUT, seeks=True
    ),
    "bank-backfill": Command(
        handover.start_backfilled_rollup, _RECORDS_INPUT, _ARCHIVE_INPUT
    ),
    "bank-take-over": Command(
        handover.start_rollup_from_commits, _RECORDS_INPUT, _COMMITS_INPUT, seeks=True
    ),
    "bank-switch-over": Command(
        handover.start_switched_rollup,
        _RECORDS_INPUT,
        _BANK_LOG_INPUT | _COMMITS_INPUT,
        seeks=True,
    ),
    "bank-repartition": Command(
        repartition.repartition_topic, tables=_RECORDS_INPUT | _COMMITS_INPUT
    ),
    "bank-order-dump": Command(order_dump, tables=_RECORDS_INPUT),
    "bank-merge": Command(
        merging.merge_into_summaries, tables=_BANK_LOG_INPUT | _ARCHIVE_INPUT
    ),
    "bank-land": Command(streams.start_landing, _RECORDS_INPUT),
    "bank-dedup-rollup": Command(streams.start_deduplicated_rollup, _RECORDS_INPUT),
    "bank-changelog": Command(history.start_changelog, _RECORDS_INPUT),
    "bank-balances": Command(balances.start_balances, _RECORDS_INPUT),
    "bank-hourly-totals": Command(windows.start_hourly_totals, _RECORDS_INPUT),
    "bank-alerts": Command(windows.start_velocity_alerts, _RECORDS_INPUT),
    "bank-sessions": Command(windows.start_sessions, _RECORDS_INPUT),
    "bank-quarantine": Command(quality.quarantine_records, tables=_RECORDS_INPUT),
    "bank-repair": Command(repair.publish_repairs, tables=_RECORDS_INPUT),
    "bank-monitor": Command(bank_log.start_monitor, _BANK_LOG_INPUT),
    "bank-book-totals": Command(book.start_book_totals, _BANK_LOG_INPUT),
    "bank-compact": Command(bank_log.compact_log, tables=_BANK_LOG_INPUT),
    "bank-publish": Command(bank_producers.publish_transactions, tables=_ARCHIVE_INPUT),
    "bank-generate": Command(bank_producers.generate_load),
    "bank-load": Command(bank_producers.start_load),
    "ticket-typed-rollup": Command(tickets.start_typed_rollup, _EVENTS_INPUT),
    "ticket-avro-rollup": Command(
        tickets.start_avro_rollup, _FRAMES_INPUT, _SCHEMAS_INPUT
    ),
    "ticket-decoded-rollup": Command(
        tickets.start_decoded_rollup, _FRAMES_INPUT, _SCHEMAS_INPUT
    ),
    "ticket-rebuild": Command(tickets.rebuild_summaries, tables=_EVENTS_INPUT),
    "ticket-reconcile": Command(reconciliation.reconcile_tickets, tables=_EVENTS_INPUT),
    "ticket-warm-start": Command(
        tickets.start_warm_rollup, _EVENTS_INPUT, _TICKET_LOG_INPUT
    ),
    "ticket-ledger": Command(seats.start_seat_ledger, _EVENTS_INPUT),
    "ticket-seat-estimates": Command(seats.start_seat_estimates, _EVENTS_INPUT),
    "ticket-trending": Command(charts.start_trending_board, _EVENTS_INPUT),
    "ticket-quarantine": Command(feeds.quarantine_events, tables=_EVENTS_INPUT),
    "ticket-decode": Command(
        feeds.decode_frames, tables=_FRAMES_INPUT | _SCHEMAS_INPUT
    ),
    "ticket-publish": Command(
        ticket_producers.publish_sell_events, tables=_EVENTS_INPUT
    ),
    "ticket-sample": Command(ticket_producers.publish_sample),
    "ticket-monitor": Command(ticket_log.start_monitor, _TICKET_LOG_INPUT),
    "ticket-avro-monitor": Command(
        ticket_log.start_frame_monitor, _FRAMES_INPUT, _SCHEMAS_INPUT
    ),
    "ticket-compact": Command(ticket_log.start_current_table, _TICKET_LOG_INPUT),
    "update-feeds": Command(
        live.start_update_feeds, _RECORDS_INPUT | _FRAMES_INPUT, _SCHEMAS_INPUT
    ),
    "measured-rollups": Command(
        live.start_measured_rollups, _RECORDS_INPUT | _EVENTS_INPUT
    ),
    "replay": Command(replay, tables={"records": BINARY_RECORD_SCHEMA}),
    "list": Command(viewing.list_queries),
    "query": Command(viewing.run_query),
    "show": Command(viewing.current_rows),
    "tail": Command(viewing.start_tail),
    "progress": Command(read_progress),
    "expired": Command(viewing.list_expired),
}

# Input schemas that can also be read from Avro frames, mapped to their decoders.
_FRAME_DECODERS = {
    SELL_EVENT_RECORD_SCHEMA: as_typed_events,
    TICKET_SUMMARY_RECORD_SCHEMA: as_typed_summaries,
}

_KAFKA_ADDRESS = f"{SCHEME}host:port/topic"

_OPTION_HELP = {
    "batch_id": "number of this batch: higher than all before, or the same for a rerun",
    "consumer_group": "the reader to take over from",
    "count": "number of transactions",
    "data_dir": "folder that holds the tables",
    "events_folder": "the folder of --events, to measure the backlog",
    "folder": "any Parquet folder that a job appends to",
    "gap": "longest pause within a session",
    "grace": "how long after the end of its hour a transaction may be sent",
    "home": "the --output of the rollup",
    "kafka_topic": _KAFKA_ADDRESS,
    "key": "key columns of a streaming job's table, with commas between",
    "length": "length of a window",
    "name": "name of the query",
    "output": "folder to write to",
    "partitions": "number of partitions of the published log",
    "per_second": "transactions per second",
    "records_folder": "the folder of --records, to measure the backlog",
    "records_per_file": "most records in one file",
    "schema_id": "schema id for the header of published frames",
    "seed": "the same seed gives the same amounts",
    "size": "number of titles on a board",
    "slide": "time between the starts of two windows",
    "strict": "fail on an unreadable record",
    "table": "folder of an output table",
    "threshold": "fewest debits that raise an alert",
    "topic": f"where to deliver updates: a folder or {_KAFKA_ADDRESS}",
    "bank_topic": f"where to deliver client summaries: a folder or {_KAFKA_ADDRESS}",
    "ticket_topic": f"where to deliver movie summaries: a folder or {_KAFKA_ADDRESS}",
    "topic_name": "the topic as the commits name it",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "tallyline", description="Keyed rollups over record logs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        for parameter in inspect.signature(command.job).parameters.values():
            if parameter.name == "job":
                _add_streaming_options(subparser, command)
            elif parameter.name not in ("spark", "schemas"):
                _add_option(subparser, command, parameter)
        _add_avro_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Streaming jobs shut down gracefully on SIGINT or SIGTERM."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)

    command = COMMANDS[args.command]
    parameters = inspect.signature(command.job).parameters
    if not parameters:
        command.job()
        return

    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(args.command, args.master, spark_conf)
    job_kwargs = {
        name: _resolve_argument(spark, command, name, args) for name in parameters
    }
    if job := job_kwargs.get("job"):
        with job.stopping_on_signals(), job:
            command.job(**job_kwargs)
    elif (result := command.job(**job_kwargs)) is not None:
        result.show(truncate=60)


def _add_streaming_options(options: argparse.ArgumentParser, command: Command) -> None:
    options.add_argument(
        "--output", required=True, help="folder for outputs and checkpoints"
    )
    options.add_argument("--interval", default="1 second", help="time between commits")
    options.add_argument(
        "--once", action="store_true", help="end after the present input"
    )
    if command.streams:
        options.add_argument(
            "--files-per-batch",
            type=int,
            default=DEFAULT_FILES_PER_BATCH,
            help="most files of a folder in one commit (default: %(default)s)",
        )
        options.add_argument(
            "--records-per-batch",
            type=int,
            default=DEFAULT_RECORDS_PER_BATCH,
            help="most records of a Kafka topic in one commit (default: %(default)s)",
        )
    if command.seeks:
        options.add_argument(
            "--input-partitions",
            type=int,
            default=DEFAULT_PARTITIONS,
            help="number of partitions of the Kafka topic to seek in (default: %(default)s)",
        )


def _add_avro_options(options: argparse.ArgumentParser, command: Command) -> None:
    supports_avro = any(schema in _FRAME_DECODERS for schema in command.inputs.values())
    if supports_avro:
        options.add_argument(
            "--avro", action="store_true", help="the input is Avro frames"
        )
    if supports_avro or "schemas" in command.inputs:
        options.add_argument(
            "--schemas", help="table of writer schemas (default: the built-in)"
        )


def _add_option(
    options: argparse.ArgumentParser, command: Command, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    arg_type = parameter.annotation
    flag = "--" + name.replace("_", "-")
    if name in command.inputs:
        options.add_argument(
            flag, required=True, help=f"Parquet path or {_KAFKA_ADDRESS}"
        )
    elif arg_type is bool:
        options.add_argument(flag, action="store_true", help=_OPTION_HELP[name])
    elif parameter.default is parameter.empty:
        options.add_argument(
            flag, type=arg_type, required=True, help=_OPTION_HELP[name]
        )
    else:
        help_text = _OPTION_HELP[name] + (
            "" if parameter.default == "" else " (default: %(default)s)"
        )
        options.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def _resolve_argument(
    spark: SparkSession, command: Command, name: str, given: argparse.Namespace
) -> Any:
    if name == "spark":
        return spark
    if name == "job":
        return StreamJob(spark, given.output, None if given.once else given.interval)
    if name == "schemas":
        return partial(_load_writer_schemas, spark, given)
    if name in command.streams and command.seeks:
        return partial(_open_input, spark, command, name, given)
    if name in command.inputs:
        return _open_input(spark, command, name, given)
    return getattr(given, name)


def _load_writer_schemas(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if given.schemas is None:
        return builtin_schemas(spark)
    return read_dump(spark, given.schemas, REGISTRY_TABLE_SCHEMA)


def _open_input(
    spark: SparkSession,
    command: Command,
    name: str,
    given: argparse.Namespace,
    starts: Mapping[int, int] | None = None,
) -> DataFrame:
    address = getattr(given, name)
    schema = command.inputs[name]
    topic = KafkaTopic.parse(address) if is_kafka_address(address) else None
    if topic and starts:
        topic = topic.starting_at(starts, given.input_partitions)
    decoder = (
        _FRAME_DECODERS[schema]
        if schema in _FRAME_DECODERS and (topic or given.avro)
        else None
    )
    read_schema = BINARY_RECORD_SCHEMA if decoder else schema

    if name in command.tables:
        records = (
            read_topic(spark, topic, read_schema)
            if topic
            else read_dump(spark, address, read_schema)
        )
    elif topic:
        records = stream_topic(spark, topic, read_schema, given.records_per_batch)
    else:
        records = stream_dump(spark, address, read_schema, given.files_per_batch)
    # Jobs with a ``schemas`` parameter decode their own stream, so they can pick up new schemas.
    if (
        name in command.streams
        and "schemas" in inspect.signature(command.job).parameters
    ):
        return records
    return decoder(records, _load_writer_schemas(spark, given)) if decoder else records
