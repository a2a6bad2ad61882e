"""Generate small tables dominated by edge cases: nulls, duplicates, ties and extreme values.

All data is synthetic, and some values are deliberately corrupted.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyline.schemas import TABLE_SCHEMAS
from tallyline.sources.files import table_path
from tests.by_hand import avro_frame
from tests.support import (
    SELL_EVENT_SCHEMA,
    SUMMARY_SCHEMA,
    make_arrow_table,
    make_transaction,
)

# U+FFFD sorts before the emoji by code point, but after it by UTF-16 code unit.
TEXTS = ["hot"] * 6 + ["", " ", "Hot", "é", "é", "�", "🌿", 'q"\\', "a\n\x1f"]
AMOUNTS = [
    "0",
    "1",
    "1",
    "2",
    "-1",
    "-3",
    "-0.00000000000000000001",
    "123456789012345.6",
]
SEATS = [None, "", "A", "B", "a", "\x01"]
# The start of daylight saving in North America, the end of a year, and just before the epoch.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2),
    datetime(2024, 12, 31, 23),
    datetime(1969, 12, 31, 23),
]


def write_tables(data_dir: Path, rows: int) -> str:
    """Write every known table with about ``rows`` rows and return the directory path."""
    rng = random.Random(11)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def make_timestamp(max_days: int = 0) -> datetime:
        shift = timedelta(
            rng.randint(0, max_days), minutes=choice([0, 5, 35, 60, 90, 125])
        )
        return choice(TIMESTAMPS) + shift + timedelta(microseconds=choice([0, 0, 1]))

    def make_topic_records(make_value, with_duplicates=False, non_null_keys=False):
        offsets = rng.sample(range(-rows, 3 * rows), rows)
        keys = [
            choice(TEXTS) if non_null_keys else maybe_null(choice(TEXTS))
            for _ in offsets
        ]
        records = [
            (
                offset + choice([0, 2**40]),
                choice([0, 1, 12]),
                make_timestamp(15),
                key,
                *make_value(),
            )
            for offset, key in zip(offsets, keys)
        ]
        return records + (records[::3] + records[::7] if with_duplicates else [])

    def maybe_corrupt(payload):
        return (maybe_null(choice([payload] * 9 + [payload[:-3]])),)

    def make_transaction_value():
        return maybe_corrupt(
            make_transaction(
                maybe_null(choice(TEXTS)), choice(AMOUNTS), make_timestamp().isoformat()
            )
        )

    def make_client_summary():
        fields = {
            "clientName": maybe_null("n"),
            "totalAmount": choice([1, -2.5]),
            "transactionCount": choice([1, 2, 2**40]),
            "latestTransactionDateTime": choice(TIMESTAMPS).isoformat(),
        }
        return maybe_corrupt(json.dumps(fields))

    def make_archive_value():
        return (
            maybe_null(choice(TEXTS)),
            maybe_null(Decimal(choice(AMOUNTS))),
            maybe_null(make_timestamp(40)),
        )

    def make_ticket_value():
        seats = rng.choices(SEATS, k=rng.randint(0, 3))
        count = choice([len(seats)] * 6 + [-1, 2**31 - 1])
        return (
            maybe_null(
                (maybe_null(choice(TEXTS)), maybe_null(count), maybe_null(seats))
            ),
        )

    def make_sell_frame():
        return maybe_corrupt(
            avro_frame(
                choice([1, 1, 1, 2, 2**32 - 1]), choice(TEXTS), 1, [choice(TEXTS)]
            )
        )

    def make_commit(commit_id):
        group_and_topic = choice(["bank_rollup", "Bank_rollup"]), choice(
            [*TABLE_SCHEMAS][:4]
        )
        return (
            commit_id,
            *group_and_topic,
            choice([0, 1, 5]),
            maybe_null(rng.randrange(rows)),
            make_timestamp(),
        )

    def make_user_event(_):
        value = choice(
            [2.675, -0.005, 1.005, 0.1, 1e15, -9.99e14, float("nan"), float("inf")]
        )
        return choice([1, 2]), *map(
            maybe_null, (make_timestamp(), choice(range(40)), choice(TEXTS), value)
        )

    tables = {
        "bank_records": make_topic_records(make_transaction_value),
        "bank_archive": make_topic_records(make_archive_value, with_duplicates=True),
        "bank_summary_log": make_topic_records(
            make_client_summary, with_duplicates=True, non_null_keys=True
        ),
        "ticket_events": make_topic_records(make_ticket_value),
        "ticket_frames": make_topic_records(make_sell_frame),
        "ticket_summary_log": make_topic_records(
            make_ticket_value, with_duplicates=True, non_null_keys=True
        ),
        "writer_schemas": [
            (schema_id, "subject", schema_id, json.dumps(schema))
            for schema_id, schema in enumerate(
                [SELL_EVENT_SCHEMA, SUMMARY_SCHEMA][:rows], start=1
            )
        ],
        "consumer_commits": list(map(make_commit, range(rows // 20))),
        "events": list(map(make_user_event, range(rows))),
    }
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(records, TABLE_SCHEMAS[name]), table_path(data_dir, name)
        )
    return str(data_dir)
